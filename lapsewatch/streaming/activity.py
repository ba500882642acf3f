"""Bounded per-customer state for evaluating the churn rule.

The rule only needs to know whether a customer has fewer than five invoices, now and as of each earlier
purchase date. Each state row therefore stores the five earliest invoices, the purchase dates up to the
fifth invoice, and the latest purchase date. Late data can only move those five invoices earlier, so
discarded state is never needed again. Updates are idempotent, so no line history is stored.
"""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    get,
    inline,
    lit,
    row_number,
    sort_array,
    struct,
    transform,
)

from lapsewatch.frames import cached, with_pushdown_barrier
from lapsewatch.functions.rules import CHURN
from lapsewatch.schemas import CUSTOMER_KEY
from lapsewatch.streaming.batch_tables import HISTORY, UpsertTable, key_bucket_partition
from lapsewatch.streaming.job import FeedJob

_ACTIVITY_SCHEMA = (
    "customer_id bigint, country string, last_purchase_date date, purchase_dates array<date>, "
    "first_invoices array<struct<sale_date: date, invoice: string>>"
)


def _aggregate_activity(events: DataFrame) -> DataFrame:
    """Aggregate events into one activity row per customer with at least one ``touched`` event."""
    events = with_pushdown_barrier(
        events.groupBy(*CUSTOMER_KEY, "sale_date", "invoice").agg(
            F.max("touched").alias("touched")
        )
    )
    # Filtering on the row number lets each task keep only five invoices per customer before the shuffle.
    invoice_rank = row_number().over(
        Window.partitionBy(*CUSTOMER_KEY).orderBy("sale_date", "invoice")
    )
    earliest_invoices = (
        events.filter(col("invoice").isNotNull())
        .groupBy(*CUSTOMER_KEY, "invoice")
        .agg(F.min("sale_date").alias("sale_date"))
        .withColumn("place", invoice_rank)
        .filter(col("place") <= CHURN.frequency_below)
        .select(*CUSTOMER_KEY, struct("sale_date", "invoice").alias("first_invoice"))
    )
    activity = (
        events.drop("invoice")
        .unionByName(earliest_invoices, allowMissingColumns=True)
        .groupBy(*CUSTOMER_KEY)
        .agg(
            F.max("sale_date").alias("last_purchase_date"),
            sort_array(collect_set("sale_date")).alias("purchase_dates"),
            sort_array(collect_list("first_invoice")).alias("first_invoices"),
            F.max("touched").alias("touched"),
        )
    )
    last_purchase_date = col("last_purchase_date")
    cutoff_date = coalesce(
        get("first_invoices", CHURN.frequency_below - 1)["sale_date"],
        last_purchase_date,
    )
    retained_dates = F.filter(
        "purchase_dates", lambda day: (day <= cutoff_date) | (day == last_purchase_date)
    )
    return activity.filter("touched").withColumn("purchase_dates", retained_dates)


def _activity_to_events(activity: DataFrame) -> DataFrame:
    null_invoice = lit(None).cast("string").alias("invoice")
    date_events = transform(
        "purchase_dates", lambda day: struct(day.alias("sale_date"), null_invoice)
    )
    return activity.select(
        *CUSTOMER_KEY,
        inline(concat("first_invoices", date_events)),
        lit(False).alias("touched")
    )


class ActivityJob(FeedJob):
    """Base class for jobs that track purchase activity per customer, initialized from the ledger."""

    def __init__(
        self, spark: SparkSession, job_dir: str, ledger: DataFrame | None = None
    ):
        super().__init__(spark, job_dir, ledger)
        self.activity = UpsertTable(
            spark,
            self.path("activity"),
            _ACTIVITY_SCHEMA,
            CUSTOMER_KEY,
            key_bucket_partition(*CUSTOMER_KEY),
        )

    @abstractmethod
    def publish(self, batch_id: int) -> None:
        """Update the output table from the activity state after ``batch_id``. Must be idempotent."""

    def _events(self, lines: DataFrame) -> DataFrame:
        return self.purchases(lines).select(
            *CUSTOMER_KEY, "sale_date", "invoice", lit(True).alias("touched")
        )

    def prepare(self) -> None:
        super().prepare()
        self.activity.upsert(HISTORY, _aggregate_activity(self._events(self.ledger)))
        self.publish(HISTORY)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(self._events(batch_df)) as incoming_events:
            stored_events = _activity_to_events(
                self.activity.look_up(
                    incoming_events.select(*CUSTOMER_KEY), before=batch_id
                )
            )
            self.activity.upsert(
                batch_id,
                _aggregate_activity(incoming_events.unionByName(stored_events)),
            )
        self.publish(batch_id)
