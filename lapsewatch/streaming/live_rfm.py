"""An RFM table updated incrementally from the invoice feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from lapsewatch import storage
from lapsewatch.frames import cached
from lapsewatch.functions.numbers import TOTAL_TYPE, line_amount
from lapsewatch.operators import cleaning
from lapsewatch.operators.rfm import rfm_from_totals
from lapsewatch.schemas import CUSTOMER_KEY
from lapsewatch.streaming.arrivals import LineHistory, unseen
from lapsewatch.streaming.batch_tables import (
    HISTORY,
    AppendTable,
    UpsertTable,
    key_bucket_partition,
)
from lapsewatch.streaming.job import FeedJob

_INVOICE_KEY = (*CUSTOMER_KEY, "invoice")
_INVOICES_SCHEMA = "customer_id bigint, country string, invoice string"
_TOTALS_SCHEMA = (
    "customer_id bigint, country string, last_purchase_ts timestamp_ntz, frequency bigint, "
    f"amount {TOTAL_TYPE}, in_ledger boolean, in_feed boolean"
)


def _build_source_flags(in_ledger: bool) -> dict[str, Column]:
    return {"in_ledger": lit(in_ledger), "in_feed": lit(not in_ledger)}


class LiveRfm(FeedJob):
    """Upsert totals for the customers affected by each batch. Late and resent lines are counted exactly once.

    Amounts are stored unrounded, and recency is computed at read time, so rows do not need to be
    rewritten as time advances.
    """

    def __init__(
        self, spark: SparkSession, job_dir: str, ledger: DataFrame | None = None
    ):
        super().__init__(spark, job_dir, ledger)
        self.lines = LineHistory(spark, self.path("lines"))
        self.invoices = AppendTable(
            spark,
            self.path("invoices"),
            _INVOICES_SCHEMA,
            key_bucket_partition(*_INVOICE_KEY),
        )
        self.totals = UpsertTable(
            spark,
            self.path("totals"),
            _TOTALS_SCHEMA,
            CUSTOMER_KEY,
            key_bucket_partition(*CUSTOMER_KEY),
        )

    def load_ledger(self) -> None:
        """Backfill customer totals from the ledger. Subsequent batches must exclude lines already in the ledger."""
        self.book_ledger()
        if self.totals.has(HISTORY):
            return
        purchases = self.booked.read().filter(
            cleaning.within_fences(self.fences) & cleaning.has_required_rfm_values()
        )
        invoice_totals = purchases.groupBy(*_INVOICE_KEY).agg(
            F.max("invoice_ts").alias("latest"), F.sum(line_amount()).alias("amount")
        )
        with storage.scratch_tables(self.spark) as materialize:
            invoices = materialize(invoice_totals)
            customer_totals = invoices.groupBy(*CUSTOMER_KEY).agg(
                F.max("latest").alias("last_purchase_ts"),
                count("invoice").alias("frequency"),
                F.sum("amount").alias("amount"),
            )
            self.invoices.append(HISTORY, invoices)
            self.totals.upsert(
                HISTORY,
                customer_totals.withColumns(_build_source_flags(in_ledger=True)),
            )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(self.purchases(batch_df)) as purchases:
            self.merge(purchases, batch_id)

    def merge(self, purchases: DataFrame, batch_id: int, all_new: bool = False) -> None:
        """Write the new lines, then the new invoices, then the updated totals.

        Set ``all_new`` if the caller has already removed duplicates and previously stored lines.
        """
        if all_new:
            self.lines.append(batch_id, purchases)
        else:
            self.lines.take_in(batch_id, purchases)
        self.finish_last_batch()

    def finish_last_batch(self) -> None:
        """Update invoices and totals from the last committed batch of lines.

        This depends only on stored data, so it also recovers an interrupted batch.
        """
        batch_id = self.lines.last_batch()
        if self.totals.has(batch_id):
            return
        new_lines = self.lines.batch(batch_id)
        existing_invoices = self.invoices.read(before=batch_id, like=new_lines)
        self.invoices.append(
            batch_id,
            unseen(new_lines.select(*_INVOICE_KEY), existing_invoices, _INVOICE_KEY),
        )
        new_invoices = self.invoices.batch(batch_id)

        spend_increments = new_lines.select(
            *CUSTOMER_KEY,
            col("invoice_ts").alias("last_purchase_ts"),
            line_amount().alias("amount"),
        )
        frequency_increments = new_invoices.select(
            *CUSTOMER_KEY, col("invoice").isNotNull().cast("bigint").alias("frequency")
        )
        self.totals.accumulate(
            batch_id,
            spend_increments.unionByName(
                frequency_increments, allowMissingColumns=True
            ).withColumns(_build_source_flags(in_ledger=False)),
            touched=new_lines,
            sums=["frequency", "amount"],
            maxima=["last_purchase_ts", "in_ledger", "in_feed"],
        )

    def result_with_changes(self) -> DataFrame:
        """Return the RFM table with a ``change`` column: new, updated or unchanged relative to the ledger."""
        change_type = (
            when(~col("in_ledger"), "new")
            .when(col("in_feed"), "updated")
            .otherwise("unchanged")
        )
        return rfm_from_totals(
            self.totals.read().withColumn("change", change_type), keep=["change"]
        )

    def result(self) -> DataFrame:
        return self.result_with_changes().drop("change")
