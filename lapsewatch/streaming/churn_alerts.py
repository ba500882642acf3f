"""Churn alerts for low-frequency customers who become inactive."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    get,
    lit,
    posexplode,
    size,
    struct,
    when,
)

from lapsewatch.frames import cached
from lapsewatch.functions.conditions import all_of
from lapsewatch.functions.rules import CHURN
from lapsewatch.reporting import collect_metrics
from lapsewatch.schemas import CUSTOMER_KEY
from lapsewatch.streaming.activity import ActivityJob
from lapsewatch.streaming.batch_tables import UpsertTable, key_bucket_partition

RAISED = "raised"
CLOSED = "closed"
CORRECTED = "corrected"
WITHDRAWN = "withdrawn"

_ALERT_KEY = (*CUSTOMER_KEY, "last_purchase_date")
_ALERTS_SCHEMA = (
    "customer_id bigint, country string, last_purchase_date date, frequency bigint, alert_date date, "
    "returned_date date, action string"
)


def _compute_expected_alerts(activity: DataFrame, as_of_date: date | None) -> DataFrame:
    """Return one alert per inactivity period, past or ongoing at ``as_of_date``, that meets the churn rule."""
    purchases = activity.drop("last_purchase_date").select(
        "*", posexplode("purchase_dates").alias("position", "last_purchase_date")
    )
    purchase_date = col("last_purchase_date")
    next_purchase_date = get("purchase_dates", col("position") + 1)
    invoices_to_date = F.filter(
        "first_invoices", lambda invoice: invoice["sale_date"] <= purchase_date
    )
    inactivity_periods = purchases.select(
        *_ALERT_KEY,
        size(invoices_to_date).cast("bigint").alias("frequency"),
        date_add(purchase_date, CHURN.recency_above + 1).alias("alert_date"),
        next_purchase_date.alias("returned_date"),
        datediff(coalesce(next_purchase_date, lit(as_of_date)), purchase_date).alias(
            "recency_days"
        ),
    )
    return inactivity_periods.filter(CHURN.holds()).drop("recency_days")


def _diff_alerts(expected: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the changes from the ``existing`` to the ``expected`` alerts, each labelled with its ``action``."""
    new, old = col("new"), col("old")
    joined = expected.select(struct(*expected.columns).alias("new")).join(
        existing.select(struct(*expected.columns).alias("old")),
        all_of(new[name].eqNullSafe(old[name]) for name in _ALERT_KEY),
        "full",
    )
    action = (
        when(old.isNull(), RAISED)
        .when(new.isNull(), WITHDRAWN)
        .when(old["returned_date"].isNull() & new["returned_date"].isNotNull(), CLOSED)
        .otherwise(CORRECTED)
    )
    changed = joined.filter(~new.eqNullSafe(old))
    return changed.select(
        coalesce(new, old).alias("alert"), action.alias("action")
    ).select("alert.*", "action")


def _exclude_withdrawn_alerts(alerts: DataFrame) -> DataFrame:
    return alerts.filter(col("action") != WITHDRAWN).drop("action")


class ChurnAlerts(ActivityJob):
    """Raise an alert when a customer becomes a churn candidate, and close it when they buy again.

    Late-arriving lines can correct or withdraw alerts. Each batch stores only its changes, so
    ``alerts.changes`` also serves as a change feed for downstream consumers.
    """

    def __init__(
        self, spark: SparkSession, job_dir: str, ledger: DataFrame | None = None
    ):
        super().__init__(spark, job_dir, ledger)
        self.alerts = UpsertTable(
            spark,
            self.path("alerts"),
            _ALERTS_SCHEMA,
            _ALERT_KEY,
            key_bucket_partition(*CUSTOMER_KEY),
        )

    def _today(self, before: int) -> date | None:
        """Return the current date in event time: the latest purchase date across all customers."""
        return collect_metrics(
            self.activity.changes.read(before).agg(
                F.max("last_purchase_date").alias("today")
            )
        )["today"]

    def publish(self, batch_id: int) -> None:
        if self.alerts.has(batch_id):
            return
        previous_date = self._today(batch_id)
        as_of_date = self._today(batch_id + 1)
        threshold_date = date_add("last_purchase_date", CHURN.recency_above)
        newly_inactive = self.activity.changes.read(batch_id).filter(
            (threshold_date >= previous_date) & (threshold_date < as_of_date)
        )
        changed = self.activity.changes.batch(batch_id)
        with cached(
            changed.unionByName(newly_inactive).select(*CUSTOMER_KEY).distinct()
        ) as affected_keys:
            expected = _compute_expected_alerts(
                self.activity.look_up(affected_keys, before=batch_id + 1), as_of_date
            )
            self.alerts.upsert(
                batch_id,
                _diff_alerts(
                    expected,
                    _exclude_withdrawn_alerts(
                        self.alerts.look_up(affected_keys, before=batch_id)
                    ),
                ),
            )

    def result(self) -> DataFrame:
        return _exclude_withdrawn_alerts(self.alerts.read())
