"""Daily data quality metrics for the invoice feed."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from lapsewatch.frames import cached
from lapsewatch.functions.calendar import is_late_arrival
from lapsewatch.operators.quality import has_invalid_value
from lapsewatch.streaming.batch_tables import UpsertTable
from lapsewatch.streaming.job import MicroBatchJob

LATENESS_THRESHOLD = timedelta(hours=24)

_COUNTS_SCHEMA = (
    "received_date date, received_lines bigint, missing_description bigint, missing_customer bigint, "
    "missing_time bigint, invalid_value bigint, late_lines bigint"
)


def compute_daily_quality_counts(
    feed_df: DataFrame, lateness_threshold: timedelta = LATENESS_THRESHOLD
) -> DataFrame:
    """Count total lines and lines failing each quality check per received date. Accepts batch or streaming input."""
    return feed_df.groupBy(col("received_ts").cast("date").alias("received_date")).agg(
        count("*").alias("received_lines"),
        count_if(col("description").isNull()).alias("missing_description"),
        count_if(col("customer_id").isNull()).alias("missing_customer"),
        count_if(col("invoice_ts").isNull()).alias("missing_time"),
        count_if(has_invalid_value()).alias("invalid_value"),
        count_if(is_late_arrival(lateness_threshold)).alias("late_lines"),
    )


class QualityCounts(MicroBatchJob):
    """Incrementally update the daily counts of incomplete, invalid and late lines. No rows are dropped.

    The only state is the counts table, which has one small row per day. A streaming aggregation would
    also commit a state file for every shuffle partition in every micro-batch.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.counts = UpsertTable(
            spark, self.path("counts"), _COUNTS_SCHEMA, ["received_date"]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(compute_daily_quality_counts(batch_df)) as daily_df:
            self.counts.accumulate(
                batch_id,
                daily_df,
                touched=daily_df,
                sums=daily_df.drop("received_date").columns,
            )

    def result(self) -> DataFrame:
        return self.counts.read()
