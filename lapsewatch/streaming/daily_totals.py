"""Daily revenue and customer counts per country, aggregated by sale date."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lapsewatch.frames import cached, run_concurrently
from lapsewatch.functions.calendar import is_late_arrival, sale_date
from lapsewatch.functions.numbers import TOTAL_TYPE, line_amount, round_to_cents
from lapsewatch.operators import cleaning
from lapsewatch.schemas import INVOICE_FEED
from lapsewatch.streaming.arrivals import (
    DATED_LINES_SCHEMA,
    LineHistory,
    sale_date_partition,
    unseen,
)
from lapsewatch.streaming.batch_tables import AppendTable, UpsertTable
from lapsewatch.streaming.job import MicroBatchJob

ALLOWED_LATENESS = timedelta(days=7)

_DAY_KEY = ("sale_date", "country")
_MEASURES = ("valid_lines", "invoices", "customers", "amount")
_TOTALS_SCHEMA = f"sale_date date, country string, valid_lines bigint, invoices bigint, customers bigint, amount {TOTAL_TYPE}"


class DailyCountryTotals(MicroBatchJob):
    """Maintain exact daily totals, and quarantine rows that arrive too late or are missing a timestamp.

    Lateness is measured per row, from sale time to arrival time. A watermark would depend on other rows,
    so one mistyped future date, or a replay with different batch boundaries, would change the totals.
    """

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        allowed_lateness: timedelta = ALLOWED_LATENESS,
    ):
        super().__init__(spark, job_dir)
        self.allowed_lateness = allowed_lateness
        self.set_aside = AppendTable(spark, self.path("set_aside"), INVOICE_FEED)
        self.lines = LineHistory(spark, self.path("lines"))
        self.totals = UpsertTable(
            spark, self.path("totals"), _TOTALS_SCHEMA, _DAY_KEY, sale_date_partition()
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        is_on_time = is_late_arrival(self.allowed_lateness).eqNullSafe(False)
        valid_lines = cleaning.valid_lines(batch_df.filter(is_on_time)).withColumn(
            "sale_date", sale_date()
        )
        run_concurrently(
            self.spark,
            lambda: self.set_aside.append(batch_id, batch_df.filter(~is_on_time)),
            lambda: self._add(valid_lines.select(*DATED_LINES_SCHEMA.names), batch_id),
        )

    def _add(self, lines: DataFrame, batch_id: int) -> None:
        with cached(lines):
            self.lines.take_in(batch_id, lines)
        new_lines = self.lines.batch(batch_id)
        history = self.lines.read(before=batch_id, like=new_lines)

        def get_distinct_count_increments(column: str, count_column: str) -> DataFrame:
            keys = [*_DAY_KEY, column]
            non_null_rows = new_lines.filter(col(column).isNotNull()).select(*keys)
            return unseen(non_null_rows, history, keys).select(
                *_DAY_KEY, lit(1).alias(count_column)
            )

        increment_dfs = [
            new_lines.select(
                *_DAY_KEY, lit(1).alias("valid_lines"), line_amount().alias("amount")
            ),
            get_distinct_count_increments("invoice", "invoices"),
            get_distinct_count_increments("customer_id", "customers"),
        ]
        increments = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), increment_dfs
        )
        self.totals.accumulate(batch_id, increments, touched=new_lines, sums=_MEASURES)

    def result(self) -> DataFrame:
        return self.totals.read().withColumn("amount", round_to_cents(col("amount")))
