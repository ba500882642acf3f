"""Clean and deduplicate the invoice feed."""

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.frames import cached
from lapsewatch.schemas import INVOICE_LINES
from lapsewatch.streaming.arrivals import LineHistory, unseen
from lapsewatch.streaming.job import FeedJob


class CleanLines(FeedJob):
    """Append each clean feed line exactly once, skipping lines already in the ledger."""

    def __init__(
        self, spark: SparkSession, job_dir: str, ledger: DataFrame | None = None
    ):
        super().__init__(spark, job_dir, ledger)
        self.lines = LineHistory(spark, self.path("lines"))

    def prepare(self) -> None:
        self.book_ledger()

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(self.clean(batch_df)) as incoming_lines:
            history = self.booked.read(batch_id, like=incoming_lines).union(
                self.lines.read(batch_id, like=incoming_lines)
            )
            self.lines.append(
                batch_id, unseen(incoming_lines, history, INVOICE_LINES.names)
            )

    def result(self) -> DataFrame:
        return self.lines.read().drop("sale_date")
