"""Base classes for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lapsewatch import storage
from lapsewatch.functions.calendar import sale_date
from lapsewatch.operators import cleaning
from lapsewatch.reporting import collect_metrics
from lapsewatch.schemas import INVOICE_LINES
from lapsewatch.streaming.arrivals import DATED_LINES_SCHEMA, LineHistory
from lapsewatch.streaming.batch_tables import HISTORY


class StreamJob(ABC):
    """A job that stores its tables and checkpoint in one directory and resumes from it on restart."""

    def __init__(self, spark: SparkSession, job_dir: str):
        self.spark = spark
        self.folder = job_dir

    def path(self, name: str) -> str:
        return storage.join(self.folder, name)

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Run any setup and return the configured writer for ``stream``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval`` (e.g. "1 hour"). If omitted, process available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.writer(stream)
            .option("checkpointLocation", self.path("checkpoint"))
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(stream).awaitTermination()
        return self.result()


class MicroBatchJob(StreamJob):
    """A job that applies each micro-batch to its tables using ``foreachBatch``."""

    def prepare(self) -> None:
        """Run setup before the first batch. Must be idempotent."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Batches arrive in ID order, and the latest one may be replayed."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        self.prepare()
        return stream.writeStream.foreachBatch(self.apply)


class FeedJob(MicroBatchJob):
    """A job that cleans incoming invoice lines using the ledger's IQR outlier fences.

    The fences are computed on the first run and persisted, so filtering never depends on batch boundaries.
    ``ledger`` can be omitted when the job is only used to read its result.
    """

    def __init__(
        self, spark: SparkSession, job_dir: str, ledger: DataFrame | None = None
    ):
        super().__init__(spark, job_dir)
        self.ledger = ledger
        self.fences = storage.read_json(spark, self.path("fences.json"))
        self.booked = LineHistory(
            spark, self.path("ledger_lines"), history_in_order=True
        )

    def pin_fences(self, fences: DataFrame) -> None:
        if self.fences is None:
            self.fences = collect_metrics(fences)
            storage.write_json(self.spark, self.path("fences.json"), self.fences)

    def prepare(self) -> None:
        self.pin_fences(
            cleaning.compute_ledger_fences(self.ledger.select(*INVOICE_LINES.names))
        )

    def book_ledger(self) -> None:
        """Write the ledger's distinct valid lines once, partitioned by sale date, for jobs that need line lookups."""
        valid_lines = cleaning.valid_lines(self.ledger.select(*INVOICE_LINES.names))
        # Range partitioning by time co-locates duplicates and same-day rows; the other columns split skewed timestamps.
        distinct_lines = cleaning.drop_duplicate_rows(
            valid_lines,
            ranges_of=["invoice_ts", "invoice", "customer_id", "stock_code"],
        )
        self.booked.append(HISTORY, distinct_lines.withColumn("sale_date", sale_date()))
        if self.fences is None:
            self.pin_fences(cleaning.iqr_fences(self.booked.read()))

    def clean(self, lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Return valid lines within the outlier fences, with ``sale_date`` added. Duplicates are retained."""
        dated_lines = lines.withColumn("sale_date", sale_date())
        return (
            cleaning.valid_lines(dated_lines)
            .filter(cleaning.within_fences(self.fences))
            .select(*DATED_LINES_SCHEMA.names, *keep)
        )

    def purchases(self, lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Return the ``clean`` lines that have a non-null ``invoice_ts``."""
        return self.clean(lines, keep).filter("invoice_ts IS NOT NULL")
