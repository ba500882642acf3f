"""Streaming ingestion of invoice CSV exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from lapsewatch import storage
from lapsewatch.frames import cached, run_concurrently
from lapsewatch.schemas import INVOICE_LINES
from lapsewatch.sources.invoice_exports import parse_invoice_lines
from lapsewatch.sources.quarantine import (
    OK,
    QUARANTINE_SCHEMA,
    SKIPPED,
    UNTYPED,
    WRONG_FIELD_COUNT,
    select_quarantined_lines,
)
from lapsewatch.sources.text_lines import add_line_numbers
from lapsewatch.streaming.batch_tables import AppendTable, UpsertTable
from lapsewatch.streaming.job import MicroBatchJob

_STATUS_BY_COUNT_COLUMN = {
    "skipped_lines": SKIPPED,
    "malformed_lines": WRONG_FIELD_COUNT,
    "untyped_lines": UNTYPED,
    "loaded_lines": OK,
}
_AUDIT_SCHEMA = (
    "file_name string, skipped_lines bigint, malformed_lines bigint, untyped_lines bigint, loaded_lines bigint, "
    "latest_invoice_ts timestamp_ntz"
)


class InvoiceFiles(MicroBatchJob):
    """Append successfully parsed export lines, quarantine invalid ones and maintain one audit row per file.

    The input is either ``stream_text_lines`` over a landing directory or a table of numbered lines, in
    which case a file may span several batches.
    """

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        self.lines = AppendTable(spark, self.path("lines"), INVOICE_LINES)
        self.quarantine = AppendTable(spark, self.path("quarantine"), QUARANTINE_SCHEMA)
        self.audit = UpsertTable(
            spark, self.path("audit"), _AUDIT_SCHEMA, ["file_name"]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with storage.scratch_tables(self.spark) as materialize:
            lines = (
                batch_df
                if "line_no" in batch_df.columns
                else add_line_numbers(batch_df, materialize)
            )
            with cached(parse_invoice_lines(lines)) as parsed:
                run_concurrently(
                    self.spark,
                    lambda: self.lines.append(
                        batch_id, parsed.filter(col("status") == OK)
                    ),
                    lambda: self.quarantine.append(
                        batch_id,
                        select_quarantined_lines(parsed, [WRONG_FIELD_COUNT, UNTYPED]),
                    ),
                    lambda: self._audit(parsed, batch_id),
                )

    def _audit(self, parsed: DataFrame, batch_id: int) -> None:
        status = col("status")
        file_stats = parsed.groupBy("file_name").agg(
            *[
                count_if(status == status_value).alias(name)
                for name, status_value in _STATUS_BY_COUNT_COLUMN.items()
            ],
            F.max(when(status == OK, col("invoice_ts"))).alias("latest_invoice_ts"),
        )
        self.audit.accumulate(
            batch_id,
            file_stats,
            touched=parsed,
            sums=list(_STATUS_BY_COUNT_COLUMN),
            maxima=["latest_invoice_ts"],
        )

    def result(self) -> DataFrame:
        return self.audit.read()
