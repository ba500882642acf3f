"""Incrementally merge the feed into the ledger's RFM table, one arrival month per batch."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, xxhash64

from lapsewatch import storage
from lapsewatch.functions.calendar import month_start
from lapsewatch.schemas import INVOICE_LINES
from lapsewatch.streaming.arrivals import unseen
from lapsewatch.streaming.live_rfm import LiveRfm


def _pending_months(job: LiveRfm, purchases: DataFrame) -> dict[date, str]:
    """Map each arrival month with no commit marker for its exact content to its marker path, in month order."""
    hash_inputs = [
        expr for name in INVOICE_LINES.names for expr in (col(name), isnull(name))
    ]
    # Summing the row hashes makes the checksum independent of row order.
    checksum_expr = F.sum(xxhash64(*hash_inputs).cast("decimal(38,0)"))
    marker_paths = {
        month: storage.join(
            job.path("receipts"), f"{month}_{line_count}_{checksum}.json"
        )
        for month, line_count, checksum in sorted(
            purchases.groupBy("month").agg(count("*"), checksum_expr).collect()
        )
    }
    return {
        month: path
        for month, path in marker_paths.items()
        if not storage.exists(job.spark, path)
    }


def merge_feed(ledger: DataFrame, feed: DataFrame, state_dir: str) -> DataFrame:
    """Merge the feed into the RFM table stored in ``state_dir``, which is initialised from the ledger.

    ``feed`` may be the full history or only the latest increment. Lines are deduplicated against both
    the feed and the ledger, so the merge is idempotent. The ``change`` column marks each row as
    ``new``, ``updated`` or ``unchanged`` by the feed.
    """
    job = LiveRfm(ledger.sparkSession, state_dir, ledger)
    job.load_ledger()
    job.finish_last_batch()
    purchases = job.purchases(
        feed.withColumn("month", month_start(col("received_ts"))), keep=["month"]
    )
    if pending := _pending_months(job, purchases):
        with storage.scratch_tables(job.spark) as materialize:
            # Scan the ledger and earlier batches once for all pending months rather than once per month.
            pending_lines = purchases.filter(col("month").isin(*pending))
            existing_lines = job.booked.read(like=pending_lines).union(
                job.lines.read(like=pending_lines)
            )
            new_lines = materialize(
                unseen(
                    pending_lines, existing_lines, INVOICE_LINES.names
                ).sortWithinPartitions("month")
            )
            for batch_id, (month, marker_path) in enumerate(
                pending.items(), job.totals.changes.last_batch() + 1
            ):
                job.merge(
                    new_lines.filter(col("month") == month), batch_id, all_new=True
                )
                storage.write_json(job.spark, marker_path, {"batch": batch_id})
    return job.result_with_changes()
