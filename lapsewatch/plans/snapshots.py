"""Backfill historical snapshots of the RFM table."""

from datetime import date

from pyspark.sql import DataFrame

from lapsewatch.functions.calendar import month_ends
from lapsewatch.operators import cleaning
from lapsewatch.operators.history import rfm_snapshots


def backfill_snapshots(
    raw: DataFrame, path: str, first_month: date, last_month: date
) -> DataFrame:
    """Write month-end RFM snapshots to a table partitioned by ``snapshot_date`` and return the full table.

    Dynamic partition overwrite replaces only the months being written, so a single month can be rerun.
    """
    snapshots = rfm_snapshots(
        cleaning.purchases(raw), month_ends(first_month, last_month)
    )
    writer = snapshots.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.partitionBy("snapshot_date").parquet(path)
    return (
        raw.sparkSession.read.schema(snapshots.schema)
        .parquet(path)
        .select(*snapshots.columns)
    )
