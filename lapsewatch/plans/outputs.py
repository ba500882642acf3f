"""Write a job's output tables."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from lapsewatch import storage
from lapsewatch.frames import run_concurrently


def write_tables(
    tables: Mapping[str, DataFrame], output_path: str
) -> dict[str, DataFrame]:
    """Concurrently overwrite one Parquet directory per table and return the written tables, keyed by name."""
    spark = next(iter(tables.values())).sparkSession
    write_tasks = [
        partial(storage.write_table, df, storage.join(output_path, name))
        for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, *write_tasks), strict=True))
