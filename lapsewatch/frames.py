"""Small DataFrame helpers shared by every layer of the library."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


class MissingColumnsError(ValueError):
    """Raised when a DataFrame is missing columns required by a step."""


def require_columns(df: DataFrame, columns: Iterable[str], step: str) -> DataFrame:
    """Return ``df``, failing fast if any of ``columns`` is missing."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise MissingColumnsError(
            f"{step} needs the columns {missing}; the input has {df.columns}"
        )
    return df


def column_named(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as a model's centroids.

    Using Arrow produces a relation of known size that can be read without a Python worker.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def as_scalar_subquery(single_row_df: DataFrame) -> Column:
    """Convert a single-row DataFrame to a struct-valued scalar subquery, usable without a join."""
    return single_row_df.select(struct("*")).scalar()


def with_pushdown_barrier(df: DataFrame) -> DataFrame:
    """Return the same rows while blocking predicate and projection pushdown into ``df``.

    Two branches over an aggregate behind the barrier keep identical plans, so Spark reuses one shuffle
    for both. Filtering on a column computed behind the barrier does not re-evaluate its expression.
    """
    return df.select(inline(array(struct("*"))))


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of the ``with`` block. Lost blocks are recomputed from lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
