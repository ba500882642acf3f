"""Helpers for running NumPy and Arrow code in Spark tasks on size-bounded slices of rows."""

import os
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, inline
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lapsewatch.llm.joins import unique_column_name

# Intermediate arrays are tens of times larger than the input text; this keeps them close to CPU cache size.
SLICE_BYTES = 2**19

# Takes one Arrow array per input column, text column first, and returns one array per output column.
BatchFunction = Callable[..., Sequence]


def ensure_worker_imports(df: DataFrame) -> DataFrame:
    """Add this package to the Python workers' ``PYTHONPATH`` in local mode and return ``df`` unchanged.

    On a cluster the package must be installed or shipped with ``--py-files``.
    """
    sc = df.sparkSession.sparkContext
    project_root = str(Path(__file__).resolve().parents[2])
    python_paths = [
        path for path in sc.environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if sc.master.startswith("local") and project_root not in python_paths:
        sc.environment["PYTHONPATH"] = os.pathsep.join([*python_paths, project_root])
    return df


def list_array(offsets: np.ndarray, values) -> pa.ListArray:
    """Build an Arrow list array whose i-th element is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _compute_in_slices(
    batch_fn: BatchFunction, columns: Sequence[pa.Array], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    byte_lengths = pc.binary_length(columns[0]).fill_null(0).to_numpy()
    split_indices = (
        np.flatnonzero(np.diff(np.cumsum(byte_lengths, dtype=np.int64) // SLICE_BYTES))
        + 1
    )
    for start, end in pairwise([0, *split_indices.tolist(), len(byte_lengths)]):
        results = batch_fn(*(column[start:end] for column in columns))
        arrays = [
            pa.array(result, field.type)
            for result, field in zip(results, schema, strict=True)
        ]
        yield pa.RecordBatch.from_arrays(arrays, schema=schema)


def with_computed_columns(
    df: DataFrame,
    batch_fn: BatchFunction,
    input_cols: Sequence[Column | str],
    schema: str,
) -> DataFrame:
    """Add or replace the columns in ``schema`` without a shuffle. Only ``input_cols`` are serialized to Python."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def compute_batch(*columns: pa.Array) -> pa.Array:
        batches = _compute_in_slices(batch_fn, columns, arrow_schema)
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    struct_col = unique_column_name(df, "computed")
    computed_df = (
        ensure_worker_imports(df)
        .select(
            "*", arrow_udf(compute_batch, spark_schema)(*input_cols).alias(struct_col)
        )
        .drop(*spark_schema.names)
    )
    # Expanding the struct with a generator prevents a downstream filter from evaluating the UDF twice.
    return computed_df.select("*", inline(array(struct_col))).drop(struct_col)


def map_slices(df: DataFrame, batch_fn: BatchFunction, schema: str) -> DataFrame:
    """Map each slice of ``df`` to any number of rows matching ``schema``. The first input column must be text."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _compute_in_slices(batch_fn, batch.columns, arrow_schema)

    return ensure_worker_imports(df).mapInArrow(map_batches, spark_schema)
