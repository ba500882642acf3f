"""Read text files as numbered lines, the input format for parsing and auditing exports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    regexp_replace,
)

from lapsewatch import schemas, storage
from lapsewatch.sources.tables import BATCH_BYTES

_SPLIT_KEY = ["file_name", "split_start"]


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("split_start"),
        regexp_replace("value", r"\A\uFEFF", "").alias("line_text"),
    )


def add_line_numbers(lines: DataFrame, materialize: storage.Materializer) -> DataFrame:
    """Add 1-based line numbers within each file. ``lines`` must come directly from a file scan.

    Large files are read in multiple splits. A line number is the position within the split plus the row
    count of earlier splits, which avoids processing a whole file in one task. The generated row IDs are
    materialized to keep them stable.
    """
    indexed_lines = materialize(
        lines.withColumn("place", monotonically_increasing_id())
    )
    split_stats = indexed_lines.groupBy(*_SPLIT_KEY).agg(
        F.min("place").alias("first_place"), count("*").alias("size")
    )
    cumulative_window = Window.partitionBy("file_name").orderBy("split_start")
    split_stats = split_stats.withColumn(
        "lines_before", F.sum("size").over(cumulative_window) - col("size")
    )
    line_no = col("lines_before") + col("place") - col("first_place") + 1
    return (
        indexed_lines.join(split_stats, _SPLIT_KEY)
        .withColumn("line_no", line_no)
        .select(*schemas.TEXT_LINES.names)
    )


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files at ``path`` as one row per line: ``file_name``, ``line_no``, ``line_text``."""
    return add_line_numbers(
        _with_file_metadata(spark.read.text(path)),
        partial(storage.materialize, label="lines"),
    )


def stream_text_lines(
    spark: SparkSession, path: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream lines from text files as they arrive. Callers must apply ``add_line_numbers`` to each batch."""
    return _with_file_metadata(
        spark.readStream.option("maxBytesPerTrigger", batch_bytes).text(path)
    )
