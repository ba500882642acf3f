"""Helpers for paths, small JSON documents and scratch tables on any Spark-accessible file system."""

import json
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from typing import Any, NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

# Writes a DataFrame to storage and returns a DataFrame that reads it back.
Materializer = Callable[[DataFrame], DataFrame]


def join(base_path: str, *names: str) -> str:
    """Append segments to a path or URI."""
    return "/".join([str(base_path).rstrip("/"), *names])


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def file_size(spark: SparkSession, uri: str) -> int:
    """Return a file's size in bytes. ``uri`` is percent-encoded, as returned by ``DataFrame.inputFiles``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, unquote(uri))
    return file_system.getFileStatus(hadoop_path).getLen()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


class PathStats(NamedTuple):
    """File count and total bytes under a path, and the modification time of the path itself."""

    files: int
    size: int
    modified: int


def get_path_stats(spark: SparkSession, pattern: str) -> PathStats:
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    file_count = total_bytes = last_modified = 0
    for status in file_system.globStatus(hadoop_path) or []:
        summary = file_system.getContentSummary(status.getPath())
        file_count = file_count + summary.getFileCount()
        total_bytes = total_bytes + summary.getLength()
        last_modified = max(last_modified, status.getModificationTime())
    return PathStats(file_count, total_bytes, last_modified)


def write_json(spark: SparkSession, path: str, document: dict[str, Any]) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(json.dumps(document, indent=2, default=str).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Read the JSON document at ``path``. Return None if it is missing or invalid, e.g. after a partial write."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet table and read it back, so downstream steps do not recompute ``df``."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A path nobody has used yet, inside the shared folder named by ``spark.checkpoint.dir``."""
    return join(_get_shared_dir(spark), f"{label}-{uuid.uuid4().hex}")


def _get_shared_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return _get_local_temp_dir()


@cache
def _get_local_temp_dir() -> str:
    return Path(tempfile.mkdtemp(prefix="lapsewatch-")).as_uri()


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Truncate the lineage of ``df`` by writing it to the shared directory, where it survives executor loss."""
    return write_table(df, new_scratch_path(df.sparkSession, label))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that materializes DataFrames as scratch tables, which are deleted on exit."""
    scratch_dir = new_scratch_path(spark, "scratch")
    try:
        yield lambda df: write_table(df, join(scratch_dir, uuid.uuid4().hex))
    finally:
        file_system, hadoop_path = _resolve_hadoop_path(spark, scratch_dir)
        file_system.delete(hadoop_path, True)
