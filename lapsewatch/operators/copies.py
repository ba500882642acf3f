"""Skew-aware aggregation on full-row keys, with bounded task sizes.

Nearly all invoice lines are distinct. Spark's default map-side aggregation would hold a whole input split
in a hash table while barely reducing the shuffle, so rows are repartitioned first. Only skewed buckets,
such as those of a heavily duplicated line, are partially aggregated before the shuffle.
"""

import math
from collections.abc import Sequence
from statistics import fmean
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, when, xxhash64

from lapsewatch import storage
from lapsewatch.frames import column_named
from lapsewatch.functions.conditions import all_not_null

BUNDLE = "_bundle"

# Target input size per task: a few hundred thousand lines.
PARQUET_BYTES_PER_TASK = 4 * 2**20
TEXT_BYTES_PER_TASK = 16 * 2**20
ROWS_PER_TASK = 500_000
CROWD_ROWS = 500_000

_CROWD_SAMPLE_ROWS = 50
_FEW_TASKS = 4
_FILES_MEASURED = 32
_MAX_STRETCH = 8
_CHECKOUT = ("invoice", "invoice_ts", "customer_id")


def _is_parquet(path: str) -> bool:
    return path.endswith(".parquet")


def _estimate_task_count(df: DataFrame) -> int:
    """Estimate the task count from the input file sizes of ``df``. Return 0 if it has no input files."""
    spark = df.sparkSession
    files = sorted(df.inputFiles())
    if not files:
        return 0
    tasks_per_file = fmean(
        storage.file_size(spark, path)
        / (PARQUET_BYTES_PER_TASK if _is_parquet(path) else TEXT_BYTES_PER_TASK)
        for path in files[:: math.ceil(len(files) / _FILES_MEASURED)]
    )
    return math.ceil(tasks_per_file * len(files))


def _cap_tasks_for_bypass_shuffle(spark: SparkSession, num_tasks: int) -> int:
    """Cap the task count when doing so lets Spark use the bypass merge shuffle and skip a sort.

    Up to ``bypassMergeThreshold`` partitions, map tasks stream rows to the shuffle files. Above it, they buffer
    and sort their whole split, which takes more memory than a task of ``_MAX_STRETCH`` times the usual size.
    """
    bypass_threshold = int(
        spark.sparkContext.getConf().get(
            "spark.shuffle.sort.bypassMergeThreshold", "200"
        )
    )
    if (
        spark.sparkContext.defaultParallelism
        <= bypass_threshold
        < num_tasks
        <= bypass_threshold * _MAX_STRETCH
    ):
        return bypass_threshold
    return num_tasks


def with_bucket_id(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the ``BUNDLE`` column, a hash bucket ID shared by rows with equal ``keys``.

    If ``keys`` include the checkout columns, all lines of a checkout share a bucket. Co-located lines compress
    well and can be partially aggregated by invoice before a later shuffle. Lines with a null invoice or
    timestamp are hashed on all keys.
    """
    bucket_id = xxhash64(*map(column_named, keys))
    if set(_CHECKOUT) <= set(keys):
        bucket_id = when(
            all_not_null(["invoice", "invoice_ts"]), xxhash64(*_CHECKOUT)
        ).otherwise(bucket_id)
    return df.withColumn(BUNDLE, bucket_id)


class SkewStats(NamedTuple):
    """IDs of skewed buckets (over roughly ``CROWD_ROWS`` rows) and the estimated total row count of the rest."""

    crowded: Sequence[int] = ()
    other_rows: int = 0


def estimate_skew(df: DataFrame, keys: Sequence[str]) -> SkewStats:
    """Estimate bucket sizes from a sample to detect skew.

    Sampling is skipped for small inputs and for text files, where parsing twice costs far more than the skew.
    """
    if (
        not all(map(_is_parquet, df.inputFiles()))
        or 0 < _estimate_task_count(df) <= _FEW_TASKS
    ):
        return SkewStats()
    fraction = _CROWD_SAMPLE_ROWS / CROWD_ROWS
    is_skewed = col("count") > _CROWD_SAMPLE_ROWS
    bucket_counts = (
        with_bucket_id(df.sample(fraction, seed=0), keys).groupBy(BUNDLE).count()
    )
    [(skewed_buckets, unskewed_count)] = bucket_counts.agg(
        collect_list(when(is_skewed, col(BUNDLE))),
        F.sum(when(~is_skewed, col("count"))),
    ).collect()
    return SkewStats(sorted(skewed_buckets), round((unskewed_count or 0) / fraction))


def aggregate_by_keys(
    df: DataFrame,
    keys: Sequence[str],
    *aggs: Column,
    census: SkewStats | None = None,
    ranges_of: Sequence[str] = (),
) -> DataFrame:
    """Return one row per distinct combination of ``keys``, with the aggregates in ``aggs``.

    Skew statistics are estimated unless passed as ``census``. They affect the shuffle, never the result.
    If ``ranges_of`` is given, rows are range-partitioned by those keys; sampling the bounds takes an extra scan.
    """
    spark = df.sparkSession
    census = estimate_skew(df, keys) if census is None else census
    # File sizes alone underestimate the row count when files vary widely in size or compress unusually well.
    num_tasks = max(
        _estimate_task_count(df), math.ceil(census.other_rows / ROWS_PER_TASK)
    )

    def repartition(rows: DataFrame) -> DataFrame:
        count_args = (
            [_cap_tasks_for_bypass_shuffle(spark, num_tasks)]
            if num_tasks > spark.sparkContext.defaultParallelism
            else []
        )
        return (
            rows.repartitionByRange(*count_args, *ranges_of)
            if ranges_of
            else rows.repartition(*count_args, BUNDLE)
        )

    def aggregate(rows: DataFrame) -> DataFrame:
        group_cols = [*map(column_named, keys), BUNDLE]
        return (
            rows.groupBy(*group_cols).agg(*aggs)
            if aggs
            else rows.select(*group_cols).distinct()
        ).drop(BUNDLE)

    bucketed = with_bucket_id(df, keys)
    if not census.crowded:
        return aggregate(repartition(bucketed))
    is_skewed = col(BUNDLE).isin(*census.crowded)
    return aggregate(repartition(bucketed.filter(~is_skewed))).union(
        aggregate(bucketed.filter(is_skewed))
    )
