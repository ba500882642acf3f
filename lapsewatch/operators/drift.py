"""Detection of distribution drift and inconsistent country spellings between customer tables."""

import unicodedata
from collections.abc import Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    call_function,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    log,
    min_by,
    posexplode,
    struct,
    try_divide,
)

from lapsewatch.frames import create_local_dataframe
from lapsewatch.operators.ranking import with_exclusive_running_totals
from lapsewatch.schemas import RFM_MEASURES
from lapsewatch.storage import scratch_tables

# Lower bound on a bin's share, to avoid an infinite logarithm for empty bins.
MIN_BIN_SHARE = 0.0001

_DATASET_LABELS = ("base", "new")


def measure_drift(
    base: DataFrame,
    new: DataFrame,
    measures: Sequence[str] = RFM_MEASURES,
    bins: int = 10,
) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance and the population stability index (PSI) per measure.

    PSI bins are quantiles of ``base``, deciles by default. All measures must be non-null in both tables.
    If either table is empty, both metrics are null. Only the counts per distinct value are sorted, and
    the sort is distributed across partitions.
    """

    def unpivot_measures(df: DataFrame, side: str) -> DataFrame:
        values = array(*(col(name).cast("double") for name in measures))
        return df.select(
            posexplode(values).alias("number", "value"), lit(side).alias("side")
        )

    combined = unpivot_measures(base, "base").union(unpivot_measures(new, "new"))
    counts = combined.groupBy("number", "value").agg(
        *(count_if(col("side") == side).alias(side) for side in _DATASET_LABELS)
    )
    with scratch_tables(base.sparkSession) as materialize_temp:
        weights = {f"{side}_before": col(side) for side in _DATASET_LABELS}
        cumulative = with_exclusive_running_totals(
            materialize_temp(counts), ["number", "value"], weights
        )
    row_counts = {
        side: (total or 0) // len(measures)
        for side, total in zip(
            _DATASET_LABELS, cumulative.agg(*map(F.sum, _DATASET_LABELS)).first()
        )
    }

    def count_below(side: str) -> Column:
        return col(f"{side}_before") - col("number").cast("bigint") * row_counts[side]

    base_cdf, new_cdf = (
        try_divide(count_below(side) + col(side), lit(row_counts[side]))
        for side in _DATASET_LABELS
    )
    bin_index = least(
        call_function(
            "div", count_below("base") * bins, lit(max(row_counts["base"], 1))
        ),
        lit(bins - 1),
    )
    p, q = (
        greatest(try_divide(F.sum(side), lit(row_counts[side])), lit(MIN_BIN_SHARE))
        for side in _DATASET_LABELS
    )
    per_bin = cumulative.filter(lit(all(row_counts.values()))).groupBy(
        "number", bin_index
    )
    bin_metrics = per_bin.agg(
        F.max(F.abs(base_cdf - new_cdf)).alias("gap"),
        ((p - q) * log(p / q)).alias("shift"),
    )
    metrics = bin_metrics.groupBy("number").agg(
        F.max("gap").alias("ks_distance"), F.sum("shift").alias("psi")
    )

    measure_rows = [
        (index, name, *row_counts.values()) for index, name in enumerate(measures)
    ]
    measures_df = create_local_dataframe(
        base.sparkSession,
        measure_rows,
        "number int, measure string, base_rows bigint, new_rows bigint",
    )
    return measures_df.join(metrics, "number", "left").drop("number")


def find_country_variants(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find country names that differ only in case, leading or trailing spaces, or Unicode normalization form.

    Each spelling is returned with its row count per table (in a column named after the table), its
    ``row_share`` among all spellings of the country, and the country's most frequent spelling.
    """

    # Spark has no built-in Unicode normalization. The UDF processes each distinct spelling only once.
    @arrow_udf("string")
    def normalize_country(names: pa.Array) -> pa.Array:
        keys = [
            unicodedata.normalize("NFC", name.strip(" ").lower())
            for name in names.to_pylist()
        ]
        return pa.array(keys, names.type)

    country_dfs = [
        table.select("country", lit(name).alias("table"))
        for name, table in tables.items()
    ]
    counts = [count_if(col("table") == name).alias(name) for name in tables]
    spellings = (
        reduce(DataFrame.union, country_dfs)
        .dropna()
        .groupBy("country")
        .agg(count("*").alias("rows"), *counts)
    )
    country_window = Window.partitionBy("country_key")
    spelling_stats = spellings.withColumn(
        "country_key", normalize_country("country")
    ).select(
        "country",
        "country_key",
        min_by("country", struct(-col("rows"), "country"))
        .over(country_window)
        .alias("commonest_spelling"),
        count("*").over(country_window).alias("spellings"),
        *tables,
        (col("rows") / F.sum("rows").over(country_window)).alias("row_share"),
    )
    return spelling_stats.filter(col("spellings") > 1)
