"""Hierarchical empirical Bayes estimates of defect rates per host and path.

Host rates have a beta prior centered on the corpus rate, and path rates have one centered on their host's rate.
Prior weights are estimated from the grouped counts by the method of moments. A site's posterior combines
its own documents with that prior, so sites with few documents are shrunk toward the parent rate.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from lapsewatch.llm.joins import join_salted
from lapsewatch.storage import Materializer

# Prior weight bounds, as document pseudo-counts. The maximum is effectively infinite, for when sites do not differ.
_LEAST_WEIGHT, _MOST_WEIGHT = 2.0, 1e6


def compute_path_posteriors(paths: DataFrame, store: Materializer) -> DataFrame:
    """Return each ``path``'s posterior rate as ``defects`` out of ``weight``, both including prior pseudo-counts.

    ``paths`` must be a materialized table with one row per ``path``, giving its ``host``, document ``count``
    and expected number of ``defects``.
    """
    hosts = store(
        paths.groupBy("host").agg(
            F.sum("count").alias("count"), F.sum("defects").alias("defects")
        )
    )
    total_docs, total_defects = (
        total or 0 for total in hosts.agg(F.sum("count"), F.sum("defects")).first()
    )
    corpus_rate = lit((total_defects + 0.5) / (total_docs + 1))
    host_weight = _estimate_prior_weight(hosts, corpus_rate, lit(total_docs))

    host_rate = (col("defects") + host_weight * corpus_rate) / (
        col("count") + host_weight
    )
    observed_rate = (col("defects") + 0.5) / (col("count") + 1)
    host_stats = hosts.select(
        "host",
        "count",
        host_rate.alias("host_rate"),
        observed_rate.alias("observed_rate"),
    )
    joined = join_salted(
        paths.withColumnRenamed("count", "own"), host_stats, "host", col("path")
    )
    path_stats = store(
        joined.withColumnRenamed("count", "host_count").withColumnRenamed(
            "own", "count"
        )
    )
    path_weight = _estimate_prior_weight(
        path_stats, col("observed_rate"), col("host_count")
    )
    return path_stats.select(
        "path",
        (col("defects") + path_weight * col("host_rate")).alias("defects"),
        (col("count") + path_weight).alias("weight"),
    )


def _estimate_prior_weight(
    sites: DataFrame, parent_rate: Column, parent_count: Column
) -> float:
    """Estimate the beta prior's weight from overdispersion: the sites' chi-square in excess of its expected value."""
    count = col("count")
    chi_square = (col("defects") - count * parent_rate) ** 2 / (
        count * parent_rate * (1 - parent_rate)
    )
    # A site that accounts for most of its parent's documents cannot deviate much from the parent rate.
    degrees_of_freedom = 1 - count / parent_count
    excess, scale = sites.agg(
        F.sum(chi_square - degrees_of_freedom), F.sum((count - 1) * degrees_of_freedom)
    ).first()
    if not scale or excess <= 0:
        return _MOST_WEIGHT
    return min(max(scale / excess - 1, _LEAST_WEIGHT), _MOST_WEIGHT)
