"""Clustering evaluation: silhouette scores, cluster profiles and the adjusted Rand index."""

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count_if,
    lit,
    posexplode,
    var_pop,
)

from lapsewatch.frames import with_pushdown_barrier, create_local_dataframe
from lapsewatch.functions import rules
from lapsewatch.functions.numbers import to_decimal_amount
from lapsewatch.functions.rules import TierRules
from lapsewatch.models.kmeans import KMeansModel
from lapsewatch.models.points import (
    SCALED_COLUMNS,
    to_coordinates,
    parameter_literal,
    squared_distance_sql,
)
from lapsewatch.operators.churn import engagement_tier
from lapsewatch.operators.scaling import Scaler
from lapsewatch.schemas import RFM_MEASURES


def cluster_sizes(
    labelled_df: DataFrame, group_cols: Sequence[str] = ("cluster_id",)
) -> DataFrame:
    """Count the rows in each cluster."""
    return cluster_profiles(labelled_df, group_cols).select(*group_cols, "customers")


def cluster_profiles(
    labelled_df: DataFrame, group_cols: Sequence[str] = ("cluster_id",)
) -> DataFrame:
    """Return each cluster's row count and mean RFM values, in original units."""
    profiles = labelled_df.groupBy(*group_cols).agg(
        F.count("*").alias("customers"),
        avg("recency_days").alias("avg_recency"),
        avg("frequency").alias("avg_frequency"),
        avg("monetary").alias("avg_monetary"),
    )
    return profiles.orderBy(*group_cols)


def segment_risk_mix(df: DataFrame, model: KMeansModel) -> DataFrame:
    """Aggregate customer count, churn candidate count and total spend by segment and engagement tier."""
    aggregations = {
        "customers": F.count("*"),
        "churn_candidates": count_if(rules.CHURN.holds()),
        "total_monetary": F.sum(to_decimal_amount(col("monetary"))).cast("double"),
    }
    grouped = engagement_tier(model.label(df)).groupBy("cluster_id", "risk_tier")
    summary_df = grouped.agg(*[expr.alias(name) for name, expr in aggregations.items()])
    return summary_df.select(
        "cluster_id", "risk_tier", *model.centre_of(), *aggregations
    )


@dataclass(frozen=True)
class Silhouette:
    """Row count and mean silhouette score per cluster. ``scores`` is empty with fewer than two clusters."""

    sizes: dict[int, int]
    scores: dict[int, float]

    @property
    def overall(self) -> float | None:
        if not self.scores:
            return None
        return math.fsum(
            self.scores[cluster] * size for cluster, size in self.sizes.items()
        ) / sum(self.sizes.values())


def _mean_scores(
    points: DataFrame,
    cluster_stats: Mapping[tuple[int, int], list[float]],
    num_labellings: int,
) -> DataFrame:
    """Compute the mean silhouette score per labelling and cluster from each cluster's size, variance and mean."""
    clusters = range(max((cluster for _, cluster in cluster_stats), default=0) + 1)
    stride = 2 + len(SCALED_COLUMNS)
    stats_table = [
        [
            value
            for cluster in clusters
            for value in cluster_stats.get((labelling, cluster), [None] * stride)
        ]
        for labelling in range(num_labellings)
    ]
    distances_sql = ", ".join(
        f"shapes[{n * stride + 1}] + {squared_distance_sql('shapes', n * stride + 2)}"
        for n in clusters
    )
    other_distances_sql = ", ".join(
        f"if(cluster = {n}, NULL, distances[{n}])" for n in clusters
    )
    # The barrier splits labelling and scoring into separate codegen methods. A single one is too large to JIT-compile.
    return (
        with_pushdown_barrier(points.select(*SCALED_COLUMNS, "labelling", "cluster"))
        .withColumn(
            "shapes",
            parameter_literal(stats_table, "array<array<double>>")[col("labelling")],
        )
        .selectExpr(
            "labelling",
            "cluster",
            f"shapes[cluster * {stride}] AS size",
            f"array({distances_sql}) AS distances",
        )
        .selectExpr(
            "*",
            "try_divide(distances[cluster] * size, size - 1) AS own",
            f"array_min(array({other_distances_sql})) AS other",
        )
        .groupBy("labelling", "cluster")
        .agg(F.expr("avg(coalesce(try_divide(other - own, greatest(own, other)), 0D))"))
    )


def compute_silhouettes(points: DataFrame, num_labellings: int) -> list[Silhouette]:
    """Compute exact squared-Euclidean silhouette scores for multiple labellings in two shared scans.

    ``points`` has one row per point and zero-based ``labelling``, with the assigned ``cluster``.
    A point's mean squared distance to a cluster's members equals its squared distance to the cluster
    mean plus the cluster variance, which avoids computing pairwise distances. Singleton clusters
    score 0.
    """
    stats_df = points.groupBy("labelling", "cluster").agg(
        F.count("*"),
        sum(var_pop(column) for column in SCALED_COLUMNS),
        *[avg(column) for column in SCALED_COLUMNS],
    )
    cluster_stats = {
        (labelling, cluster): stats for labelling, cluster, *stats in stats_df.collect()
    }
    results = [Silhouette({}, {}) for _ in range(num_labellings)]
    for (labelling, cluster), (size, *_) in cluster_stats.items():
        results[labelling].sizes[cluster] = size

    for labelling, cluster, score in _mean_scores(
        points, cluster_stats, num_labellings
    ).collect():
        if len(results[labelling].sizes) > 1:
            results[labelling].scores[cluster] = score
    return results


def silhouettes(
    labelled_df: DataFrame, scaler: Scaler, label_cols: Sequence[str]
) -> list[Silhouette]:
    """Compute silhouette scores for each cluster label column, using features standardised by ``scaler``."""
    points = labelled_df.select(*to_coordinates(scaler.z_scores()), *label_cols)
    exploded_df = points.select(
        *SCALED_COLUMNS, posexplode(array(*label_cols)).alias("labelling", "cluster")
    )
    return compute_silhouettes(exploded_df, len(label_cols))


def silhouette(
    labelled_df: DataFrame, scaler: Scaler, label: str = "cluster_id"
) -> float | None:
    """Return the mean silhouette score over all rows, or None if there are fewer than two clusters."""
    return silhouettes(labelled_df, scaler, [label])[0].overall


def tier_silhouette(
    df: DataFrame, tiers: TierRules = rules.ENGAGEMENT_TIERS
) -> DataFrame:
    """Compute silhouette scores per rule-based tier and overall ("All") as a baseline for learned segments."""
    tier_names = tiers.names
    indexed_df = df.withColumn(
        "tier", (array_position(lit(tier_names), tiers.label()) - 1).cast("int")
    )
    (result,) = silhouettes(indexed_df, Scaler.fit(df, RFM_MEASURES), ["tier"])
    summary_rows = [
        (tier_names[tier], size, result.scores.get(tier))
        for tier, size in sorted(result.sizes.items())
    ]
    summary_rows.append(("All", sum(result.sizes.values()), result.overall))
    return create_local_dataframe(
        df.sparkSession,
        summary_rows,
        "risk_tier string, customers bigint, silhouette double",
    )


def adjusted_rand(contingency: Mapping[tuple[int, int], int]) -> float:
    """Compute the adjusted Rand index (Hubert and Arabie 1985) from a contingency table of label pair counts."""
    counts_a, counts_b = Counter(), Counter()
    for (label_a, label_b), count in contingency.items():
        counts_a[label_a] += count
        counts_b[label_b] += count
    pairs_both, pairs_a, pairs_b = (
        sum(math.comb(count, 2) for count in counts.values())
        for counts in (contingency, counts_a, counts_b)
    )
    total_pairs = math.comb(counts_a.total(), 2)
    denominator = total_pairs * (pairs_a + pairs_b) - 2 * pairs_a * pairs_b
    return (
        2 * (total_pairs * pairs_both - pairs_a * pairs_b) / denominator
        if denominator
        else 1.0
    )
