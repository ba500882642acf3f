"""K-means customer segmentation.

MLlib's estimator fits one model per run, needs dozens of scans and does not accept initial centres.
Here each Lloyd iteration is a single grouped aggregation shared by any number of models. Centres are
initialised from a grid summary of all rows, so fitting converges in a few scans. ``lapsewatch.models.mllib``
builds the same model type using the MLlib estimator.
"""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import Self

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    col,
    expr,
    get,
    inline,
    struct,
)

from lapsewatch import storage
from lapsewatch.frames import create_local_dataframe
from lapsewatch.models.points import (
    SCALED_COLUMNS,
    TrainingSet,
    parameter_literal,
    squared_distance_sql,
    training_set,
)
from lapsewatch.models.preparation import SEED
from lapsewatch.models.seeding import select_initial_centres
from lapsewatch.operators.scaling import Scaler
from lapsewatch.schemas import RFM_MEASURES

CENTRE_COLUMNS = ("centre_recency", "centre_frequency", "centre_monetary")
CENTRE_SCHEMA = ", ".join(f"{name} double" for name in CENTRE_COLUMNS)

MAX_ITERATIONS = 20

# A fit from scratch converges once an iteration would reduce the cost by less than this fraction.
COST_TOLERANCE = 1e-4

# A refresh converges once no centre moves further than this, in standardised units.
SHIFT_TOLERANCE = 1e-4

# Squared distances below this are treated as floating-point error.
_EPSILON = 1e-20

# Identifies one of several models fitted together: (sample index, k).
ModelKey = tuple[int, int]


def _with_nearest_centre(df: DataFrame, distances: Column, label: str) -> DataFrame:
    min_distance = array_min("distances")
    columns = {
        label: (array_position("distances", min_distance) - 1).cast("int"),
        "squared_distance": min_distance,
    }
    return df.withColumn("distances", distances).withColumns(columns).drop("distances")


@dataclass(frozen=True)
class KMeansModel:
    """Cluster centres in original units, with the scaler used to compute distances."""

    scaler: Scaler
    centres: tuple[tuple[float, ...], ...]

    @classmethod
    def from_scaled(cls, scaler: Scaler, centres: ArrayLike) -> Self:
        return cls(scaler, tuple(map(tuple, scaler.unscale(centres).tolist())))

    def assign(self, df: DataFrame, label: str = "cluster_id") -> DataFrame:
        """Add the nearest centre's cluster ID and the ``squared_distance`` to it. Ties go to the lowest ID."""

        def build_distance_sql(centre: Sequence[float]) -> str:
            terms = zip(
                self.scaler.columns, centre, self.scaler.deviations, strict=True
            )
            return (
                " + ".join(
                    f"pow((`{name}` - {coordinate}D) / {scale}D, 2)"
                    for name, coordinate, scale in terms
                    if scale
                )
                or "0D"
            )

        return _with_nearest_centre(
            df,
            expr(f"array({', '.join(map(build_distance_sql, self.centres))})"),
            label,
        )

    def label(self, df: DataFrame, label: str = "cluster_id") -> DataFrame:
        """Add the nearest centre's cluster ID without the distance."""
        return self.assign(df, label).drop("squared_distance")

    def centre_of(self, label: str = "cluster_id") -> list[Column]:
        """Return the centre coordinates for the cluster ID in the ``label`` column."""
        centre = parameter_literal(self.centres, "array<array<double>>")[col(label)]
        return [centre[axis].alias(name) for axis, name in enumerate(CENTRE_COLUMNS)]

    def save(self, spark: SparkSession, model_dir: str) -> None:
        storage.write_json(spark, storage.join(model_dir, "kmeans.json"), asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Self:
        model_data = storage.read_json(spark, storage.join(model_dir, "kmeans.json"))
        if model_data is None:
            raise FileNotFoundError(f"{model_dir} holds no complete k-means model")
        scaler = Scaler.from_statistics(
            model_data["scaler"]["columns"], model_data["scaler"]
        )
        return cls(scaler, tuple(map(tuple, model_data["centres"])))


# Current segments: loyal, active, lapsing and lost customers, with centres as (recency, frequency, spend).
DEFAULT_SEGMENT_MODEL = KMeansModel(
    Scaler(RFM_MEASURES, means=(0.0, 0.0, 0.0), deviations=(230.0, 5.0, 1560.0)),
    centres=(
        (30.0, 15.0, 4500.0),
        (60.0, 4.0, 900.0),
        (250.0, 2.0, 500.0),
        (550.0, 1.0, 250.0),
    ),
)


@dataclass
class ClusterStats:
    """Per-cluster size, mean and cost from one assignment of points to a model's ``centres``."""

    centres: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    costs: np.ndarray

    @property
    def can_improve(self) -> bool:
        """Whether moving the centres to their cluster means would reduce the cost by more than the tolerance."""
        cost_reduction = self.sizes @ ((self.means - self.centres) ** 2).sum(axis=1)
        return cost_reduction > COST_TOLERANCE * self.costs.sum() + _EPSILON

    @property
    def has_idle_centre(self) -> bool:
        """Whether any cluster is empty while the total cost is non-zero."""
        return not self.sizes.all() and self.costs.sum() > _EPSILON


def assign_nearest_centres(
    points: DataFrame, models: Mapping[ModelKey, np.ndarray]
) -> DataFrame:
    """Return one row per point and model for its sample, with the model's ``k`` and the nearest centre."""
    max_k = max(k for _, k in models)
    models_by_sample = [[] for _ in range(max(sample for sample, _ in models) + 1)]
    for (sample, k), centres in models.items():
        # Pad smaller models to max_k by repeating their centres. Ties go to the lowest ID, so padding is never selected.
        models_by_sample[sample].append(
            {
                "k": k,
                "centres": np.resize(centres, max_k * len(SCALED_COLUMNS)).tolist(),
            }
        )
    models_literal = parameter_literal(
        models_by_sample, "array<array<struct<k: int, centres: array<double>>>>"
    )
    distances_sql = ", ".join(
        squared_distance_sql("centres", index * len(SCALED_COLUMNS))
        for index in range(max_k)
    )
    point_model_pairs = points.select("*", inline(get(models_literal, "sample")))
    return _with_nearest_centre(
        point_model_pairs, expr(f"array({distances_sql})"), "cluster_id"
    )


def compute_cluster_stats(
    points: DataFrame, models: Mapping[ModelKey, np.ndarray]
) -> dict[ModelKey, ClusterStats]:
    """Compute cluster statistics for all ``models`` in one scan. An empty cluster uses its centre as its mean."""
    stats_by_model = {
        (sample, k): ClusterStats(
            centres, np.zeros(k, dtype=np.int64), centres.copy(), np.zeros(k)
        )
        for (sample, k), centres in models.items()
    }
    stats_expr = expr(
        f"struct(count(*), sum(squared_distance), {', '.join(f'avg({column})' for column in SCALED_COLUMNS)})"
    )
    stats_df = (
        assign_nearest_centres(points, models)
        .groupBy("sample", "k", "cluster_id")
        .agg(stats_expr)
    )
    for sample, k, cluster, (size, cost, *mean) in stats_df.collect():
        stats = stats_by_model[sample, k]
        stats.sizes[cluster], stats.costs[cluster], stats.means[cluster] = (
            size,
            cost,
            mean,
        )
    return stats_by_model


def _relocate_empty_clusters(
    points: DataFrame, stats_by_model: Mapping[ModelKey, ClusterStats]
) -> dict[ModelKey, np.ndarray]:
    """Move one empty cluster's centre per model to the point farthest from its assigned centre."""
    assignments = assign_nearest_centres(
        points, {key: stats.centres for key, stats in stats_by_model.items()}
    )
    farthest_points = assignments.groupBy("sample", "k").agg(
        F.max(struct("squared_distance", *SCALED_COLUMNS))
    )
    new_centres = {}
    for sample, k, (_, *point) in farthest_points.collect():
        new_centres[sample, k] = stats_by_model[sample, k].means.copy()
        new_centres[sample, k][stats_by_model[sample, k].sizes.argmin()] = point
    return new_centres


def run_lloyd_iterations(
    points: DataFrame, initial_centres: Mapping[ModelKey, np.ndarray]
) -> dict[ModelKey, ClusterStats]:
    """Run Lloyd iterations over all points, excluding converged models from subsequent scans."""
    stats_by_model = {}
    active_models = dict(initial_centres)
    for _ in range(MAX_ITERATIONS):
        if not active_models:
            break
        iteration_stats = compute_cluster_stats(points, active_models)
        stats_by_model |= iteration_stats
        active_models = {
            key: stats.means
            for key, stats in iteration_stats.items()
            if stats.can_improve
        }
        if models_with_empty_clusters := {
            key: stats
            for key, stats in iteration_stats.items()
            if stats.has_idle_centre
        }:
            active_models |= _relocate_empty_clusters(
                points, models_with_empty_clusters
            )
    return stats_by_model


def fit_samples(
    training: TrainingSet, seeds: Sequence[int], k_values: Sequence[int]
) -> dict[ModelKey, KMeansModel]:
    """Fit a model for every sample and k using shared scans. Sample i uses ``seeds[i]``."""
    initial_centres = {
        (sample, k): select_initial_centres(training.cells(sample), k, seed)
        for sample, seed in enumerate(seeds)
        for k in k_values
    }
    stats_by_model = run_lloyd_iterations(training.points, initial_centres)
    return {
        key: KMeansModel.from_scaled(training.scaler, stats.centres)
        for key, stats in stats_by_model.items()
    }


def fit_kmeans_range(
    training: TrainingSet, k_values: Sequence[int], seed: int = SEED
) -> dict[int, KMeansModel]:
    """Fit one model for each k in ``k_values``."""
    return {
        k: model for (_, k), model in fit_samples(training, [seed], k_values).items()
    }


def fit_kmeans(train_df: DataFrame, k: int, seed: int = SEED) -> KMeansModel:
    """Fit ``k`` clusters on the three RFM features, standardised over ``train_df``."""
    with training_set(train_df) as training:
        return fit_kmeans_range(training, [k], seed)[k]


def refresh_kmeans(
    df: DataFrame,
    previous_centres: ArrayLike,
    max_iterations: int = MAX_ITERATIONS,
    tolerance: float = SHIFT_TOLERANCE,
) -> DataFrame:
    """Warm-start k-means on ``df`` from ``previous_centres`` (in original units), preserving cluster IDs.

    Stops once no centre moves further than ``tolerance`` in standardised units. Returns one row per
    centre, with its cluster size, sum of squared distances and the number of iterations run.
    """
    with training_set(df) as training:
        centres = training.scaler.scale(previous_centres)
        key, iterations, max_shift = (0, len(centres)), 0, np.inf
        stats = compute_cluster_stats(training.points, {key: centres})[key]
        while iterations < max_iterations and max_shift > tolerance:
            max_shift = np.linalg.norm(stats.means - stats.centres, axis=1).max()
            stats = compute_cluster_stats(training.points, {key: stats.means})[key]
            iterations += 1
    cluster_summaries = zip(
        training.scaler.unscale(stats.centres), stats.sizes, stats.costs, strict=True
    )
    return create_local_dataframe(
        df.sparkSession,
        [
            (cluster_id, *centre, size, cost, iterations)
            for cluster_id, (centre, size, cost) in enumerate(cluster_summaries)
        ],
        f"cluster_id int, {CENTRE_SCHEMA}, customers bigint, cost double, rounds int",
    )
