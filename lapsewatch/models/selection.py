"""Model selection for segmentation: number of clusters, model type and cluster stability."""

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, posexplode

from lapsewatch.frames import create_local_dataframe
from lapsewatch.models.evaluation import (
    Silhouette,
    adjusted_rand,
    silhouettes,
    compute_silhouettes,
)
from lapsewatch.models.kmeans import (
    CENTRE_SCHEMA,
    KMeansModel,
    assign_nearest_centres,
    fit_samples,
)
from lapsewatch.models.mixture import MixtureModel
from lapsewatch.models.points import to_coordinates, training_set
from lapsewatch.models.preparation import is_training, get_split_keys

K_RANGE = (2, 3, 4, 5, 6)
TIE = "tie"

SegmentModel = KMeansModel | MixtureModel


def assign_clusters(df: DataFrame, models: Mapping[str, SegmentModel]) -> DataFrame:
    """Add one cluster ID column per model, named after the model."""
    for name, model in models.items():
        df = model.label(df, name)
    return df


def _score_sort_key(score: float | None) -> float:
    return -math.inf if score is None else score


@dataclass(frozen=True)
class KSelectionResult:
    """K-means models for several values of k, with their silhouette scores on held-out data."""

    models: Mapping[int, KMeansModel]
    held_out: Mapping[int, Silhouette]

    @property
    def scores(self) -> dict[int, float | None]:
        return {k: result.overall for k, result in self.held_out.items()}

    @property
    def best_k(self) -> int:
        """The k with the highest silhouette score, preferring the smallest on ties."""
        return max(sorted(self.scores), key=lambda k: _score_sort_key(self.scores[k]))

    @property
    def best(self) -> KMeansModel:
        return self.models[self.best_k]

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per k and cluster centre. No k is marked best if none could be scored."""
        rows = []
        for k, result in self.held_out.items():
            is_best = k == self.best_k and result.overall is not None
            for cluster, centre in enumerate(self.models[k].centres):
                rows.append(
                    (
                        k,
                        cluster,
                        *centre,
                        result.sizes.get(cluster, 0),
                        result.overall,
                        is_best,
                    )
                )
        schema = f"k int, cluster_id int, {CENTRE_SCHEMA}, test_customers bigint, silhouette double, is_best boolean"
        return create_local_dataframe(spark, rows, schema)


def select_k(models: Mapping[int, KMeansModel], test_df: DataFrame) -> KSelectionResult:
    """Score the model for each k on held-out data. All models must share one training set.

    The same rows are used to select and score the best model, so this is a validation score, not a test score.
    """
    (scaler,) = {model.scaler for model in models.values()}
    points = test_df.select(lit(0).alias("sample"), *to_coordinates(scaler.z_scores()))
    assignments = assign_nearest_centres(
        points, {(0, k): scaler.scale(model.centres) for k, model in models.items()}
    )
    labelled_points = assignments.withColumnsRenamed(
        {"k": "labelling", "cluster_id": "cluster"}
    )
    silhouettes_by_k = compute_silhouettes(labelled_points, max(models) + 1)
    return KSelectionResult(models, {k: silhouettes_by_k[k] for k in models})


def score_models(
    models: Mapping[str, SegmentModel], test_df: DataFrame
) -> dict[str, float | None]:
    """Return each model's silhouette score on the same held-out data. All models must share one training set."""
    (scaler,) = {model.scaler for model in models.values()}
    results = silhouettes(assign_clusters(test_df, models), scaler, list(models))
    return {name: result.overall for name, result in zip(models, results, strict=True)}


def compare_models(scores: Mapping[str, float | None]) -> str:
    """Return the name of the model with the highest silhouette score, or "tie". Missing scores rank lowest."""
    best_score = max(map(_score_sort_key, scores.values()))
    best_names = [
        name for name, score in scores.items() if _score_sort_key(score) == best_score
    ]
    return best_names[0] if len(best_names) == 1 else TIE


def segment_stability(df: DataFrame, k: int, seeds: Sequence[int]) -> DataFrame:
    """Fit k-means on each seed's training split and compare its labels with the first seed's.

    Return one row per seed and centre. An ``adjusted_rand`` near 1 means the segments are stable across splits.
    """
    with training_set(
        df, [is_training(get_split_keys(df), seed) for seed in seeds]
    ) as training:
        fitted_models = fit_samples(training, seeds, [k])
    models = {
        f"labels_{sample}": fitted_models[sample, k] for sample in range(len(seeds))
    }

    labels = assign_clusters(df, models).select(
        col("labels_0").alias("first"),
        posexplode(array(*models)).alias("sample", "cluster"),
    )
    contingency_tables = [{} for _ in seeds]
    sizes = Counter()
    for sample, baseline_cluster, cluster, count in (
        labels.groupBy("sample", "first", "cluster").count().collect()
    ):
        contingency_tables[sample][baseline_cluster, cluster] = count
        sizes[sample, cluster] += count
    rows = [
        (
            seed,
            cluster,
            *centre,
            sizes[sample, cluster],
            adjusted_rand(contingency_tables[sample]),
        )
        for sample, (seed, model) in enumerate(zip(seeds, models.values(), strict=True))
        for cluster, centre in enumerate(model.centres)
    ]
    schema = f"seed int, cluster_id int, {CENTRE_SCHEMA}, customers bigint, adjusted_rand double"
    return create_local_dataframe(df.sparkSession, rows, schema)
