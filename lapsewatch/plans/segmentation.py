"""Segmentation: select a k-means model, fit a mixture model with the same k, and compare the two."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from lapsewatch import storage
from lapsewatch.frames import cached, run_concurrently
from lapsewatch.models import kmeans, mixture, mllib, preparation, selection
from lapsewatch.models.evaluation import cluster_profiles
from lapsewatch.models.points import build_training_set
from lapsewatch.models.preparation import SEED
from lapsewatch.reporting import collect_metrics, publish_report
from lapsewatch.sources import inputs

# Maps each solver name to its fit functions: (k-means over a range of k, mixture model).
SOLVERS = {
    "shared-scan": (kmeans.fit_kmeans_range, mixture.fit_mixture),
    "mllib": (mllib.fit_kmeans_range, mllib.fit_mixture),
}
DEFAULT_SOLVER = "shared-scan"

# Output subdirectory for the selected k-means model.
MODEL = "model"

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Segmentation:
    labelled: DataFrame
    report: dict[str, Any]


def _labels_by_model(
    test: DataFrame, models: Mapping[str, selection.SegmentModel]
) -> DataFrame:
    return selection.assign_clusters(test, models).unpivot(
        test.columns, list(models), "model", "cluster_id"
    )


def _build_comparison_report(
    test: DataFrame, models: Mapping[str, selection.SegmentModel]
) -> dict[str, Any]:
    """Return the test-set silhouette scores, the best model, and each cluster's size and mean RFM measures."""
    scores, profiles = run_concurrently(
        test.sparkSession,
        lambda: selection.score_models(models, test),
        lambda: cluster_profiles(
            _labels_by_model(test, models), ["model", "cluster_id"]
        ).collect(),
    )
    return {
        "silhouettes": scores,
        "best_model": selection.compare_models(scores),
        "test_clusters": [row.asDict() for row in profiles],
    }


def _score_literal(score: float | None) -> Column:
    return lit(score).cast("double")


def segment_customers(
    customers: DataFrame,
    output_path: str,
    k_values: Sequence[int] = selection.K_RANGE,
    seed: int = SEED,
    solver: str = DEFAULT_SOLVER,
) -> Segmentation:
    """Write both cluster assignments for each eligible customer, the selected k-means model and ``report.json``."""
    spark = customers.sparkSession
    fit_kmeans_range, fit_mixture = SOLVERS[solver]
    with cached(
        preparation.with_split(preparation.clustering_input(customers), seed)
    ) as eligible_customers:
        split_counts = collect_metrics(preparation.count_split_rows(eligible_customers))
        if split_counts["train_rows"] < max(k_values):
            logger.warning(
                "Only %d customers are fit for training, so the segments mean little",
                split_counts["train_rows"],
            )
        train, test = preparation.get_train_test(eligible_customers)
        training_set = build_training_set(train)
        sweep = selection.select_k(fit_kmeans_range(training_set, k_values, seed), test)
        mixture_model = fit_mixture(training_set, sweep.best_k, seed)
        assignments = selection.assign_clusters(
            eligible_customers,
            {"kmeans_cluster": sweep.best, "mixture_cluster": mixture_model},
        )
        comparison, saved_assignments = run_concurrently(
            spark,
            lambda: _build_comparison_report(
                test, {"kmeans": sweep.best, "mixture": mixture_model}
            ),
            lambda: storage.write_table(
                assignments, storage.join(output_path, "assignments")
            ),
        )
    sweep.best.save(spark, storage.join(output_path, MODEL))
    report = {
        **split_counts,
        "silhouette_by_k": sweep.scores,
        "best_k": sweep.best_k,
        "mixture_weights": mixture_model.weights.tolist(),
        **comparison,
    }
    summary_columns = {
        "best_k": lit(sweep.best_k),
        **{
            f"{name}_silhouette": _score_literal(score)
            for name, score in comparison["silhouettes"].items()
        },
        "best_model": lit(comparison["best_model"]),
    }
    return Segmentation(
        saved_assignments.withColumns(summary_columns),
        publish_report(spark, output_path, report),
    )


def compare_segment_models(
    customers: DataFrame, output_path: str, k: int = 2, seed: int = SEED
) -> Segmentation:
    """Fit k-means and a mixture model with ``k`` clusters, and label the same test set with each."""
    spark = customers.sparkSession
    with cached(
        preparation.with_split(preparation.clustering_input(customers), seed)
    ) as eligible_customers:
        train, test = preparation.get_train_test(eligible_customers)
        training_set = build_training_set(train)
        kmeans_model = kmeans.fit_kmeans_range(training_set, [k], seed)[k]
        mixture_model = mixture.fit_mixture(training_set, k, seed)
        models = {"kmeans": kmeans_model, "mixture": mixture_model}
        report = _build_comparison_report(test, models)
    score_exprs = [
        when(col("model") == name, _score_literal(score))
        for name, score in report["silhouettes"].items()
    ]
    summary_columns = {
        "silhouette": coalesce(*score_exprs),
        "verdict": lit(report["best_model"]),
    }
    return Segmentation(
        _labels_by_model(test, models).withColumns(summary_columns),
        publish_report(spark, output_path, report),
    )


def run(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    input_format: str = "csv",
    k_values: Sequence[int] = selection.K_RANGE,
    seed: int = SEED,
    solver: str = DEFAULT_SOLVER,
    ts_formats: Sequence[str] = (),
) -> Segmentation:
    """Read a customer table by column name, segment it with both models and report the better one."""
    customers = inputs.customers(
        spark, input_path, input_format, output_path, ts_formats
    )
    return segment_customers(customers, output_path, k_values, seed, solver)
