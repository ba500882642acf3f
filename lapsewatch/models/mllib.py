"""Segmentation models fitted with MLlib's built-in estimators and their default settings.

These need many more scans than this library's implementations, and their results depend on partitioning.
Use them to cross-check a segmentation or to reproduce one built with MLlib elsewhere.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.ml.clustering import GaussianMixture, KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array

from lapsewatch.frames import run_concurrently
from lapsewatch.models.kmeans import KMeansModel
from lapsewatch.models.mixture import VARIANCE_FLOOR, MixtureModel
from lapsewatch.models.points import SCALED_COLUMNS, TrainingSet
from lapsewatch.models.preparation import SEED


def _to_feature_vectors(training: TrainingSet) -> DataFrame:
    if training.points.isEmpty():
        raise ValueError("MLlib cannot fit a model without training rows")
    return training.points.select(
        array_to_vector(array(*SCALED_COLUMNS)).alias("features")
    )


def fit_kmeans_range(
    training: TrainingSet, k_values: Sequence[int], seed: int = SEED
) -> dict[int, KMeansModel]:
    """Fit one k-means model per k concurrently."""
    vectors = _to_feature_vectors(training)
    models = run_concurrently(
        vectors.sparkSession,
        *[partial(KMeans(k=k, seed=seed).fit, vectors) for k in k_values]
    )
    return {
        model.getK(): KMeansModel.from_scaled(training.scaler, model.clusterCenters())
        for model in models
    }


def fit_mixture(training: TrainingSet, k: int, seed: int = SEED) -> MixtureModel:
    """Fit a mixture with ``k`` components, then add the variance floor so every covariance is invertible."""
    model = GaussianMixture(k=k, seed=seed).fit(_to_feature_vectors(training))
    means = np.array([gaussian.mean.toArray() for gaussian in model.gaussians])
    covariances = np.array([gaussian.cov.toArray() for gaussian in model.gaussians])
    return MixtureModel(
        training.scaler,
        np.array(model.weights),
        means,
        covariances + VARIANCE_FLOOR * np.eye(len(SCALED_COLUMNS)),
    )
