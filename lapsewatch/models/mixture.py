"""Full-covariance Gaussian mixture models for soft clustering of customers.

Each expectation-maximisation (EM) iteration is a single aggregation. Unlike MLlib's estimator, this
supports warm starts, uses a convergence tolerance independent of the row count, and keeps covariances
positive definite when a component contains only one-time buyers, whose frequency has zero variance.
"""

from dataclasses import dataclass, replace
from typing import Self

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, expr

from lapsewatch.frames import create_local_dataframe
from lapsewatch.models import seeding
from lapsewatch.models.points import (
    SCALED_COLUMNS,
    MOMENT_TERMS,
    TrainingSet,
    to_coordinates,
    moment_sums,
    parameter_literal,
    training_set,
)
from lapsewatch.models.preparation import SEED
from lapsewatch.operators.scaling import Scaler

MAX_ITERATIONS = 100
RANDOM_STARTS = 5
VARIANCE_FLOOR = 1e-6

# EM stops when the mean log-likelihood per row improves by less than this.
TOLERANCE = 1e-4

# Looking up coefficients at runtime lets all iterations reuse the same generated code. Above this many
# components, the generated method is too large for the JVM to optimise, so Spark inlines them instead.
MAX_LOOKED_UP_COMPONENTS = 3

# Initial means for occasional and regular buyers, as (recency, frequency, monetary).
DEFAULT_COMPONENT_MEANS = ((250.0, 2.0, 600.0), (50.0, 12.0, 4000.0))

_UPPER_TRIANGLE = np.triu_indices(len(SCALED_COLUMNS) + 1)


def _with_memberships(
    points: DataFrame, coefficients: Column, k: int, label: str
) -> DataFrame:
    """Add each point's per-component ``probability``, most likely component and ``log_density``."""

    def format_per_component(template: str, separator: str = ", ") -> str:
        return separator.join(template.format(component) for component in range(k))

    def weighted_log_density_sql(component: int) -> str:
        offset = component * len(MOMENT_TERMS)
        return " + ".join(
            f"coefficients[{offset + index}] * {term}"
            for index, term in enumerate(MOMENT_TERMS)
        )

    return (
        points.withColumn("coefficients", coefficients)
        .selectExpr(
            "*",
            f"array({', '.join(map(weighted_log_density_sql, range(k)))}) AS log_odds",
        )
        .selectExpr("*", "array_max(log_odds) AS peak")
        .selectExpr(
            "*", f"array({format_per_component('exp(log_odds[{}] - peak)')}) AS odds"
        )
        .selectExpr("*", f"{format_per_component('odds[{}]', ' + ')} AS all_odds")
        .selectExpr(
            "* EXCEPT (coefficients, log_odds, peak, odds, all_odds)",
            f"CAST(array_position(odds, 1D) - 1 AS int) AS `{label}`",
            f"array({format_per_component('odds[{}] / all_odds')}) AS probability",
            "peak + ln(all_odds) AS log_density",
        )
    )


@dataclass(frozen=True, eq=False)
class MixtureModel:
    """Component weights, means and covariances, in the standardised units of ``scaler``."""

    scaler: Scaler
    weights: np.ndarray
    means: np.ndarray
    covariances: np.ndarray

    @classmethod
    def around(cls, scaler: Scaler, means: np.ndarray) -> Self:
        """Initialise a model from ``means`` with equal weights and identity covariances."""
        k = len(means)
        return cls(
            scaler,
            np.full(k, 1 / k),
            means,
            np.tile(np.eye(len(SCALED_COLUMNS)), (k, 1, 1)),
        )

    def coefficients(self) -> np.ndarray:
        """Return each component's log(weight * density) as coefficients of ``MOMENT_TERMS``."""
        rows = []
        for weight, mean, covariance in zip(
            self.weights, self.means, self.covariances, strict=True
        ):
            centring = np.column_stack([-mean, np.eye(len(SCALED_COLUMNS))])
            quadratic_form = -0.5 * centring.T @ np.linalg.inv(covariance) @ centring
            quadratic_form[0, 0] += (
                np.log(weight) - 0.5 * np.linalg.slogdet(2 * np.pi * covariance)[1]
            )
            rows.append(
                (
                    quadratic_form
                    + quadratic_form.T
                    - np.diag(quadratic_form.diagonal())
                )[_UPPER_TRIANGLE]
            )
        return np.array(rows)

    def refitted(self, moments: np.ndarray) -> Self:
        """Return the M-step update from weighted ``moments``. Empty components keep their mean and covariance."""
        soft_counts = np.maximum(moments[:, 0], np.finfo(float).eps)
        means = self.means.copy()
        covariances = self.covariances.copy()
        for component in np.flatnonzero(moments[:, 0]):
            averages = np.zeros((len(SCALED_COLUMNS) + 1,) * 2)
            averages[_UPPER_TRIANGLE] = averages.T[_UPPER_TRIANGLE] = (
                moments[component] / moments[component, 0]
            )
            means[component] = mean = averages[0, 1:]
            covariances[component] = (
                averages[1:, 1:]
                - np.outer(mean, mean)
                + VARIANCE_FLOOR * np.eye(len(SCALED_COLUMNS))
            )
        return replace(
            self,
            weights=soft_counts / soft_counts.sum(),
            means=means,
            covariances=covariances,
        )

    def assign(self, df: DataFrame, label: str = "component") -> DataFrame:
        """Add the most likely component (lowest index on ties) and the per-component ``probability``."""
        points = df.select("*", *to_coordinates(self.scaler.z_scores()))
        coefficients = parameter_literal(
            self.coefficients().ravel().tolist(), "array<double>"
        )
        return _with_memberships(points, coefficients, len(self.weights), label).drop(
            *SCALED_COLUMNS, "log_density"
        )

    def label(self, df: DataFrame, label: str = "cluster_id") -> DataFrame:
        """Add only the index of the most likely component."""
        return self.assign(df, label).drop("probability")

    def components(self, spark: SparkSession) -> DataFrame:
        """Return one row per component, with its covariance flattened in row-major order."""
        flat_covariances = self.covariances.reshape(len(self.weights), -1)
        return create_local_dataframe(
            spark,
            zip(
                range(len(flat_covariances)),
                self.weights,
                self.means,
                flat_covariances,
                strict=True,
            ),
            "component int, weight double, mean_vector array<double>, covariance array<double>",
        )


@dataclass(frozen=True)
class _EStepResult:
    moments: np.ndarray
    sizes: np.ndarray
    log_likelihood: float | None


def _run_e_step(points: DataFrame, model: MixtureModel) -> _EStepResult:
    """Compute per-component weighted moments and assigned row counts, and the mean log-likelihood, in one scan."""
    k = len(model.weights)
    coefficients_by_sample = parameter_literal(
        [model.coefficients().ravel().tolist()], "array<array<double>>"
    )
    coefficients = coefficients_by_sample[
        col("sample") if k <= MAX_LOOKED_UP_COMPONENTS else 0
    ]
    # An inner explode adds a non-empty filter, which would make Spark compute every probability twice.
    totals = (
        _with_memberships(points, coefficients, k, "likeliest")
        .selectExpr("*", "posexplode_outer(probability) AS (component, share)")
        .groupBy("component")
        .agg(
            moment_sums("share"),
            expr("count_if(likeliest = component)"),
            avg("log_density"),
        )
    )
    moments = np.zeros((k, len(MOMENT_TERMS)))
    sizes = np.zeros(k, dtype=np.int64)
    log_likelihood = None
    for component, sums, size, mean_log_density in totals.collect():
        moments[component], sizes[component], log_likelihood = (
            sums,
            size,
            mean_log_density,
        )
    return _EStepResult(moments, sizes, log_likelihood)


def _fit_on_grid(
    scaler: Scaler, cells: np.ndarray, centres: np.ndarray
) -> tuple[float, MixtureModel]:
    """Run approximate EM with responsibilities shared within each grid cell. Return (mean log-likelihood, model)."""
    sizes = cells[:, 0]
    responsibilities = np.eye(len(centres))[
        seeding.find_nearest_centres(seeding.cell_means(cells), centres)[0]
    ]
    model = MixtureModel.around(scaler, centres)
    score = -np.inf
    for _ in range(MAX_ITERATIONS):
        model = model.refitted(responsibilities.T @ cells)
        weighted_log_density = (cells / sizes[:, None]) @ model.coefficients().T
        log_density = np.logaddexp.reduce(weighted_log_density, axis=1)
        responsibilities = np.exp(weighted_log_density - log_density[:, None])
        previous_score = score
        score = np.average(log_density, weights=sizes)
        if score - previous_score < TOLERANCE / 10:
            break
    return score, model


def fit_mixture(training: TrainingSet, k: int, seed: int = SEED) -> MixtureModel:
    """Fit ``k`` components by trying several initialisations on the grid cells and refining the best on all points."""
    cells = training.cells()
    if not len(cells):
        return MixtureModel.around(training.scaler, np.zeros((k, len(SCALED_COLUMNS))))
    initial_centres = [
        seeding.select_initial_centres(cells, k, seed),
        *seeding.sample_kmeans_pp_centres(cells, k, seed, RANDOM_STARTS),
    ]
    _, model = max(
        (_fit_on_grid(training.scaler, cells, centres) for centres in initial_centres),
        key=lambda fit: fit[0],
    )
    score = -np.inf
    for _ in range(MAX_ITERATIONS):
        e_step = _run_e_step(training.points, model)
        model = model.refitted(e_step.moments)
        previous_score = score
        score = e_step.log_likelihood
        if score - previous_score < TOLERANCE:
            break
    return model


def fit_gaussian_mixture(train_df: DataFrame, k: int, seed: int = SEED) -> MixtureModel:
    """Standardise the RFM measures of ``train_df`` and fit a mixture with ``k`` components."""
    with training_set(train_df) as training:
        return fit_mixture(training, k, seed)


def refresh_mixture(
    df: DataFrame,
    initial_means: ArrayLike = DEFAULT_COMPONENT_MEANS,
    iterations: int = 20,
) -> DataFrame:
    """Run a fixed number of EM iterations from ``initial_means`` (in original units), preserving component IDs.

    Return one row per component with its weight, its mean in original units, the number of rows
    assigned to it, and the overall model's mean log-likelihood.
    """
    with training_set(df) as training:
        model = MixtureModel.around(
            training.scaler, training.scaler.scale(initial_means)
        )
        for _ in range(iterations):
            model = model.refitted(_run_e_step(training.points, model).moments)
        final_e_step = _run_e_step(training.points, model)
    components = zip(
        model.weights,
        model.scaler.unscale(model.means),
        final_e_step.sizes,
        strict=True,
    )
    return create_local_dataframe(
        df.sparkSession,
        [
            (index, weight, *mean, size, final_e_step.log_likelihood)
            for index, (weight, mean, size) in enumerate(components)
        ],
        "component int, weight double, mean_recency double, mean_frequency double, mean_monetary double, "
        "customers bigint, log_likelihood double",
    )
