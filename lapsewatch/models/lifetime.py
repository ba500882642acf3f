"""The BG/NBD repeat purchase model (Fader, Hardie and Lee, 2005).

An active customer purchases at a constant daily rate and may drop out permanently after each repeat purchase.
Across customers, purchase rates follow gamma(r, alpha) and dropout probabilities follow beta(a, b).
"""

import math
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    datediff,
    exp,
    from_json,
    greatest,
    lit,
    log,
    log1p,
    posexplode,
    when,
)

from lapsewatch.frames import with_pushdown_barrier
from lapsewatch.functions.calendar import sale_date
from lapsewatch.functions.numbers import line_amount
from lapsewatch.storage import scratch_tables

HISTORY_COLUMNS = ("repeat_purchases", "span_days", "age_days")
MAX_STEPS = 60

# Parameters are optimised in log space. At most one purchase is counted per day, which bounds alpha away from 0.
_LOWEST = np.array([-16, -4, -16, -16])
_HIGHEST = 16
_FINITE_DIFFERENCE_STEP = 1e-3
_STEP_SIZES = np.array([4, 2, 1, 0.5, 0.25, 0.06, 0.01])
_MIN_IMPROVEMENT = 1e-7


class BgNbdModel(NamedTuple):
    r: float
    alpha: float
    a: float
    b: float


def purchase_histories(purchases: DataFrame) -> DataFrame:
    """Compute the number of repeat purchase dates, days from first to last purchase and age per ``customer_id``.

    Age is the days from a customer's first purchase to the dataset's latest. ``mean_spend`` is per purchase date.
    """
    daily_spend = purchases.groupBy("customer_id", sale_date().alias("day")).agg(
        F.sum(line_amount()).alias("amount")
    )
    customers = daily_spend.groupBy("customer_id").agg(
        (count("*") - 1).cast("int").alias("repeat_purchases"),
        F.min("day").alias("first"),
        F.max("day").alias("last"),
        (F.sum("amount").cast("double") / count("*")).alias("mean_spend"),
    )
    customers = with_pushdown_barrier(customers)
    span = datediff("last", "first")
    age = datediff(customers.agg(F.max("last")).scalar(), "first")
    return customers.withColumns({"span_days": span, "age_days": age}).select(
        "customer_id", *HISTORY_COLUMNS, "mean_spend"
    )


def _dropout_log_odds() -> Column:
    """Compute dropout log-odds from the history columns and r, alpha, a and b; -inf without repeat purchases."""
    x = col("repeat_purchases")
    alpha = col("alpha")
    inactivity_term = (col("r") + x) * log1p(
        (col("age_days") - col("span_days")) / (alpha + col("span_days"))
    )
    return when(
        x > 0, log(col("a") / (col("b") + (x - 1))) + inactivity_term
    ).otherwise(-math.inf)


class _Likelihood:
    """Evaluates the mean log-likelihood for multiple parameter vectors in one scan of the distinct histories."""

    def __init__(self, history_counts: DataFrame):
        self.cells = history_counts
        # Safe to collect: at most one row per day in the purchase data's date range.
        counts = dict(
            history_counts.groupBy("repeat_purchases").agg(F.sum("count")).collect()
        )
        self.customers = sum(counts.values())
        self.having_more = self.customers - np.cumsum(
            [counts.get(x, 0) for x in range(max(counts, default=0))]
        )

    def __call__(self, log_params: np.ndarray) -> np.ndarray:
        params = np.exp(log_params)
        params_literal = from_json(lit(str(params.tolist())), "array<array<double>>")
        df = self.cells.select("*", posexplode(params_literal).alias("number", "point"))
        df = df.withColumns(
            {name: col("point")[index] for index, name in enumerate(BgNbdModel._fields)}
        )
        log_odds = _dropout_log_odds()
        age = col("age_days")
        alpha = col("alpha")
        active_term = -col("r") * log1p(age / alpha) - col("repeat_purchases") * log(
            alpha + age
        )
        marginal_term = (
            active_term + greatest(log_odds, lit(0)) + log1p(exp(-F.abs(log_odds)))
        )
        marginal_sums = [
            total
            for _, total in sorted(
                df.groupBy("number").agg(F.sum(col("count") * marginal_term)).collect()
            )
        ]

        # The gamma and beta function terms reduce to one factor per repeat purchase.
        (r, _, a, b), x = params.T[:, :, None], np.arange(len(self.having_more))
        return (
            marginal_sums + np.log((r + x) * (b + x) / (a + b + x)) @ self.having_more
        ) / self.customers


def _newton_direction(
    likelihood: _Likelihood, log_params: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the mean log-likelihood at ``log_params`` and a bounded Newton ascent step, using central differences."""
    index_pairs = list(combinations_with_replacement(range(4), 2))
    basis_steps = _FINITE_DIFFERENCE_STEP * np.eye(4)
    offsets = np.array(
        [basis_steps[i] + basis_steps[j] * (i != j) for i, j in index_pairs]
    )
    current_value, *perturbed_values = likelihood(
        log_params + np.vstack([np.zeros(4), offsets, -offsets])
    )
    forward_values, backward_values = np.reshape(perturbed_values, (2, -1))
    first_derivs, second_derivs = np.zeros((2, 4, 4))
    for (i, j), f_plus, f_minus in zip(index_pairs, forward_values, backward_values):
        first_derivs[i, j] = (f_plus - f_minus) / (2 * _FINITE_DIFFERENCE_STEP)
        second_derivs[i, j] = second_derivs[j, i] = (
            f_plus + f_minus - 2 * current_value
        ) / _FINITE_DIFFERENCE_STEP**2
    hessian_diag = np.diag(second_derivs)
    eigenvalues, eigenvectors = np.linalg.eigh(
        np.where(
            np.eye(4),
            second_derivs,
            (second_derivs - hessian_diag - hessian_diag[:, None]) / 2,
        )
    )
    return current_value, eigenvectors @ np.clip(
        eigenvectors.T @ np.diag(first_derivs) / np.maximum(np.abs(eigenvalues), 1e-7),
        -1.5,
        1.5,
    )


def fit_bg_nbd_model(histories: DataFrame) -> BgNbdModel:
    """Fit the model to ``purchase_histories`` by maximum likelihood. Each step scans the distinct histories twice."""
    log_params = np.log([1.0, 100.0, 1.0, 3.0])
    with scratch_tables(histories.sparkSession) as store:
        likelihood = _Likelihood(store(histories.groupBy(*HISTORY_COLUMNS).count()))
        for _ in range(MAX_STEPS if likelihood.customers else 0):
            current_value, direction = _newton_direction(likelihood, log_params)
            candidates = np.clip(
                log_params + _STEP_SIZES[:, None] * direction, _LOWEST, _HIGHEST
            )
            candidate_values = likelihood(candidates)
            if candidate_values.max() < current_value + _MIN_IMPROVEMENT:
                break
            log_params = candidates[candidate_values.argmax()]
    return BgNbdModel(*np.exp(log_params).tolist())


def forecast(
    histories: DataFrame, model: BgNbdModel, horizon_days: int = 365
) -> DataFrame:
    """Add the model parameters, ``p_alive``, and ``expected_purchases`` and ``expected_spend`` over the horizon."""
    r, alpha, a, b = model

    @arrow_udf("double")
    def predict_purchases_if_active(
        repeat_purchases: pa.Array, ages: pa.Array
    ) -> pa.Array:
        """Compute expected purchases by summing over purchase opportunities, avoiding the closed form's pole at a = 1."""
        (x, age), inverse_indices = np.unique(
            np.stack([repeat_purchases.to_numpy(), ages.to_numpy()]),
            axis=1,
            return_inverse=True,
        )
        ratio = horizon_days / (alpha + age)
        num_terms = (
            (r + x) * ratio + 12 * np.sqrt((r + x + 4) * ratio * (1 + ratio)) + 10
        )
        log_pmf = -(r + x) * np.log1p(ratio)
        survival_prob = 1.0
        conditional_mean = 0.0
        expected_purchases = 0.0
        for n in range(int(num_terms.max())):
            log_pmf = log_pmf + np.log((r + x + n) / (n + 1) * ratio / (1 + ratio))
            conditional_mean = conditional_mean + survival_prob
            survival_prob = survival_prob * (b + x + n) / (a + b + x + n)
            expected_purchases = expected_purchases + np.exp(log_pmf) * conditional_mean
        return pa.array(expected_purchases[inverse_indices])

    histories_with_params = histories.withColumns(
        {name: lit(value) for name, value in model._asdict().items()}
    )
    return (
        histories_with_params.withColumn("p_alive", 1 / (1 + exp(_dropout_log_odds())))
        .withColumn(
            "expected_purchases",
            col("p_alive")
            * predict_purchases_if_active("repeat_purchases", "age_days"),
        )
        .withColumn("expected_spend", col("expected_purchases") * col("mean_spend"))
    )
