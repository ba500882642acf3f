"""Churn propensity model, as an alternative to rule-based classification."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, exp, lit, log1p

from lapsewatch.reporting import collect_metrics

# All four predictors are long-tailed and non-negative, so they are log-transformed.
PREDICTORS = ("recency_days", "frequency", "monetary", "tenure_days")

# Light regularisation keeps the coefficients finite on small, perfectly separable datasets.
REG_PARAM = 0.01
TOLERANCE = 1e-4

# Scores are rounded to this many decimal places to bound the number of points on the ROC curve.
SCORE_DECIMALS = 4


def _features() -> list[Column]:
    return [col("recency_days").cast("double"), *[log1p(name) for name in PREDICTORS]]


def fit_churn_probability(train_df: DataFrame) -> Column:
    """Fit a logistic regression on ``churn_outcomes`` and return it as a column expression.

    If the training data contains only one class, return its churn rate as a constant.
    """
    label = col("churned").cast("double")
    churn_rate = collect_metrics(
        train_df.agg(coalesce(avg(label), lit(0.0)).alias("share"))
    )["share"]
    if churn_rate in (0.0, 1.0):
        return lit(churn_rate)
    examples = train_df.select(
        array_to_vector(array(*_features())).alias("features"), label.alias("label")
    )
    model = LogisticRegression(regParam=REG_PARAM, tol=TOLERANCE).fit(examples)
    terms = zip(model.coefficients.toArray().tolist(), _features(), strict=True)
    return 1 / (
        1 + exp(-(model.intercept + sum(weight * feature for weight, feature in terms)))
    )


def area_under_roc(scored_df: DataFrame, score_column: str) -> float:
    """Compute the ROC AUC of ``score_column`` against the ``churned`` label."""
    predictions = scored_df.select(
        F.round(col(score_column).cast("double"), SCORE_DECIMALS).alias(
            "rawPrediction"
        ),
        col("churned").cast("double").alias("label"),
    )
    return BinaryClassificationEvaluator(numBins=0).evaluate(predictions)
