"""Model training and batch scoring of customers."""

from datetime import date

from pyspark.sql import DataFrame

from lapsewatch import storage
from lapsewatch.frames import run_concurrently
from lapsewatch.models import preparation, propensity
from lapsewatch.models.kmeans import KMeansModel, fit_kmeans
from lapsewatch.operators import cleaning, history
from lapsewatch.operators.rfm import rfm
from lapsewatch.reporting import collect_metrics, publish_report


def train_segments(
    customers: DataFrame, model_path: str, k: int = 4, seed: int = preparation.SEED
) -> None:
    """Fit k-means on all eligible customers and save the model and its scaling parameters to ``model_path``."""
    fit_kmeans(preparation.clustering_input(customers), k, seed).save(
        customers.sparkSession, model_path
    )


def score_invoice_lines(raw: DataFrame, model_path: str, output_path: str) -> DataFrame:
    """Assign the customers in raw invoice lines to segments using a saved model and write the result."""
    model = KMeansModel.load(raw.sparkSession, model_path)
    customers = preparation.clustering_input(rfm(cleaning.purchases(raw)))
    return storage.write_table(
        model.label(customers).select("*", *model.centre_of()), output_path
    )


def churn_propensity(
    raw: DataFrame,
    output_path: str,
    cutoff: date,
    horizon_days: int = history.CHURN_HORIZON_DAYS,
) -> DataFrame:
    """Write each customer's predicted probability of making no purchase within ``horizon_days`` after ``cutoff``.

    The model is fitted on the training split only, using features from lines up to and including ``cutoff``.
    ``report.json`` compares its ROC AUC on the test split with a recency-only baseline.
    """
    spark = raw.sparkSession
    outcomes = history.churn_outcomes(
        cleaning.purchases(raw), cutoff, horizon_days, keys=["customer_id"]
    )
    with storage.scratch_tables(spark) as materialize:
        customers = materialize(preparation.with_split(outcomes))
        train, _ = preparation.get_train_test(customers)
        probability = propensity.fit_churn_probability(train).alias("churn_probability")
        scores = customers.select(
            "customer_id", "recency_days", "churned", "split", probability
        )
        scores = storage.write_table(scores, storage.join(output_path, "scores"))
    _, test = preparation.get_train_test(scores)
    split_counts, model_auc, baseline_auc = run_concurrently(
        spark,
        lambda: collect_metrics(preparation.count_split_rows(scores)),
        lambda: propensity.area_under_roc(test, "churn_probability"),
        lambda: propensity.area_under_roc(test, "recency_days"),
    )
    publish_report(
        spark,
        output_path,
        {**split_counts, "test_auc": model_auc, "recency_only_auc": baseline_auc},
    )
    return scores
