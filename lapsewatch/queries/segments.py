"""Clustering-based segmentation queries on the customer table."""

from pyspark.sql import DataFrame, SparkSession

from lapsewatch import storage
from lapsewatch.frames import cached
from lapsewatch.models import (
    evaluation,
    kmeans,
    mixture,
    per_country,
    preparation,
    selection,
)
from lapsewatch.models.kmeans import DEFAULT_SEGMENT_MODEL
from lapsewatch.models.points import training_set
from lapsewatch.plans import scoring, segmentation
from lapsewatch.reporting import collect_metrics, publish_report
from lapsewatch.schemas import RFM_MEASURES
from lapsewatch.sources.tables import CUSTOMERS, LEDGER
from lapsewatch.storage import new_scratch_path

SEGMENTS = 4
COMPONENTS = 2
STABILITY_SEEDS = (42, 43, 44, 45, 46)


def _read_eligible_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return preparation.clustering_input(CUSTOMERS.read(spark, data_dir))


def _read_customers_with_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return preparation.with_split(_read_eligible_customers(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically split the customers eligible for clustering into 70% training and 30% test rows."""
    customers_df = _read_customers_with_split(spark, data_dir)
    publish_report(
        spark,
        new_scratch_path(spark, "split"),
        collect_metrics(preparation.count_split_rows(customers_df)),
    )
    return customers_df


def scale_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the training and test sets using training set statistics."""
    return preparation.scale_train_test(_read_customers_with_split(spark, data_dir))


def assign_nearest_centre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each eligible customer to the nearest centroid of the default segment model."""
    return DEFAULT_SEGMENT_MODEL.assign(_read_eligible_customers(spark, data_dir)).drop(
        *RFM_MEASURES
    )


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size and mean recency, frequency and spend of each cluster in the default segment model."""
    return evaluation.cluster_profiles(
        DEFAULT_SEGMENT_MODEL.label(_read_eligible_customers(spark, data_dir))
    )


def tier_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact silhouette scores for the rule-based risk tiers."""
    return evaluation.tier_silhouette(_read_eligible_customers(spark, data_dir))


def kmeans_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm-start k-means from the default segment model's centroids to keep cluster IDs stable."""
    return kmeans.refresh_kmeans(
        _read_eligible_customers(spark, data_dir), DEFAULT_SEGMENT_MODEL.centres
    )


def mixture_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm-start the Gaussian mixture of occasional and regular buyers from its current means."""
    return mixture.refresh_mixture(_read_eligible_customers(spark, data_dir))


def kmeans_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means with four clusters on the training set and label all rows."""
    customers_df = _read_customers_with_split(spark, data_dir)
    train_df, _ = preparation.get_train_test(customers_df)
    model = kmeans.fit_kmeans(train_df, SEGMENTS)
    return model.label(customers_df).drop(*RFM_MEASURES).select("*", *model.centre_of())


def kmeans_k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means for k = 2 to 6, evaluate on the test set and save the best model without refitting."""
    train_df, test_df = preparation.get_train_test(
        _read_customers_with_split(spark, data_dir)
    )
    with training_set(train_df) as training_data, cached(
        test_df.select(*RFM_MEASURES)
    ) as holdout_df:
        sweep = selection.select_k(
            kmeans.fit_kmeans_range(training_data, selection.K_RANGE), holdout_df
        )
    sweep.best.save(spark, new_scratch_path(spark, "best_kmeans"))
    return sweep.table(spark)


def mixture_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Gaussian mixture on the training set and return each component's weight, mean and covariance."""
    train_df, _ = preparation.get_train_test(
        _read_customers_with_split(spark, data_dir)
    )
    return mixture.fit_gaussian_mixture(train_df, COMPONENTS).components(spark)


def mixture_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute soft cluster assignments to identify customers who fall between segments."""
    customers_df = _read_customers_with_split(spark, data_dir)
    train_df, _ = preparation.get_train_test(customers_df)
    return (
        mixture.fit_gaussian_mixture(train_df, COMPONENTS)
        .assign(customers_df)
        .drop(*RFM_MEASURES)
    )


def compare_segment_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare k-means and a Gaussian mixture on the same test set."""
    result = segmentation.compare_segment_models(
        CUSTOMERS.read(spark, data_dir), new_scratch_path(spark, "comparison")
    )
    return result.labelled.select(
        "model", "customer_id", "country", "cluster_id", "silhouette", "verdict"
    )


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a segment model on the customer table, save it, then load it to score the ledger's customers."""
    output_dir = new_scratch_path(spark, "scoring")
    model_path = storage.join(output_dir, "model")
    scoring.train_segments(CUSTOMERS.read(spark, data_dir), model_path, SEGMENTS)
    return scoring.score_invoice_lines(
        LEDGER.read(spark, data_dir), model_path, storage.join(output_dir, "customers")
    )


def segments_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit three segments per country with enough customers, so the largest country does not dominate."""
    return per_country.fit_segments_per_country(
        _read_eligible_customers(spark, data_dir)
    )


def segment_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure cluster stability across different training samples and initial centroids."""
    return selection.segment_stability(
        _read_eligible_customers(spark, data_dir), SEGMENTS, STABILITY_SEEDS
    )


def segment_risk_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down at-risk customers and their spend by k-means segment."""
    customers_df = _read_eligible_customers(spark, data_dir)
    return evaluation.segment_risk_mix(
        customers_df, kmeans.fit_kmeans(customers_df, SEGMENTS)
    )
