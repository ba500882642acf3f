"""Individual pipeline steps, each run on the output of its upstream steps, for tracing rows through a job."""

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.frames import create_local_dataframe
from lapsewatch.models import evaluation, mllib, preparation
from lapsewatch.models.kmeans import DEFAULT_SEGMENT_MODEL
from lapsewatch.models.points import training_set
from lapsewatch.operators import churn, cleaning, features, quality, rfm
from lapsewatch.schemas import CUSTOMER_KEY, RFM
from lapsewatch.sources.customer_exports import extract_raw_fields_by_name
from lapsewatch.sources.tables import CUSTOMER_EXPORTS, CUSTOMERS, LEDGER


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null descriptions in the ledger with "Unknown"."""
    return cleaning.fill_missing(LEDGER.read(spark, data_dir))


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop guest lines (null customer ID) after filling missing descriptions."""
    return cleaning.drop_missing(fill_missing(spark, data_dir))


def keep_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter customer invoice lines to those with a positive quantity and price."""
    return cleaning.keep_positive(drop_missing(spark, data_dir))


def drop_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the valid invoice lines."""
    return cleaning.drop_duplicate_rows(keep_positive(spark, data_dir))


def drop_iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop quantity outliers (bulk orders) from the deduplicated lines using the IQR rule."""
    return cleaning.drop_iqr_outliers(drop_duplicate_rows(spark, data_dir))


def select_rfm_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the six columns required for RFM from the cleaned lines."""
    return cleaning.select_rfm_columns(drop_iqr_outliers(spark, data_dir))


def type_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned lines that have an invoice timestamp, with their line totals."""
    return cleaning.type_transactions(select_rfm_columns(spark, data_dir))


def reference_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest invoice timestamp after cleaning, used as the reference date for recency."""
    return quality.cleaning_profile(
        quality.count_line_occurrences(keep_positive(spark, data_dir))
    ).select("reference_ts")


def stage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and column counts for the raw, clean, typed and RFM tables."""
    raw_df = LEDGER.read(spark, data_dir)
    clean_df = cleaning.clean_lines(raw_df)
    typed_df = cleaning.purchases(raw_df)
    return quality.stage_summary(
        {"raw": raw_df, "clean": clean_df, "typed": typed_df, "rfm": rfm.rfm(typed_df)}
    )


def normalize_rfm_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the six RFM fields of the customer exports from strings into typed columns."""
    return rfm.normalize_rfm_types(
        extract_raw_fields_by_name(CUSTOMER_EXPORTS.read(spark, data_dir))
    )


def project_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the key columns and three RFM measures from the customer table."""
    return rfm.project_customers(CUSTOMERS.read(spark, data_dir))


def preview(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the first ``n`` customer rows in a deterministic order."""
    return quality.preview(
        project_customers(spark, data_dir), n, churn.customer_sort_keys()
    )


def churn_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers inactive for over 90 days with fewer than five invoices, unsorted."""
    return churn.churn_candidates(CUSTOMERS.read(spark, data_dir))


def engagement_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each customer row with its engagement risk tier."""
    return churn.engagement_tier(project_customers(spark, data_dir))


def risk_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join risk tiers with purchase timing on customer ID."""
    return churn.risk_profiles(
        features.calendar_features(CUSTOMERS.read(spark, data_dir))
    )


def index_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a numeric country index to each customer row."""
    return features.index_category(
        rfm.project_customers(CUSTOMERS.read(spark, data_dir), RFM.names)
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each customer's seven features into an unscaled vector."""
    assembled_df = features.assemble_features(
        features.calendar_features(index_category(spark, data_dir))
    )
    return assembled_df.select(*CUSTOMER_KEY, "features")


def clustering_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with all three RFM measures present and spend under 10,000."""
    return preparation.clustering_input(CUSTOMERS.read(spark, data_dir))


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers in each cluster of the default segment model."""
    return evaluation.cluster_sizes(
        DEFAULT_SEGMENT_MODEL.label(clustering_input(spark, data_dir))
    )


def silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default segment model's silhouette score on the current customers."""
    score = evaluation.silhouette(
        DEFAULT_SEGMENT_MODEL.label(clustering_input(spark, data_dir)),
        DEFAULT_SEGMENT_MODEL.scaler,
    )
    return create_local_dataframe(spark, [(score,)], "silhouette double")


def _read_train_test(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return preparation.get_train_test(
        preparation.with_split(clustering_input(spark, data_dir))
    )


def fit_kmeans(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Fit MLlib's built-in k-means and return the test set with cluster labels and centroids."""
    train_df, test_df = _read_train_test(spark, data_dir)
    with training_set(train_df) as training_data:
        model = mllib.fit_kmeans_range(training_data, [k])[k]
    return model.label(test_df).select("*", *model.centre_of())


def fit_gaussian_mixture(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """Fit MLlib's built-in Gaussian mixture and return its component weights, means and covariances."""
    train_df, _ = _read_train_test(spark, data_dir)
    with training_set(train_df) as training_data:
        return mllib.fit_mixture(training_data, k).components(spark)
