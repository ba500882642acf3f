"""Queries for RFM tables and customer features."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.models.preparation import clustering_input
from lapsewatch.operators import cleaning, drift, estimates, features, rfm
from lapsewatch.plans import insights
from lapsewatch.plans.feed_merge import merge_feed
from lapsewatch.plans.preprocessing import publish_rfm
from lapsewatch.schemas import RFM_MEASURES
from lapsewatch.sources import csv_tables
from lapsewatch.sources.tables import CUSTOMERS, FEED, LEDGER
from lapsewatch.storage import new_scratch_path


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write recency, frequency and monetary value per customer and country as CSV."""
    return publish_rfm(LEDGER.read(spark, data_dir), new_scratch_path(spark, "rfm"))


def customer_rfm_as_of(
    spark: SparkSession, data_dir: str, as_of: date = date(2024, 6, 30)
) -> DataFrame:
    """Compute point-in-time RFM for ``as_of``, with one row per customer across all countries."""
    return rfm.rfm(
        cleaning.purchases(LEDGER.read(spark, data_dir)), ["customer_id"], as_of
    )


def merge_feed_into_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ledger's RFM table and merge the feed into it in monthly batches."""
    return merge_feed(
        LEDGER.read(spark, data_dir),
        FEED.read(spark, data_dir),
        new_scratch_path(spark, "merged_rfm"),
    )


def net_customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gross, returned and net spend per customer, showing how much dropping returns overstates spend."""
    return rfm.net_customer_spend(LEDGER.read(spark, data_dir))


def rfm_quintile_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score recency, frequency and monetary value by quintile (1 to 5) across the whole customer base."""
    return rfm.rfm_scores(CUSTOMERS.read(spark, data_dir))


def approx_rfm_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of each RFM measure per country, for comparison with the rule thresholds."""
    return estimates.approx_rfm_quantiles(CUSTOMERS.read(spark, data_dir))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the date, hour, month, day of week and weekend flag of each customer's last purchase."""
    return features.calendar_features(CUSTOMERS.read(spark, data_dir)).drop(
        *RFM_MEASURES, "last_purchase_ts"
    )


def encode_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index countries by customer row count and apply that encoding to the feed's countries."""
    return features.country_encoding(
        CUSTOMERS.read(spark, data_dir), FEED.read(spark, data_dir)
    )


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customer table with raw and standardised seven-dimensional feature vectors as CSV."""
    features_df = features.customer_features(CUSTOMERS.read(spark, data_dir))
    csv_tables.write_features(features_df, new_scratch_path(spark, "features"))
    return features_df


def invoices_to_customer_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all four jobs on the ledger and publish its customers with their churn flag, tier and segment."""
    return insights.run(
        spark, LEDGER.path(data_dir), new_scratch_path(spark, "insights"), "parquet"
    )


def customer_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift between the ledger's customers and the customer table used to fit the segments."""
    current_rfm = rfm.rfm(cleaning.purchases(LEDGER.read(spark, data_dir)))
    return drift.measure_drift(
        clustering_input(CUSTOMERS.read(spark, data_dir)), clustering_input(current_rfm)
    )


def country_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List countries that differ only in case, surrounding spaces or Unicode form, with their most common spelling."""
    tables = {
        "customer_rows": CUSTOMERS.read(spark, data_dir),
        "ledger_lines": LEDGER.read(spark, data_dir),
    }
    return drift.find_country_variants(tables)
