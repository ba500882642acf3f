"""Cleaning and data quality queries for the invoice line ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lapsewatch.operators import cleaning, estimates, quality
from lapsewatch.plans.preprocessing import column_counts
from lapsewatch.reporting import publish_report
from lapsewatch.sources import csv_tables
from lapsewatch.sources.tables import LEDGER
from lapsewatch.storage import new_scratch_path, write_table


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop guest purchases, invalid values, duplicates and outliers, then write the result as CSV and read it back."""
    path = new_scratch_path(spark, "clean_lines")
    csv_tables.write_clean_transactions(
        cleaning.clean_lines(LEDGER.read(spark, data_dir)), path
    )
    return csv_tables.read_transactions(spark, path, multi_line=True)


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every row removed by cleaning, with its rejection reason."""
    return write_table(
        quality.rejected_lines(LEDGER.read(spark, data_dir)),
        new_scratch_path(spark, "quarantine"),
    )


def missing_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column of the raw ledger."""
    return quality.null_counts(LEDGER.read(spark, data_dir))


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates among the valid lines, excluding each line's first occurrence."""
    return quality.duplicate_count(cleaning.valid_lines(LEDGER.read(spark, data_dir)))


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows removed and remaining at each cleaning step."""
    return quality.cleaning_funnel(LEDGER.read(spark, data_dir))


def quantity_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line quantity quartiles, the outlier fences and the number of lines outside them."""
    profile = quality.cleaning_profile(
        quality.count_line_occurrences(
            cleaning.valid_lines(LEDGER.read(spark, data_dir))
        )
    )
    return profile.select(
        col("distinct_rows").alias("valid_lines"),
        "q1",
        "q3",
        *cleaning.fence_columns(),
        col("outlier_rows").alias("outlier_lines"),
    )


def preprocessing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count at each preprocessing stage, the distinct customer count and the recency reference date."""
    raw = LEDGER.read(spark, data_dir)
    publish_report(
        spark,
        new_scratch_path(spark, "preprocessing_summary"),
        column_counts(len(raw.columns)),
    )
    return quality.preprocessing_summary(raw)


def cleaning_impact_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the lines, customers and revenue removed by cleaning, per country."""
    return quality.cleaning_impact_by_country(LEDGER.read(spark, data_dir))


def approx_customer_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct customers in the cleaned lines."""
    return estimates.approx_customer_count(
        cleaning.purchases(LEDGER.read(spark, data_dir))
    )


def _read_valid_timestamped_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.valid_lines(LEDGER.read(spark, data_dir)).filter(
        cleaning.has_required_rfm_values()
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers and invoices per country and month, with totals that avoid double counting."""
    return estimates.approx_active_customers(
        _read_valid_timestamped_lines(spark, data_dir)
    )


def approx_repurchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the typical number of days between purchases per country, to validate the 90-day threshold."""
    return estimates.approx_repurchase_gaps(
        _read_valid_timestamped_lines(spark, data_dir)
    )
