"""Rule-based churn risk queries on the customer table."""

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.operators import churn
from lapsewatch.operators.features import calendar_features
from lapsewatch.plans import churn_analysis
from lapsewatch.sources.tables import CUSTOMERS
from lapsewatch.storage import new_scratch_path


def distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per customer, flagging those whose churn status differs across countries."""
    return churn.distinct_customers(CUSTOMERS.read(spark, data_dir))


def risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer row with its engagement tier and numeric risk score."""
    return churn.risk_score(CUSTOMERS.read(spark, data_dir))


def high_value_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify customers who spent over 500 into four inactivity tiers."""
    return churn.high_value_tier(CUSTOMERS.read(spark, data_dir))


def revenue_risk_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each customer row with its revenue risk tier."""
    return churn.revenue_risk_tier(CUSTOMERS.read(spark, data_dir))


def export_risk_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all risk tiers joined with purchase timing to text files and return the exported rows."""
    customers_df = calendar_features(CUSTOMERS.read(spark, data_dir))
    return churn_analysis.export_risk_profiles(
        customers_df, new_scratch_path(spark, "risk_profiles"), limit=None
    )


def total_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the risk score over all customer rows."""
    return churn.total_risk_score(CUSTOMERS.read(spark, data_dir))


def high_value_churn_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all churn candidates and the subset who spent over 500."""
    return churn.high_value_churn_count(CUSTOMERS.read(spark, data_dir))


def most_inactive_churners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five longest-inactive churn candidates."""
    return churn.most_inactive_churners(CUSTOMERS.read(spark, data_dir))


def risk_rule_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers for each combination of the three risk classifications and the churn flag."""
    return churn.risk_rule_overlap(CUSTOMERS.read(spark, data_dir))


def churn_threshold_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn candidate counts and spend over a grid of recency and frequency thresholds."""
    return churn.churn_threshold_grid(CUSTOMERS.read(spark, data_dir))


def country_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the customer count, high-risk share, mean frequency and mean spend per country."""
    return churn.country_risk_summary(CUSTOMERS.read(spark, data_dir))


def revenue_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum spend by revenue risk tier, per country and overall."""
    return churn.revenue_at_risk(CUSTOMERS.read(spark, data_dir))


def risk_by_purchase_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the risk tier distribution by month, hour and weekday of the last purchase."""
    return churn.risk_by_purchase_time(CUSTOMERS.read(spark, data_dir))
