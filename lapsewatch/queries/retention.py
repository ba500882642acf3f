"""Retention queries: survival analysis, customer lifetime value, returns matching and win-back offers."""

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.operators import cleaning, survival
from lapsewatch.operators.returns import match_returns
from lapsewatch.plans import retention
from lapsewatch.sources.tables import LEDGER
from lapsewatch.storage import new_scratch_path


def time_to_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's survival curve from first purchase to first becoming a churn candidate."""
    return survival.survival_curves(
        survival.compute_tenures(cleaning.purchases(LEDGER.read(spark, data_dir)))
    )


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each customer's probability of still being active and expected spend over the next year."""
    return retention.lifetime_value(
        LEDGER.read(spark, data_dir), new_scratch_path(spark, "lifetime_value")
    )


def winback_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to three products per churn candidate, based on co-occurrence with their past purchases."""
    return retention.winback_offers(
        LEDGER.read(spark, data_dir), new_scratch_path(spark, "winback")
    )


def match_returns_to_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each return to its original sale and compute the days between them."""
    return match_returns(LEDGER.read(spark, data_dir))
