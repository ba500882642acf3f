"""Churn and retention trend queries over the raw invoice ledger."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.functions.calendar import month_ends
from lapsewatch.models import labelling
from lapsewatch.models.kmeans import DEFAULT_SEGMENT_MODEL
from lapsewatch.operators import history, reports
from lapsewatch.operators.cleaning import purchase_events, purchases
from lapsewatch.operators.rfm import recency_and_frequency
from lapsewatch.plans import scoring
from lapsewatch.plans.snapshots import backfill_snapshots
from lapsewatch.sources.tables import LEDGER
from lapsewatch.storage import new_scratch_path

# The ledger's two-year date range, its last full quarter, and the last month end with 90 days of follow-up data.
FIRST_MONTH = date(2023, 1, 1)
LAST_MONTH = date(2024, 12, 1)
PREVIOUS_QUARTER_END = date(2024, 6, 30)
LAST_QUARTER_END = date(2024, 9, 30)
BACKTEST_CUTOFF = date(2024, 8, 31)


def invoices_to_country_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of customers likely to churn in each country from raw invoice lines."""
    return reports.country_churn_rate(
        recency_and_frequency(purchase_events(LEDGER.read(spark, data_dir)))
    )


def monthly_rfm_snapshots(
    spark: SparkSession,
    data_dir: str,
    first_month: date = FIRST_MONTH,
    last_month: date = LAST_MONTH,
) -> DataFrame:
    """Write month-end RFM snapshots for every customer, partitioned by snapshot date."""
    return backfill_snapshots(
        LEDGER.read(spark, data_dir),
        new_scratch_path(spark, "snapshots"),
        first_month,
        last_month,
    )


def monthly_churn_trend(
    spark: SparkSession,
    data_dir: str,
    first_month: date = FIRST_MONTH,
    last_month: date = LAST_MONTH,
) -> DataFrame:
    """Count churn candidates, newly flagged customers and recovered customers by country and month."""
    snapshot_dates = month_ends(
        first_month.replace(day=1) - timedelta(days=1), last_month
    )
    return history.churn_trend(
        purchase_events(LEDGER.read(spark, data_dir)), snapshot_dates
    )


def tier_migration(
    spark: SparkSession,
    data_dir: str,
    start: date = PREVIOUS_QUARTER_END,
    end: date = LAST_QUARTER_END,
) -> DataFrame:
    """Compute customer transitions between risk tiers from one quarter end to the next."""
    return history.tier_migration(purchases(LEDGER.read(spark, data_dir)), start, end)


def segment_migration(
    spark: SparkSession,
    data_dir: str,
    start: date = PREVIOUS_QUARTER_END,
    end: date = LAST_QUARTER_END,
) -> DataFrame:
    """Compute customer transitions between the default model's segments from one quarter end to the next."""
    return labelling.segment_migration(
        purchases(LEDGER.read(spark, data_dir)), start, end, DEFAULT_SEGMENT_MODEL
    )


def churn_rule_backtest(
    spark: SparkSession, data_dir: str, cutoff: date = BACKTEST_CUTOFF
) -> DataFrame:
    """Backtest the four churn rules against actual churn (no purchase in the 90 days after ``cutoff``)."""
    return history.backtest_rules(
        history.churn_outcomes(purchases(LEDGER.read(spark, data_dir)), cutoff)
    )


def risk_score_lift(
    spark: SparkSession, data_dir: str, cutoff: date = BACKTEST_CUTOFF
) -> DataFrame:
    """Compute the churn rate per risk score and the share of churners captured at each score threshold."""
    return history.risk_score_lift(
        history.churn_outcomes(purchases(LEDGER.read(spark, data_dir)), cutoff)
    )


def churn_propensity(
    spark: SparkSession, data_dir: str, cutoff: date = BACKTEST_CUTOFF
) -> DataFrame:
    """Predict each customer's probability of making no purchase in the next 90 days."""
    return scoring.churn_propensity(
        LEDGER.read(spark, data_dir), new_scratch_path(spark, "propensity"), cutoff
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first purchase month."""
    return history.cohort_retention(purchases(LEDGER.read(spark, data_dir)))
