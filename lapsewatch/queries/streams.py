"""Queries that run each streaming job over all available input and return its main output table."""

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.sources.tables import CUSTOMERS, FEED, INVOICE_EXPORTS, LEDGER
from lapsewatch.storage import new_scratch_path
from lapsewatch.streaming.churn_alerts import ChurnAlerts
from lapsewatch.streaming.clean_lines import CleanLines
from lapsewatch.streaming.country_churn import CountryChurn
from lapsewatch.streaming.customer_scoring import CustomerScoring
from lapsewatch.streaming.daily_totals import DailyCountryTotals
from lapsewatch.streaming.invoice_files import InvoiceFiles
from lapsewatch.streaming.live_rfm import LiveRfm
from lapsewatch.streaming.quality_counts import QualityCounts


def stream_invoice_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the invoice exports and return one audit row per file."""
    job = InvoiceFiles(spark, new_scratch_path(spark, "invoice_files"))
    return job.catch_up(INVOICE_EXPORTS.stream(spark, data_dir))


def stream_clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned, deduplicated feed lines that are not already in the ledger."""
    job = CleanLines(
        spark, new_scratch_path(spark, "clean_feed"), LEDGER.read(spark, data_dir)
    )
    return job.catch_up(FEED.stream(spark, data_dir))


def stream_rfm_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update an RFM table from the feed, handling late and duplicate lines."""
    job = LiveRfm(
        spark, new_scratch_path(spark, "live_rfm"), LEDGER.read(spark, data_dir)
    )
    return job.catch_up(FEED.stream(spark, data_dir))


def stream_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incomplete, invalid and late lines per arrival date."""
    job = QualityCounts(spark, new_scratch_path(spark, "feed_quality"))
    return job.catch_up(FEED.stream(spark, data_dir))


def stream_daily_country_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily revenue, invoices and customers per country, accepting lines up to seven days late."""
    job = DailyCountryTotals(spark, new_scratch_path(spark, "daily_totals"))
    return job.catch_up(FEED.stream(spark, data_dir))


def stream_country_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's churn rate from the ledger and the feed lines received so far."""
    job = CountryChurn(
        spark, new_scratch_path(spark, "country_churn"), LEDGER.read(spark, data_dir)
    )
    return job.catch_up(FEED.stream(spark, data_dir))


def stream_churn_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert whenever an infrequent buyer exceeds 90 days of inactivity, and close it if they buy again."""
    job = ChurnAlerts(
        spark, new_scratch_path(spark, "churn_alerts"), LEDGER.read(spark, data_dir)
    )
    return job.catch_up(FEED.stream(spark, data_dir))


def stream_customer_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label incoming customer rows with their risk tier, churn flag and segment from the default model."""
    job = CustomerScoring(spark, new_scratch_path(spark, "customer_labels"))
    return job.catch_up(CUSTOMERS.stream(spark, data_dir))
