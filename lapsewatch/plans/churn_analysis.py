"""Churn analysis: score every customer record, summarise the risk and export risk profiles."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lapsewatch import storage
from lapsewatch.frames import require_columns, run_concurrently
from lapsewatch.operators import churn
from lapsewatch.operators.features import calendar_features
from lapsewatch.plans.outputs import write_tables
from lapsewatch.reporting import collect_metrics, publish_report
from lapsewatch.schemas import CUSTOMER_KEY, RFM_MEASURES
from lapsewatch.sources import csv_tables, customer_exports, inputs
from lapsewatch.sources.quarantine import OK

REQUIRED_COLUMNS = (*CUSTOMER_KEY, *RFM_MEASURES, *churn.TIMING_COLUMNS)
PROFILE_SAMPLE = 100


@dataclass(frozen=True)
class ChurnAnalysis:
    profiles: DataFrame
    tables: dict[str, DataFrame]
    report: dict[str, Any]


def export_risk_profiles(
    customers: DataFrame, path: str, limit: int | None = PROFILE_SAMPLE
) -> DataFrame:
    """Write the first ``limit`` risk profiles (all if ``None``) as headerless CSV and read them back."""
    profiles = (
        churn.risk_profiles(customers)
        if limit is None
        else churn.first_n_risk_profiles(customers, limit)
    )
    csv_tables.write_csv(profiles, path, header=False)
    return csv_tables.scan_csv(
        customers.sparkSession, path, profiles.schema, header=False
    ).all_or_fail()


def churn_analysis(
    customers: DataFrame, output_path: str, sample: int | None = PROFILE_SAMPLE
) -> ChurnAnalysis:
    """Write the summaries, ``sample`` profiles and ``report.json``. The returned result includes all profiles."""
    spark = customers.sparkSession
    require_columns(customers, REQUIRED_COLUMNS, "Churn analysis")
    summaries = {
        "customer_ids": churn.distinct_customers(customers).select("customer_id"),
        "country_risk_summary": churn.country_risk_summary(customers),
        "most_inactive_churners": churn.most_inactive_churners(customers),
    }
    profiles, tables, counts, score, _ = run_concurrently(
        spark,
        lambda: churn.risk_profiles(customers),
        lambda: write_tables(summaries, output_path),
        lambda: collect_metrics(churn.high_value_churn_count(customers)),
        lambda: collect_metrics(churn.total_risk_score(customers)),
        lambda: export_risk_profiles(
            customers, storage.join(output_path, "risk_profiles"), sample
        ),
    )
    return ChurnAnalysis(
        profiles, tables, publish_report(spark, output_path, counts | score)
    )


def run(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    input_format: str = "exports",
    ts_formats: Sequence[str] = (),
) -> ChurnAnalysis:
    """Analyse customer exports, reading columns by position and quarantining malformed lines.

    CSV and Parquet tables are read by column name instead. For a plain RFM table, the timing columns
    are derived from ``last_purchase_ts``.
    """
    if input_format in inputs.EXPORT_FORMATS:
        lines = inputs.read_export_lines(spark, input_path, input_format)
        records = customer_exports.load_by_position(
            lines, storage.join(output_path, inputs.INGESTION_DIR)
        )
        return churn_analysis(records.filter(col("status") == OK), output_path)

    customers = inputs.customers(
        spark, input_path, input_format, output_path, ts_formats
    )
    if "last_purchase_ts" in customers.columns and not set(churn.TIMING_COLUMNS) <= set(
        customers.columns
    ):
        customers = calendar_features(customers)
    return churn_analysis(customers, output_path)
