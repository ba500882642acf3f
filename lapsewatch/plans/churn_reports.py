"""Churn reports: generate the six standard reports from a customer table in one run."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lapsewatch.frames import require_columns
from lapsewatch.operators import reports
from lapsewatch.plans.outputs import write_tables
from lapsewatch.schemas import CUSTOMER_KEY, RFM_MEASURES
from lapsewatch.sources import inputs

REQUIRED_COLUMNS = (*CUSTOMER_KEY, *RFM_MEASURES)


class Report(NamedTuple):
    build: Callable[[DataFrame], DataFrame]
    headline: str


# The order determines the report numbers, starting at 1.
REPORTS = {
    "country_value_profile": Report(reports.country_value_profile, "avg_monetary"),
    "top_inactive_high_value": Report(reports.top_inactive_high_value, "monetary"),
    "churn_list": Report(reports.churn_list, "recency_days"),
    "country_churn_rate": Report(reports.country_churn_rate, "churn_percentage"),
    "top_at_risk_per_country": Report(reports.top_at_risk_per_country, "monetary"),
    "country_risk_statistics": Report(
        reports.country_risk_statistics, "churn_percentage"
    ),
}


def churn_reports(customers: DataFrame, output_path: str) -> dict[str, DataFrame]:
    """Write each full report under its name. The input stays registered as the ``customers`` temp view."""
    require_columns(customers, REQUIRED_COLUMNS, "The churn reports")
    reports.register_customer_view(customers)
    return write_tables(
        {name: report.build(customers) for name, report in REPORTS.items()}, output_path
    )


def digest(report_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the six reports into one table, with the report number and headline metric on each row."""

    def project_report(report_no: int, name: str) -> DataFrame:
        table = report_tables[name]
        customer_id = (
            col("customer_id")
            if "customer_id" in table.columns
            else lit(None).cast("bigint")
        )
        metric = col(REPORTS[name].headline).cast("double").alias("figure")
        return table.select(
            lit(report_no).alias("report"),
            "country",
            customer_id.alias("customer_id"),
            metric,
        )

    return reduce(
        DataFrame.unionByName,
        [
            project_report(report_no, name)
            for report_no, name in enumerate(REPORTS, start=1)
        ],
    )


def run(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    input_format: str = "csv",
    ts_formats: Sequence[str] = (),
) -> dict[str, DataFrame]:
    """Read a customer table by column name and write the six value and churn reports."""
    return churn_reports(
        inputs.customers(spark, input_path, input_format, output_path, ts_formats),
        output_path,
    )
