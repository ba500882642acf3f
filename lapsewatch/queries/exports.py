"""Queries that ingest the raw invoice and customer CSV exports."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lapsewatch.functions.csv_text import HOUSE_LAYOUT
from lapsewatch.plans import churn_analysis as churn_analysis_job
from lapsewatch.plans import export_cleaning, preprocessing
from lapsewatch.reporting import publish_report
from lapsewatch.schemas import INVOICE_LINES
from lapsewatch.sources import customer_exports, export_audits, invoice_exports
from lapsewatch.sources.tables import CUSTOMER_EXPORTS, INVOICE_EXPORTS
from lapsewatch.storage import join, new_scratch_path, write_table

EXPORTS = (INVOICE_EXPORTS, CUSTOMER_EXPORTS)

# The default timestamp format, plus the month-first format used by some outlets' point-of-sale systems.
TIME_LAYOUTS = (HOUSE_LAYOUT, "M/d/yyyy H:mm")


def _audit_export_sources(
    spark: SparkSession, data_dir: str, audit: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    invoices, customers = (
        audit(table.read(spark, data_dir)).select(lit(table.name).alias("source"), "*")
        for table in EXPORTS
    )
    return invoices.union(customers)


def read_invoice_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every invoice export record in the declared schema. Malformed records are also quarantined."""
    lines = INVOICE_EXPORTS.read(spark, data_dir)
    return invoice_exports.load_invoice_exports(
        lines, new_scratch_path(spark, "invoice_files")
    )


def type_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six typed RFM input columns and a line total. Dropped records are counted and quarantined."""
    lines = INVOICE_EXPORTS.read(spark, data_dir)
    return invoice_exports.load_typed_lines(
        lines, new_scratch_path(spark, "typed_lines")
    )


def invoice_files_to_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an RFM table directly from the invoice exports and write it as CSV."""
    return preprocessing.run_rfm(
        spark,
        INVOICE_EXPORTS.path(data_dir),
        new_scratch_path(spark, "outlet_rfm"),
        "lines",
    )


def read_customers_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read customer exports with differing schemas, mapping columns by each file's header."""
    return customer_exports.load_by_name(
        CUSTOMER_EXPORTS.read(spark, data_dir), new_scratch_path(spark, "customers")
    )


def read_customers_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read eight fields of the customer exports by position, with a status column that flags invalid lines."""
    return customer_exports.load_by_position(
        CUSTOMER_EXPORTS.read(spark, data_dir), new_scratch_path(spark, "customers")
    )


def churn_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the churn analysis job on the customer exports and return all risk profiles."""
    output_path = new_scratch_path(spark, "churn_analysis")
    return churn_analysis_job.run(
        spark, CUSTOMER_EXPORTS.path(data_dir), output_path, "lines"
    ).profiles


def clean_invoice_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned invoice export lines, including the unnamed ninth column present in some files."""
    result = export_cleaning.run(
        spark,
        INVOICE_EXPORTS.path(data_dir),
        new_scratch_path(spark, "clean_exports"),
        "lines",
    )
    unnamed_column = (
        col("_c8") if "_c8" in result.lines.columns else lit(None).cast("string")
    )
    return result.lines.select(*INVOICE_LINES.names, unnamed_column.alias("_c8"))


def infer_export_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each export file's column names and types, and count the values that force a column to string."""
    return _audit_export_sources(spark, data_dir, export_audits.infer_columns)


def parse_export_times(
    spark: SparkSession, data_dir: str, layouts: Sequence[str] = TIME_LAYOUTS
) -> DataFrame:
    """Return each export record's parsed timestamp and matching format, and report missing and unparseable counts."""
    output_path = new_scratch_path(spark, "export_times")
    timestamps = _audit_export_sources(
        spark, data_dir, lambda lines: export_audits.parse_timestamps(lines, layouts)
    )
    timestamps = write_table(timestamps, join(output_path, "times"))
    counts = {
        (source, layout): count
        for source, layout, count in timestamps.groupBy("source", "layout")
        .count()
        .collect()
    }
    error_types = (export_audits.MISSING, export_audits.UNREADABLE)
    report = {
        table.name: {
            error_type: counts.get((table.name, error_type), 0)
            for error_type in error_types
        }
        for table in EXPORTS
    }
    publish_report(spark, output_path, report)
    return timestamps
