"""Preprocess raw invoice lines into cleaned lines, an RFM table and scaled customer features."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from lapsewatch import storage
from lapsewatch.frames import column_named, run_concurrently
from lapsewatch.functions.calendar import WEEKEND_DAYS
from lapsewatch.operators import cleaning, quality
from lapsewatch.operators.estimates import approx_customer_count
from lapsewatch.operators.features import customer_features
from lapsewatch.operators.rfm import rfm
from lapsewatch.reporting import REPORT_FILE, collect_metrics, publish_report
from lapsewatch.schemas import CUSTOMER_FEATURES, INVOICE_LINES, RFM
from lapsewatch.sources import csv_tables, inputs
from lapsewatch.sources.quarantine import FullPass

# CSV subdirectories of the output path.
CLEAN_LINES = "clean_lines"
RFM_TABLE = "rfm"
FEATURES = "features"


@dataclass(frozen=True)
class PreprocessingResult:
    features: DataFrame
    report: dict[str, Any]


def column_counts(raw_columns: int) -> dict[str, int]:
    """Return the number of columns at each stage."""
    return {
        "raw_columns": raw_columns,
        "reduced_columns": len(cleaning.RFM_INPUT_COLUMNS),
        "rfm_columns": len(RFM),
        "final_columns": len(CUSTOMER_FEATURES),
    }


def _remaining_row_counts(profile: dict[str, Any]) -> dict[str, int]:
    remaining_by_step = {}
    row_count = profile["raw_rows"]
    for step, removed_metric in quality.STEPS.items():
        remaining_by_step[step] = row_count = row_count - profile[removed_metric]
    return remaining_by_step


def _pack_extra_columns(raw: DataFrame) -> DataFrame:
    """Nest columns outside the eight-column schema in an ``extra`` struct to avoid name collisions."""
    extra_columns = [
        column_named(name) for name in raw.columns if name not in INVOICE_LINES.names
    ]
    return raw.select(
        *INVOICE_LINES.names,
        *([struct(*extra_columns).alias("extra")] if extra_columns else [])
    )


def select_clean_lines(line_counts: DataFrame, profile: dict[str, Any]) -> DataFrame:
    """Return the valid lines within the ``cleaning_profile`` outlier fences, flattening any ``extra`` columns."""
    clean_lines = cleaning.valid_lines(line_counts).filter(
        cleaning.within_fences(profile)
    )
    return clean_lines.select(
        *INVOICE_LINES.names, *(["extra.*"] if "extra" in line_counts.columns else [])
    )


def preprocess(
    raw: DataFrame, output_path: str, weekend_days: Sequence[int] = WEEKEND_DAYS
) -> PreprocessingResult:
    """Preprocess raw lines, overwriting the three CSV directories and ``report.json`` under ``output_path``.

    The raw lines are read and deduplicated once; the audit and all three tables are derived from that result.
    Columns outside the eight-column schema are part of the deduplication key and are written with the cleaned lines.
    """
    return _preprocess(
        raw.sparkSession, lambda first_pass: first_pass(raw), output_path, weekend_days
    )


def _preprocess(
    spark: SparkSession,
    read_lines: Callable[[FullPass], DataFrame],
    output_path: str,
    weekend_days: Sequence[int],
    lines_compression: str | None = None,
) -> PreprocessingResult:
    lines_path = storage.join(output_path, CLEAN_LINES)
    features_path = storage.join(output_path, FEATURES)
    with storage.scratch_tables(spark) as materialize:
        line_counts = read_lines(
            lambda raw: materialize(
                quality.count_line_occurrences(_pack_extra_columns(raw))
            )
        )
        profile = collect_metrics(quality.cleaning_profile(line_counts))
        clean_lines = select_clean_lines(line_counts, profile)
        purchases = cleaning.type_transactions(cleaning.select_rfm_columns(clean_lines))
        as_of = profile["reference_ts"] and profile["reference_ts"].date()
        customers, _ = run_concurrently(
            spark,
            lambda: materialize(rfm(purchases, as_of=as_of)),
            lambda: csv_tables.write_clean_transactions(
                clean_lines, lines_path, lines_compression
            ),
        )
        customer_row_count, estimate, *_ = run_concurrently(
            spark,
            customers.count,
            lambda: collect_metrics(approx_customer_count(customers)),
            lambda: csv_tables.write_rfm(
                customers, storage.join(output_path, RFM_TABLE)
            ),
            lambda: csv_tables.write_features(
                customer_features(customers, weekend_days), features_path
            ),
        )
    report = {
        **profile,
        "rows_left_after": _remaining_row_counts(profile),
        "approx_customers": estimate["approx_customers"],
        "customer_rows": customer_row_count,
        **column_counts(len(clean_lines.columns)),
    }
    features = csv_tables.read_customers(spark, features_path, multi_line=True)
    return PreprocessingResult(features, publish_report(spark, output_path, report))


def run(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    input_format: str = "csv",
    weekend_days: Sequence[int] = WEEKEND_DAYS,
    ts_formats: Sequence[str] = (),
    lines_compression: str | None = None,
) -> PreprocessingResult:
    """Clean invoice lines and write them, their RFM table and the customer features.

    For text input, the report also has ingestion metrics under ``intake``: records read, rejected or with
    unparseable values. ``lines_compression`` is the codec for the cleaned-line CSV files, by far the largest output.
    """
    read_lines = partial(
        inputs.invoice_lines, spark, input_path, input_format, output_path, ts_formats
    )
    result = _preprocess(
        spark, read_lines, output_path, weekend_days, lines_compression
    )
    if input_format == "parquet":
        return result
    ingestion_report = storage.read_json(
        spark, storage.join(output_path, inputs.INGESTION_DIR, REPORT_FILE)
    )
    return PreprocessingResult(
        result.features,
        publish_report(
            spark, output_path, result.report | {inputs.INGESTION_DIR: ingestion_report}
        ),
    )


def run_rfm(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    input_format: str = "exports",
    ts_formats: Sequence[str] = (),
) -> DataFrame:
    """Build the RFM table directly from invoice lines, skipping the other outputs."""
    raw = inputs.invoice_lines(spark, input_path, input_format, output_path, ts_formats)
    return publish_rfm(raw, storage.join(output_path, RFM_TABLE))


def publish_rfm(raw: DataFrame, path: str) -> DataFrame:
    """Compute the RFM table from raw lines, overwrite the CSV directory at ``path`` and read it back."""
    csv_tables.write_rfm(rfm(cleaning.purchases(_pack_extra_columns(raw))), path)
    return csv_tables.read_customers(raw.sparkSession, path, multi_line=True)
