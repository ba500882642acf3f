"""Clean external invoice exports with varying schemas and reconcile the record counts."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from lapsewatch import storage
from lapsewatch.functions.csv_text import fixed_time
from lapsewatch.operators import quality
from lapsewatch.plans.preprocessing import CLEAN_LINES, select_clean_lines
from lapsewatch.reporting import REPORT_FILE, collect_metrics, publish_report
from lapsewatch.sources import csv_tables, inputs, invoice_exports


@dataclass(frozen=True)
class CleanedExports:
    lines: DataFrame
    report: dict[str, Any]


def run(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    input_format: str = "exports",
    ts_formats: Sequence[str] = (),
) -> CleanedExports:
    """Parse each file by its own header and overwrite ``clean_lines`` with the cleaned lines, keeping all columns.

    Lines that differ only in a column outside the eight-column schema are not duplicates. In ``report.json``,
    ``set_aside`` (quarantined in ``intake/quarantine``), ``removed`` and ``kept`` sum to ``records``.
    """
    ingestion_path = storage.join(output_path, inputs.INGESTION_DIR)
    clean_path = storage.join(output_path, CLEAN_LINES)
    lines = inputs.read_export_lines(spark, input_path, input_format)
    raw = invoice_exports.load_by_header(
        lines, ingestion_path, inputs.get_timestamp_parser(ts_formats, fixed_time)
    )
    with storage.scratch_tables(spark) as materialize:
        line_counts = materialize(quality.count_line_occurrences(raw))
        profile = collect_metrics(quality.cleaning_profile(line_counts))
        csv_tables.write_clean_transactions(
            select_clean_lines(line_counts, profile), clean_path
        )

    ingestion_report = storage.read_json(
        spark, storage.join(ingestion_path, REPORT_FILE)
    )
    removed_by_step = {
        step: profile[count_col] for step, count_col in quality.STEPS.items()
    }
    report = {
        "records": ingestion_report["records"],
        "set_aside": ingestion_report["rejected"],
        "removed": sum(removed_by_step.values()),
        "kept": profile["clean_rows"],
        "removed_by_step": removed_by_step,
        "unreadable_values": ingestion_report["unreadable_values"],
    }
    clean_lines = csv_tables.read_transactions(spark, clean_path)
    return CleanedExports(clean_lines, publish_report(spark, output_path, report))
