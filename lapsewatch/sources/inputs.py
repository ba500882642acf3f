"""Read job inputs in any supported format.

``csv``            a CSV table with one header and one record per line; malformed records are quarantined
``multiline-csv``  well-formed CSV whose values may span lines, as written by the jobs; malformed records fail the read
``parquet``        a Parquet table with the library's column names
``exports``        dirty CSV files with repeated headers and mixed schemas; bad lines are quarantined with line numbers
``lines``          the same files already loaded into a Parquet table of numbered lines

``ts_formats`` are timestamp formats to try before ISO. If none are given, exports accept only their default formats.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lapsewatch import storage
from lapsewatch.frames import require_columns
from lapsewatch.functions.csv_text import (
    TimestampParser,
    fixed_time,
    time_by_layouts,
    wall_clock_time,
)
from lapsewatch.operators.rfm import normalize_rfm_types
from lapsewatch.schemas import INVOICE_LINES, TEXT_LINES
from lapsewatch.sources import csv_tables, customer_exports, invoice_exports
from lapsewatch.sources.quarantine import FullPass, ingest_csv
from lapsewatch.sources.text_lines import read_text_lines

MULTILINE_CSV = "multiline-csv"
CSV_FORMATS = ("csv", MULTILINE_CSV)
EXPORT_FORMATS = ("exports", "lines")
FORMATS = (*CSV_FORMATS, "parquet", *EXPORT_FORMATS)

# Subdirectory of the job output for ingestion metrics and quarantined records.
INGESTION_DIR = "intake"


def read_export_lines(spark: SparkSession, path: str, input_format: str) -> DataFrame:
    """Read CSV exports as numbered text lines."""
    if input_format == "exports":
        return read_text_lines(spark, path)
    if input_format == "lines":
        return require_columns(
            spark.read.parquet(path), TEXT_LINES.names, "Reading export lines"
        )
    raise ValueError(f"Cannot read {path} as {input_format!r}")


def get_timestamp_parser(
    ts_formats: Sequence[str], default_parser: TimestampParser
) -> TimestampParser:
    return (
        partial(time_by_layouts, layouts=ts_formats) if ts_formats else default_parser
    )


def invoice_lines(
    spark: SparkSession,
    path: str,
    input_format: str,
    output_path: str,
    ts_formats: Sequence[str] = (),
    first_pass: FullPass | None = None,
) -> DataFrame:
    """Read raw invoice lines and apply ``first_pass`` if given, which avoids a separate scan to count CSV records."""
    ingestion_path = storage.join(output_path, INGESTION_DIR)
    if input_format in CSV_FORMATS:
        multi_line = input_format == MULTILINE_CSV
        records = csv_tables.scan_transactions(
            spark, path, multi_line=multi_line, ts_formats=ts_formats
        )
        return ingest_csv(
            records, ingestion_path, strict=multi_line, first_pass=first_pass
        )
    if input_format == "parquet":
        source_df = require_columns(
            spark.read.parquet(path), INVOICE_LINES.names, "Reading invoice lines"
        )
        raw_df = source_df.to(INVOICE_LINES)
    else:
        lines = read_export_lines(spark, path, input_format)
        raw_df = invoice_exports.load_raw_lines(
            lines, ingestion_path, get_timestamp_parser(ts_formats, fixed_time)
        )
    return first_pass(raw_df) if first_pass else raw_df


def customers(
    spark: SparkSession,
    path: str,
    input_format: str,
    output_path: str,
    ts_formats: Sequence[str] = (),
) -> DataFrame:
    """Read a customer table by column name, keeping unknown columns. Each job validates its required columns."""
    ingestion_path = storage.join(output_path, INGESTION_DIR)
    if input_format in CSV_FORMATS:
        multi_line = input_format == MULTILINE_CSV
        records = csv_tables.scan_customers(
            spark, path, multi_line=multi_line, ts_formats=ts_formats
        )
        # Every job reads this table several times, so materialize it to avoid reparsing the CSV.
        materialize_records = partial(
            storage.write_table, path=storage.join(ingestion_path, "records")
        )
        return ingest_csv(
            records, ingestion_path, strict=multi_line, first_pass=materialize_records
        )
    if input_format == "parquet":
        return normalize_rfm_types(spark.read.parquet(path), ts_formats)
    lines = read_export_lines(spark, path, input_format)
    return customer_exports.load_customer_table(
        lines, ingestion_path, get_timestamp_parser(ts_formats, wall_clock_time)
    )
