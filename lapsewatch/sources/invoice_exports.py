"""Parse and load line-delimited invoice CSV exports with repeated headers, truncated lines and invalid values."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, size, when

from lapsewatch.frames import with_pushdown_barrier
from lapsewatch.functions.csv_text import (
    TimestampParser,
    parse_csv_fields,
    parse_field,
    fixed_time,
)
from lapsewatch.operators.cleaning import (
    has_required_rfm_values,
    select_rfm_columns,
    type_transactions,
)
from lapsewatch.schemas import INVOICE_HEADER_NAMES, INVOICE_LINES, TEXT_LINES
from lapsewatch.sources.headers import parse_by_header
from lapsewatch.sources.quarantine import (
    OK,
    SKIPPED,
    UNTYPED,
    WRONG_FIELD_COUNT,
    load_records,
)

# Some outlets add an unnamed ninth field, which positional parsing ignores.
VALID_FIELD_COUNTS = (8, 9)


def parse_invoice_lines(
    lines: DataFrame, ts_parser: TimestampParser = fixed_time
) -> DataFrame:
    """Add the eight typed invoice columns and a ``status`` to every numbered text line.

    The status is ``skipped`` for headers and empty lines, ``wrong_field_count`` for malformed records
    (whose values are all null), ``untyped`` if a required RFM value is missing, and ``ok`` otherwise.
    """
    text, fields = col("line_text"), col("fields")
    is_skipped = (text == "") | text.startswith(INVOICE_HEADER_NAMES["invoice"] + ",")
    is_well_formed = size(fields).isin(*VALID_FIELD_COUNTS)
    values = {
        column.name: when(
            is_well_formed,
            parse_field(get(fields, position), column.dataType, ts_parser),
        )
        for position, column in enumerate(INVOICE_LINES)
    }
    status = (
        when(is_skipped, SKIPPED)
        .when(~is_well_formed, WRONG_FIELD_COUNT)
        .when(~has_required_rfm_values(), UNTYPED)
    )
    split_df = with_pushdown_barrier(
        lines.withColumn("fields", when(~is_skipped, parse_csv_fields(text)))
    )
    parsed_df = split_df.withColumns(values).withColumn("status", status.otherwise(OK))
    return with_pushdown_barrier(
        parsed_df.select(*TEXT_LINES.names, "status", *INVOICE_LINES.names)
    )


def invoice_records(
    lines: DataFrame, ts_parser: TimestampParser = fixed_time
) -> DataFrame:
    """Parse lines with ``parse_invoice_lines`` and drop headers and empty lines."""
    return parse_invoice_lines(lines, ts_parser).filter(col("status") != SKIPPED)


def load_invoice_exports(
    lines: DataFrame, output_path: str, ts_parser: TimestampParser = fixed_time
) -> DataFrame:
    """Load all records with their source location and a ``well_formed`` flag. Malformed ones are also quarantined."""
    records = load_records(
        invoice_records(lines, ts_parser), output_path, reject=[WRONG_FIELD_COUNT]
    )
    is_well_formed = (col("status") != WRONG_FIELD_COUNT).alias("well_formed")
    return records.select("file_name", "line_no", is_well_formed, *INVOICE_LINES.names)


def load_raw_lines(
    lines: DataFrame, output_path: str, ts_parser: TimestampParser = fixed_time
) -> DataFrame:
    """Load the well-formed records as raw invoice lines, ready for cleaning."""
    return (
        load_invoice_exports(lines, output_path, ts_parser)
        .filter("well_formed")
        .select(*INVOICE_LINES.names)
    )


def load_by_header(
    lines: DataFrame, output_path: str, ts_parser: TimestampParser = fixed_time
) -> DataFrame:
    """Load raw invoice lines using each file's header, keeping any additional columns in the ``extra`` struct."""
    parsed_df = parse_by_header(
        lines, INVOICE_LINES, INVOICE_HEADER_NAMES, ts_parser, keep_others=True
    )
    records = load_records(
        parsed_df, output_path, [WRONG_FIELD_COUNT], INVOICE_LINES.names
    )
    return records.filter(col("status") == OK).drop("file_name", "line_no", "status")


def load_typed_lines(lines: DataFrame, output_path: str) -> DataFrame:
    """Load records that have all required RFM values and add their line total. All others are quarantined."""
    records = load_records(
        invoice_records(lines), output_path, reject=[WRONG_FIELD_COUNT, UNTYPED]
    )
    return type_transactions(select_rfm_columns(records))
