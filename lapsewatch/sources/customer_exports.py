"""Parse and load customer CSV exports, which have one record per line and schemas that vary by file."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, size, when
from pyspark.sql.types import StructType

from lapsewatch.functions.conditions import all_not_null
from lapsewatch.functions.csv_text import TimestampParser, parse_field, wall_clock_time
from lapsewatch.schemas import (
    CUSTOMER_FEATURES,
    CUSTOMER_HEADER_NAMES,
    RFM,
    TEXT_LINES,
    VECTOR_COLUMNS,
)
from lapsewatch.sources.headers import parse_by_header, split_records
from lapsewatch.sources.quarantine import (
    BAD_NUMBER,
    OK,
    WRONG_FIELD_COUNT,
    load_records,
)

NAMED_COLUMNS = (*RFM.names, "day_of_week", "is_weekend")

# Zero-based positions of the churn analysis columns in the 13-field export format.
COLUMN_POSITIONS = {
    "customer_id": 0,
    "country": 1,
    "recency_days": 3,
    "frequency": 4,
    "monetary": 5,
    "purchase_hour": 7,
    "purchase_month": 8,
    "is_weekend": 10,
}


def _build_schema(columns: Sequence[str]) -> StructType:
    return StructType([CUSTOMER_FEATURES[name] for name in columns])


def _parse_field_at(position: int, column: str) -> Column:
    return parse_field(
        get("fields", position), CUSTOMER_FEATURES[column].dataType, wall_clock_time
    )


def parse_by_name(
    lines: DataFrame, columns: Sequence[str] = NAMED_COLUMNS
) -> DataFrame:
    """Parse each record into typed columns using its file's header. See ``parse_by_header``."""
    return parse_by_header(
        lines, _build_schema(columns), CUSTOMER_HEADER_NAMES, wall_clock_time
    )


def extract_raw_fields_by_name(
    lines: DataFrame, columns: Sequence[str] = RFM.names
) -> DataFrame:
    """Extract string fields by header name from records whose field count matches their header."""
    string_schema = StructType.fromDDL(", ".join(f"{name} string" for name in columns))
    records = parse_by_header(
        lines, string_schema, CUSTOMER_HEADER_NAMES, wall_clock_time
    )
    return records.filter(col("status") == OK).select(*columns)


def parse_by_position(
    lines: DataFrame,
    positions: dict[str, int] = COLUMN_POSITIONS,
    field_count: int = len(CUSTOMER_FEATURES),
) -> DataFrame:
    """Parse each record into typed columns by position. Values are null unless ``status`` is ``ok``.

    Invalid records have status ``wrong_field_count``, or ``bad_number`` if a numeric field cannot be parsed.
    """
    values = [
        _parse_field_at(position, name).alias(name)
        for name, position in positions.items()
    ]
    parsed_df = split_records(lines).select(
        *TEXT_LINES.names, size("fields").alias("field_count"), *values
    )
    status = (
        when(col("field_count") != field_count, WRONG_FIELD_COUNT)
        .when(
            ~all_not_null(name for name in positions if name != "country"), BAD_NUMBER
        )
        .otherwise(OK)
    )
    validated_columns = [
        when(col("status") == OK, col(name)).alias(name) for name in positions
    ]
    return parsed_df.withColumn("status", status).select(
        *TEXT_LINES.names, "status", *validated_columns
    )


def load_by_name(lines: DataFrame, output_path: str) -> DataFrame:
    """Load records whose field count matches their header and quarantine the rest under ``output_path``."""
    records = load_records(
        parse_by_name(lines), output_path, [WRONG_FIELD_COUNT], NAMED_COLUMNS
    )
    return records.filter(col("status") == OK).drop("status")


def load_customer_table(
    lines: DataFrame, output_path: str, ts_parser: TimestampParser = wall_clock_time
) -> DataFrame:
    """Like ``load_by_name``, but return a customer table with known columns typed and extra columns as strings."""
    columns = [name for name in CUSTOMER_FEATURES.names if name not in VECTOR_COLUMNS]
    parsed_df = parse_by_header(
        lines,
        _build_schema(columns),
        CUSTOMER_HEADER_NAMES,
        ts_parser,
        keep_others=True,
    )
    records = load_records(parsed_df, output_path, [WRONG_FIELD_COUNT], columns).filter(
        col("status") == OK
    )
    return records.select(
        *columns, *(["extra.*"] if "extra" in records.columns else [])
    )


def load_by_position(
    lines: DataFrame, output_path: str, positions: dict[str, int] = COLUMN_POSITIONS
) -> DataFrame:
    """Load all records with their status. Records that are not ``ok`` are also quarantined."""
    return load_records(
        parse_by_position(lines, positions),
        output_path,
        [WRONG_FIELD_COUNT, BAD_NUMBER],
    )
