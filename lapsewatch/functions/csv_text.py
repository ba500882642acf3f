"""Strict parsing of CSV records and values. Unparseable values become null instead of raising an error.

Spark's CSV reader is permissive: it closes unterminated quotes, pads short records and trims numbers.
Exports must be reconciled line by line, so these expressions accept only well-formed input.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substring_index,
    to_timestamp_ntz,
    transform,
    try_to_timestamp,
    when,
    year,
)
from pyspark.sql.types import DataType, DoubleType, IntegralType, TimestampNTZType

from lapsewatch.functions.numbers import finite_or_null

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"

ISO_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIME_PATTERN = r"\d{2}:\d{2}:\d{2}"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-]\d{2}:\d{2})"

HOUSE_LAYOUT = "yyyy-MM-dd HH:mm:ss"
FALLBACK = "fallback"

# Parses a string column to a wall-clock timestamp, or null if invalid.
TimestampParser = Callable[[Column], Column]


def parse_csv_fields(line: Column) -> Column:
    """Split an RFC 4180 record into fields. Return an empty array if its quoting is malformed."""
    raw_fields = regexp_extract_all(concat(lit(","), line), lit(f",({_FIELD_PATTERN})"))
    return (
        when(~line.contains('"'), split(line, ","))
        .when(line.rlike(_RECORD_PATTERN), transform(raw_fields, _unquote))
        .otherwise(array())
    )


def _unquote(field: Column) -> Column:
    unquoted = field.substr(lit(2), length(field) - 2)
    return when(
        field.startswith('"'), replace(unquoted, lit('""'), lit('"'))
    ).otherwise(field)


def parse_integer(text: Column, data_type: DataType) -> Column:
    """Parse an integer with an optional minus sign. Also accept ``12.0``, as spreadsheets export ids that way."""
    return when(
        text.rlike(r"\A-?\d+(?:\.0+)?\z"),
        substring_index(text, ".", 1).try_cast(data_type),
    )


def parse_decimal(text: Column) -> Column:
    """Parse a double with an optional minus sign and fraction. Reject exponents, separators and currency signs."""
    return when(
        text.rlike(r"\A-?\d+(?:\.\d+)?\z"), finite_or_null(text.try_cast("double"))
    )


def fixed_time(text: Column) -> Column:
    """Parse a timestamp in the exact format ``yyyy-MM-dd HH:mm:ss``."""
    return when(
        text.rlike(rf"\A{ISO_DATE_PATTERN} {_TIME_PATTERN}\z"),
        text.try_cast("timestamp_ntz"),
    )


def wall_clock_time(text: Column) -> Column:
    """Parse an ISO date with an optional time after a space or ``T``. A UTC offset is ignored, not applied."""
    without_offset = regexp_extract(
        text,
        rf"\A({ISO_DATE_PATTERN}(?:\z|[ T]{_TIME_PATTERN}(?:\.\d+)?)){_UTC_OFFSET_PATTERN}?\z",
        1,
    )
    return without_offset.try_cast("timestamp_ntz")


def iso_time(text: Column) -> Column:
    """Parse a timestamp like ``wall_clock_time``, but with optional seconds."""
    time_pattern = r"\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?"
    return regexp_extract(
        text,
        rf"\A({ISO_DATE_PATTERN}(?:\z|[ T]{time_pattern})){_UTC_OFFSET_PATTERN}?\z",
        1,
    ).try_cast("timestamp_ntz")


def parse_timestamp(text: Column, ts_format: str) -> Column:
    """The wall-clock time written in a Spark datetime pattern, such as ``M/d/yyyy H:mm``."""
    if ts_format == HOUSE_LAYOUT:
        return fixed_time(text)
    # Only the time-zone-aware parser has a try_ variant. It shifts times in DST gaps, so use it just to validate.
    is_valid = year(try_to_timestamp(text, lit(ts_format))).between(1, 9999)
    return to_timestamp_ntz(when(is_valid, text), lit(ts_format))


def parse_timestamps_by_format(
    text: Column, layouts: Sequence[str]
) -> dict[str, Column]:
    """Map each format in ``layouts``, followed by the ISO ``fallback``, to the timestamp it parses."""
    return {ts_format: parse_timestamp(text, ts_format) for ts_format in layouts} | {
        FALLBACK: iso_time(text)
    }


def time_by_layouts(text: Column, layouts: Sequence[str] = ()) -> Column:
    """Return the first non-null timestamp from ``parse_timestamps_by_format``."""
    return coalesce(*parse_timestamps_by_format(text, layouts).values())


def parse_field(
    text: Column, data_type: DataType, ts_parser: TimestampParser = fixed_time
) -> Column:
    """Parse an exported field as ``data_type``; null if it is empty or unparseable."""
    if isinstance(data_type, IntegralType):
        return parse_integer(text, data_type)
    if isinstance(data_type, DoubleType):
        return parse_decimal(text)
    if isinstance(data_type, TimestampNTZType):
        return ts_parser(text)
    return when(text != "", text)


def vector_to_text(vector: Column) -> Column:
    """Serialize an array of doubles in dense form, such as ``[1.0,NaN,0.0]``."""
    return concat(lit("["), array_join(vector.cast("array<string>"), ","), lit("]"))


def text_to_vector(text: Column) -> Column:
    return when(
        text.startswith("["),
        split(btrim(text, lit("[]")), ",").try_cast("array<double>"),
    )
