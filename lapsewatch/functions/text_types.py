"""Telling the type of a column from the text of its values."""

from pyspark.sql import Column
from pyspark.sql.functions import bit_and, coalesce, lit, when

from lapsewatch.functions.csv_text import TimestampParser, ISO_DATE_PATTERN, iso_time

# A column has the first of these that fits all its values. Each name stands with the type it is read as.
INFERABLE_TYPES = {
    "int": "int",
    "bigint": "bigint",
    "double": "double",
    "date": "date",
    "timestamp": "timestamp_ntz",
    "boolean": "boolean",
}
FALLBACK_TYPE = "string"

_INTEGER_PATTERN = r"\A[+-]?\d++\z"
_NUMBER_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def _type_bitmask(*names: str) -> int:
    return sum(1 << list(INFERABLE_TYPES).index(name) for name in names)


def compatible_type_mask(text: Column, read_time: TimestampParser = iso_time) -> Column:
    """One bit for each of ``TYPES`` that a value fits: 0 if it is only text, null if it is empty."""
    whole = (
        when(text.try_cast("int").isNotNull(), _type_bitmask("int", "bigint", "double"))
        .when(text.try_cast("bigint").isNotNull(), _type_bitmask("bigint", "double"))
        .otherwise(_type_bitmask("double"))
    )
    time = when(
        text.rlike(rf"\A{ISO_DATE_PATTERN}\z"), _type_bitmask("date", "timestamp")
    ).otherwise(_type_bitmask("timestamp"))
    return (
        when(text.rlike(_INTEGER_PATTERN), whole)
        .when(text.rlike(_NUMBER_PATTERN), _type_bitmask("double"))
        .when(read_time(text).isNotNull(), time)
        .when(text.rlike(r"(?i)\A(?:true|false)\z"), _type_bitmask("boolean"))
        .when(text != "", 0)
    )


def inferred_type(fits: Column) -> Column:
    """Aggregate over ``fitting_types``: the name of the column's type. Without values it is text."""
    shared = bit_and(fits)
    return coalesce(
        *[
            when(shared.bitwiseAND(_type_bitmask(name)) != 0, name)
            for name in INFERABLE_TYPES
        ],
        lit(FALLBACK_TYPE),
    )
