"""Profile the column types and timestamp formats of CSV exports with no documented schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    count_if,
    get,
    lit,
    nullif,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from lapsewatch.frames import with_pushdown_barrier
from lapsewatch.functions.csv_text import parse_csv_fields, parse_timestamps_by_format
from lapsewatch.functions.text_types import compatible_type_mask, inferred_type
from lapsewatch.schemas import CUSTOMER_HEADER_NAMES, INVOICE_HEADER_NAMES
from lapsewatch.sources.headers import (
    split_records_with_header,
    parse_column_names,
    get_file_headers,
)

TIMESTAMP_HEADER_NAMES = (
    INVOICE_HEADER_NAMES["invoice_ts"],
    CUSTOMER_HEADER_NAMES["last_purchase_ts"],
)
MISSING, UNREADABLE = "missing", "unreadable"


def _filter_well_formed(records: DataFrame) -> DataFrame:
    return records.filter(size("fields") == col("field_count"))


def infer_columns(lines: DataFrame) -> DataFrame:
    """Infer the type of each column in each file and count its empty, non-empty and string-only values.

    Only records whose field count matches their header are used. Files with none still have their columns listed.
    """
    headers = get_file_headers(lines)
    header = col("header")
    records = _filter_well_formed(
        split_records_with_header(
            lines, headers, field_count=size(parse_csv_fields(header))
        )
    )
    values_df = records.select(
        "file_name", posexplode("fields").alias("column_no", "value")
    )
    columns_df = headers.select(
        "file_name",
        posexplode(parse_column_names(header)).alias("column_no", "column_name"),
    )
    type_mask = col("fits")
    stats_df = (
        values_df.withColumn("fits", compatible_type_mask(col("value")))
        .groupBy("file_name", "column_no")
        .agg(
            inferred_type(type_mask).alias("inferred_type"),
            count_if(type_mask.isNull()).alias("empty_values"),
            count(type_mask).alias("filled_values"),
            count_if(type_mask == 0).alias("text_values"),
        )
    )
    return (
        columns_df.distinct()
        .join(stats_df, ["file_name", "column_no"], "left")
        .fillna(0)
        .fillna("string")
    )


def parse_timestamps(
    lines: DataFrame,
    layouts: Sequence[str],
    header_names: Sequence[str] = TIMESTAMP_HEADER_NAMES,
) -> DataFrame:
    """Return each well-formed record's raw ``time_text``, first matching format (``layout``) and ``parsed_ts``.

    The timestamp is the first field named in ``header_names``. The formats in ``layouts`` are tried before the
    ISO ``fallback``. ``layout`` is ``unreadable`` if none matches, or ``missing`` if the field is empty or absent.
    """
    names = parse_csv_fields(col("header"))
    position = (
        array_position(transform(names, lambda name: name.isin(*header_names)), True)
        - 1
    ).cast("int")
    records = _filter_well_formed(
        split_records_with_header(
            lines, get_file_headers(lines), field_count=size(names), position=position
        )
    )
    raw_timestamp = nullif(get("fields", col("position")), lit("")).alias("time_text")
    timestamps_by_format = parse_timestamps_by_format(col("time_text"), layouts)
    parse_attempts = [
        when(
            timestamp.isNotNull(),
            struct(lit(ts_format).alias("layout"), timestamp.alias("time")),
        )
        for ts_format, timestamp in timestamps_by_format.items()
    ]
    parsed_df = with_pushdown_barrier(
        records.select("file_name", "line_no", raw_timestamp).withColumn(
            "read", coalesce(*parse_attempts)
        )
    )
    failure_reason = when(col("time_text").isNull(), MISSING).otherwise(UNREADABLE)
    output_columns = {
        "layout": coalesce("read.layout", failure_reason),
        "parsed_ts": col("read.time"),
    }
    return parsed_df.withColumns(output_columns).drop("read")
