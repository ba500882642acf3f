"""Parse numbered export lines using each file's header, which is its lowest-numbered line."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    concat_ws,
    explode,
    floor,
    get,
    lit,
    nullif,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from lapsewatch.frames import with_pushdown_barrier
from lapsewatch.functions.csv_text import TimestampParser, parse_csv_fields, parse_field
from lapsewatch.schemas import TEXT_LINES
from lapsewatch.sources.quarantine import OK, WRONG_FIELD_COUNT
from lapsewatch.storage import materialize

LINES_PER_STRIPE = 20_000
STRIPES_PER_FILE = 65_536

# Maximum number of distinct headers or column names to collect to the driver.
MAX_NAMES = 1000

_STRIPE = ["file_name", "stripe"]


def _with_salt(lines: DataFrame) -> DataFrame:
    return lines.withColumn(
        "stripe", floor(col("line_no") / LINES_PER_STRIPE) % STRIPES_PER_FILE
    )


def get_file_headers(lines: DataFrame) -> DataFrame:
    """Return each file's ``header``, replicated once per salt value (``stripe``) in that file.

    Salting the join key avoids skew by spreading a large file's lines across many tasks, while a small
    file's header appears only once.
    """
    first_lines = (
        _with_salt(lines)
        .groupBy(*_STRIPE)
        .agg(F.min(struct("line_no", "line_text")).alias("first"))
    )
    header = F.min("first").over(Window.partitionBy("file_name"))["line_text"]
    return first_lines.select(*_STRIPE, header.alias("header"))


def _get_data_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    return (
        _with_salt(lines)
        .join(headers, _STRIPE)
        .filter(~col("line_text").isin(lit(""), col("header")))
    )


def _split_fields(records: DataFrame, *keep: str) -> DataFrame:
    return with_pushdown_barrier(
        records.select(
            *TEXT_LINES.names, *keep, parse_csv_fields(col("line_text")).alias("fields")
        )
    )


def split_records_with_header(
    lines: DataFrame, headers: DataFrame, **header_exprs: Column
) -> DataFrame:
    """Split lines into ``fields``, skipping empty lines and lines equal to their file's header.

    ``header_exprs`` are additional columns derived from ``header`` before the join.
    """
    return _split_fields(
        _get_data_lines(lines, headers.withColumns(header_exprs)), *header_exprs
    )


def split_records(lines: DataFrame) -> DataFrame:
    """Split lines like ``split_records_with_header``, for readers that need no header-derived columns.

    Exports usually share a few distinct headers, and only lines matching one of them need the header join.
    All other lines avoid the shuffle. With more than ``MAX_NAMES`` distinct headers, every line is joined.
    """
    headers = get_file_headers(lines)
    distinct_headers = [
        row.header for row in headers.select("header").distinct().take(MAX_NAMES + 1)
    ]
    if len(distinct_headers) > MAX_NAMES:
        return split_records_with_header(lines, headers)
    text = col("line_text")
    header_candidates = materialize(
        lines.filter(text.isin(distinct_headers)), "header-lines"
    )
    data_lines = lines.filter(~text.isin("", *distinct_headers)).select(
        *TEXT_LINES.names
    )
    return _split_fields(
        data_lines.union(
            _get_data_lines(
                header_candidates, get_file_headers(header_candidates)
            ).select(*TEXT_LINES.names)
        )
    )


def parse_column_names(header: Column) -> Column:
    """Split a header into column names, naming empty ones by position, e.g. ``_c8``."""
    return transform(
        parse_csv_fields(header),
        lambda name, position: when(name == "", concat(lit("_c"), position)).otherwise(
            name
        ),
    )


def _deduplicate_column_names(names: Column) -> Column:
    """Suffix each duplicate column name with its position, leaving the first occurrence unchanged."""
    return transform(
        names,
        lambda name, position: when(
            array_position(names, name) <= position, concat_ws("_", name, position)
        ).otherwise(name),
    )


def _get_extra_columns(
    headers: DataFrame, names: Column, schema_columns: Mapping[str, str]
) -> dict[str, str]:
    """Return the header names not in ``schema_columns``, keyed by a case-insensitively unique column name."""
    name_rows = (
        headers.select("header")
        .distinct()
        .select(explode(names))
        .distinct()
        .take(MAX_NAMES + 1)
    )
    if len(name_rows) > MAX_NAMES:
        raise ValueError(
            f"The exports have over {MAX_NAMES} different headings; some files must lack a header."
        )
    extra_columns = {}
    used_names = {name.lower() for name in (*schema_columns, *schema_columns.values())}
    for header_name in sorted(
        {row[0] for row in name_rows} - set(schema_columns.values())
    ):
        name = header_name
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        extra_columns[name] = header_name
    return extra_columns


def parse_by_header(
    lines: DataFrame,
    schema: StructType,
    header_names: Mapping[str, str],
    ts_parser: TimestampParser,
    keep_others: bool = False,
) -> DataFrame:
    """Parse each record into typed columns using its file's header. Missing, empty and unparseable values are null.

    ``status`` is ``wrong_field_count`` if the field count differs from the header's, otherwise ``ok``.
    ``unreadable`` lists the columns that failed to parse. With ``keep_others``, any columns outside
    ``schema``, across all files, are returned as strings in the ``extra`` struct.
    """
    names = _deduplicate_column_names(parse_column_names(col("header")))
    headers = get_file_headers(lines)
    schema_columns, extra_columns = {
        name: header_names[name] for name in schema.names
    }, {}
    if keep_others:
        headers = materialize(headers, "headers")
        extra_columns = _get_extra_columns(headers, names, schema_columns)
    column_to_header = schema_columns | extra_columns
    positions = transform(
        lit([*column_to_header.values()]),
        lambda name: (array_position("names", name) - 1).cast("int"),
    )
    headers = with_pushdown_barrier(headers.withColumn("names", names))
    records = split_records_with_header(
        lines, headers, field_count=size("names"), positions=positions
    )

    raw_values = {
        name: get("fields", col("positions")[index])
        for index, name in enumerate(column_to_header)
    }
    values = {
        column.name: parse_field(raw_values[column.name], column.dataType, ts_parser)
        for column in schema
    }
    parse_failures = [
        when((raw_values[name] != "") & value.isNull(), name)
        for name, value in values.items()
    ]
    status = when(size("fields") == col("field_count"), OK).otherwise(WRONG_FIELD_COUNT)
    output_columns = {"status": status, **values, "unreadable": array(*parse_failures)}
    if extra_columns:
        output_columns["extra"] = struct(
            *(nullif(raw_values[name], lit("")).alias(name) for name in extra_columns)
        )
    return records.withColumns(output_columns).select(
        *TEXT_LINES.names, *output_columns
    )
