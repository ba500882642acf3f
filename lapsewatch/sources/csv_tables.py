"""Read and write the single-header CSV tables shared between jobs and with analysts.

By default each line is one record, so Spark can split large files across tasks and a stray quote corrupts
only its own line. Callers must set ``multi_line`` if values span lines. Each file is then read by a single
task, and a malformed record fails the read because its end cannot be determined.

In multiline mode, written data round-trips unchanged, including commas, quotes, line breaks, leading and
trailing whitespace, and the distinction between empty strings and nulls.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    assert_true,
    coalesce,
    col,
    concat_ws,
    format_string,
    struct,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from lapsewatch.frames import column_named, require_columns, with_pushdown_barrier
from lapsewatch.functions.csv_text import (
    TimestampParser,
    text_to_vector,
    time_by_layouts,
    vector_to_text,
    parse_integer,
)
from lapsewatch.functions.text_types import (
    FALLBACK_TYPE,
    INFERABLE_TYPES,
    compatible_type_mask,
    inferred_type,
)
from lapsewatch.schemas import (
    CUSTOMER_FEATURES,
    CUSTOMER_HEADER_NAMES,
    INVOICE_HEADER_NAMES,
    INVOICE_LINES,
    RFM,
)

# Keep files small enough for one task, since multiline CSV is not splittable.
ROWS_PER_FILE = 1_000_000

# Escape quotes by doubling them and preserve whitespace. Without charToEscapeQuoteEscaping, NUL characters are lost.
_CSV_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark reads an unquoted empty field as null regardless of nullValue. A sentinel that never occurs in
# the data prevents quoted empty fields from being read as null too.
_UNUSED_NULL_MARKER = "\uffff\x00null\x00\uffff"

_CORRUPT_RECORD_COLUMN = "_corrupt_record"


@dataclass(frozen=True)
class CsvRecords:
    """All records from a CSV scan, including malformed ones.

    ``table`` holds each record's ``file_name``, its typed ``row`` and the columns that failed to parse
    (``unreadable``). The raw ``line_text`` is set if and only if the field count differs from the header's.
    """

    table: DataFrame

    def well_formed(self) -> DataFrame:
        return self.table.filter(col("line_text").isNull()).select("row.*")

    def all_or_fail(self) -> DataFrame:
        error_message = format_string(
            "Malformed CSV record in %s: %.200s", "file_name", "line_text"
        )
        return self.table.filter(
            assert_true(col("line_text").isNull(), error_message).isNull()
        ).select("row.*")


def write_csv(
    df: DataFrame,
    path: str,
    header_names: Mapping[str, str] | None = None,
    header: bool = True,
    compression: str | None = None,
) -> None:
    """Overwrite a CSV directory in parallel, writing nulls as empty fields and vectors as bracketed lists."""

    def serialize_column(column: StructField) -> Column:
        value = column_named(column.name)
        text = (
            vector_to_text(value)
            if isinstance(column.dataType, ArrayType)
            else value.cast("string")
        )
        return text.alias((header_names or {}).get(column.name, column.name))

    writer = df.select(*map(serialize_column, df.schema)).write.options(
        **_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE
    )
    if compression == "gzip":
        writer = writer.option("zlib.compress.level", "BEST_SPEED")
    writer.csv(path, mode="overwrite", header=header, compression=compression)


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None,
    header_names: Mapping[str, str] | None = None,
    header: bool = True,
    multi_line: bool = False,
    ts_formats: Sequence[str] = (),
) -> CsvRecords:
    """Read CSV files, returning the typed ``schema`` columns followed by any extra columns as strings.

    With a header, columns are matched by header name or column name in any order, and mismatched
    headers across files fail the read. Without one, columns are matched by position. If ``schema`` is
    None, an extra pass infers all types. Values that cannot be cast become null. Timestamps are parsed
    with ``ts_formats``, falling back to ISO formats.
    """
    source_names, raw_df = _scan_text(
        spark, path, None if header else schema.names, multi_line
    )
    header_to_column = {
        header_name: name
        for name, header_name in (header_names or {}).items()
        if name not in source_names
    }
    fields = {
        header_to_column.get(name, name): col(f"field_{position}")
        for position, name in enumerate(source_names)
    }
    ts_parser = partial(time_by_layouts, layouts=ts_formats)
    if schema is None:
        values = _cast_to_inferred_types(raw_df, fields, ts_parser)
    else:
        schema_columns = [column for column in schema if column.name in fields]
        values = {
            column.name: _cast_to_declared_type(
                fields[column.name], column.dataType, ts_parser
            )
            for column in schema_columns
        }
        values |= {name: field for name, field in fields.items() if name not in values}

    row = struct(*(value.alias(name) for name, value in values.items()))
    parse_failures = [
        when((fields[name] != "") & value.isNull(), name)
        for name, value in values.items()
    ]
    return CsvRecords(
        raw_df.select(
            "file_name",
            "line_text",
            row.alias("row"),
            array(*parse_failures).alias("unreadable"),
        )
    )


def _deduplicate_column_names(raw_names: Sequence[str | None]) -> list[str]:
    """Disambiguate empty or duplicate header names by position, e.g. ``_c8`` and ``Price_9``."""
    names = []
    for position, raw_name in enumerate(raw_names):
        name = raw_name or f"_c{position}"
        names.append(
            f"{name}_{position}" if name.lower() in map(str.lower, names) else name
        )
    return names


def _scan_text(
    spark: SparkSession, path: str, names: Sequence[str] | None, multi_line: bool
) -> tuple[Sequence[str], DataFrame]:
    """Return the column names (from the header unless provided) and the records as ``field_<n>`` string columns."""
    has_header = names is None
    reader = spark.read.options(
        **_CSV_OPTIONS,
        multiLine=multi_line,
        nullValue=_UNUSED_NULL_MARKER,
        unescapedQuoteHandling="RAISE_ERROR" if multi_line else "STOP_AT_DELIMITER",
        columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN,
        # Column pruning would prevent the parser from detecting missing fields.
        columnPruning=False,
    )
    raw_names = (reader.csv(path, header=False).first() or ()) if has_header else names
    names = _deduplicate_column_names(raw_names)
    # Header validation reads an unnamed column as the null marker and does not support duplicate names.
    expected_names = [
        _UNUSED_NULL_MARKER if name is None else name for name in raw_names
    ]
    has_unique_names = len({name.lower() for name in expected_names}) == len(
        expected_names
    )
    read_schema = StructType(
        [
            StructField(name, StringType())
            for name in [
                *(expected_names if has_unique_names else names),
                _CORRUPT_RECORD_COLUMN,
            ]
        ]
    )
    source_df = reader.csv(
        path, read_schema, header=has_header, enforceSchema=not has_unique_names
    )
    if not has_unique_names and len(source_df.inputFiles()) > 1:
        raise ValueError(
            f"Headers that repeat a name cannot be compared; read the files in {path} as exports."
        )
    fields = [f"field_{position}" for position in range(len(names))]
    raw_df = with_pushdown_barrier(
        source_df.select("*", "_metadata.file_path").toDF(
            *fields, "line_text", "file_name"
        )
    )
    if multi_line and len(fields) > 1:
        # An unclosed quote in the last field consumes subsequent records without changing the field count.
        has_unclosed_quote = col(fields[-1]).rlike(
            rf"\n(?:[^,\n]*+,){{{len(fields) - 1}}}"
        )
        raw_df = raw_df.withColumn(
            "line_text",
            coalesce("line_text", when(has_unclosed_quote, concat_ws(",", *fields))),
        )
    return names, raw_df


def _cast_to_declared_type(
    text: Column, data_type: DataType, ts_parser: TimestampParser
) -> Column:
    if isinstance(data_type, IntegralType):
        return parse_integer(text, data_type)
    if isinstance(data_type, TimestampNTZType):
        return ts_parser(text)
    if isinstance(data_type, ArrayType):
        return text_to_vector(text)
    return text.try_cast(data_type)


def _cast_to_inferred_types(
    raw_df: DataFrame, fields: Mapping[str, Column], ts_parser: TimestampParser
) -> dict[str, Column]:
    type_exprs = [
        inferred_type(compatible_type_mask(field, ts_parser))
        for field in fields.values()
    ]
    type_names = (
        raw_df.filter(col("line_text").isNull()).agg(array(*type_exprs)).first()[0]
    )
    return {
        name: (
            ts_parser(field)
            if type_name == "timestamp"
            else field.try_cast(INFERABLE_TYPES.get(type_name, FALLBACK_TYPE))
        )
        for (name, field), type_name in zip(fields.items(), type_names, strict=True)
    }


def scan_transactions(
    spark: SparkSession, path: str, schema: StructType | None = INVOICE_LINES, **options
) -> CsvRecords:
    """Scan invoice lines with ``scan_csv``, requiring every column in ``schema``."""
    records = scan_csv(spark, path, schema, INVOICE_HEADER_NAMES, **options)
    require_columns(
        records.well_formed(), schema.names if schema else [], "Reading invoice lines"
    )
    return records


def scan_customers(
    spark: SparkSession,
    path: str,
    schema: StructType | None = CUSTOMER_FEATURES,
    **options,
) -> CsvRecords:
    """Scan an RFM or feature table with ``scan_csv``, allowing any subset of the ``schema`` columns."""
    return scan_csv(spark, path, schema, CUSTOMER_HEADER_NAMES, **options)


def read_transactions(
    spark: SparkSession, path: str, schema: StructType | None = INVOICE_LINES, **options
) -> DataFrame:
    """Read invoice lines from CSV with a header, failing on malformed records. Accepts ``scan_csv`` options."""
    return scan_transactions(spark, path, schema, **options).all_or_fail()


def read_customers(
    spark: SparkSession,
    path: str,
    schema: StructType | None = CUSTOMER_FEATURES,
    **options,
) -> DataFrame:
    """Read a customer CSV table by header name, failing on malformed records. Accepts ``scan_csv`` options."""
    return scan_customers(spark, path, schema, **options).all_or_fail()


def write_clean_transactions(
    lines: DataFrame, path: str, compression: str | None = None
) -> None:
    """Overwrite a CSV directory with the eight invoice columns, using their header names, then any extra columns."""
    extra_columns = [
        column_named(name) for name in lines.columns if name not in INVOICE_LINES.names
    ]
    write_csv(
        lines.select(*INVOICE_LINES.names, *extra_columns),
        path,
        INVOICE_HEADER_NAMES,
        compression=compression,
    )


def write_rfm(customers: DataFrame, path: str) -> None:
    """Overwrite a CSV directory with the six columns of the RFM table."""
    write_csv(customers.select(*RFM.names), path, CUSTOMER_HEADER_NAMES)


def write_features(customers: DataFrame, path: str) -> None:
    """Overwrite a CSV directory with the 13 feature columns in the customer export format."""
    write_csv(customers.select(*CUSTOMER_FEATURES.names), path, CUSTOMER_HEADER_NAMES)
