"""Cleaning of raw invoice lines.

Step order affects the result. Descriptions are filled before deduplication, so a null description
matches "Unknown". Deduplication runs before any column is dropped, so lines that differ only by
product are both retained. The outlier fences are computed on the remaining rows.
"""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, percentile_approx
from pyspark.sql.types import StringType, StructType

from lapsewatch.frames import as_scalar_subquery, with_pushdown_barrier
from lapsewatch.functions.conditions import all_of, all_not_null
from lapsewatch.functions.csv_text import TimestampParser, parse_field, fixed_time
from lapsewatch.functions.numbers import is_positive
from lapsewatch.operators.copies import aggregate_by_keys
from lapsewatch.schemas import CUSTOMER_KEY, INVOICE_LINES

FILL_VALUES = {"description": "Unknown"}
POSITIVE_COLUMNS = ("quantity", "price")
RFM_INPUT_COLUMNS = (
    "invoice",
    "quantity",
    "invoice_ts",
    "price",
    "customer_id",
    "country",
)

# Outliers lie more than this many interquartile ranges outside the quartiles.
IQR_MULTIPLIER = 1.5


def has_positive_values(columns: Sequence[str] = POSITIVE_COLUMNS) -> Column:
    return all_of(is_positive(col(name)) for name in columns)


def has_required_rfm_values() -> Column:
    """Return a predicate that is true when all columns required for RFM are non-null."""
    return all_not_null(["quantity", "price", "customer_id", "invoice_ts"])


def fill_missing(df: DataFrame, values: Mapping[str, Any] = FILL_VALUES) -> DataFrame:
    """Fill nulls with per-column defaults. Empty strings are left unchanged."""
    return df.fillna(dict(values))


def drop_missing(df: DataFrame, columns: Sequence[str] = ("customer_id",)) -> DataFrame:
    """Drop rows with a null in any of ``columns``. By default, this drops guest purchases."""
    return df.filter(all_not_null(columns))


def keep_positive(
    df: DataFrame, columns: Sequence[str] = POSITIVE_COLUMNS
) -> DataFrame:
    """Keep rows whose ``columns`` are finite and positive. Product returns are dropped, not netted against sales."""
    return df.filter(has_positive_values(columns))


def valid_lines(raw: DataFrame) -> DataFrame:
    """Apply the stateless, row-level cleaning steps, which also support streaming DataFrames."""
    return raw.transform(fill_missing).transform(drop_missing).transform(keep_positive)


def drop_duplicate_rows(df: DataFrame, ranges_of: Sequence[str] = ()) -> DataFrame:
    """Deduplicate rows on all columns.

    No customer, invoice or duplicated line can skew the shuffle, and larger inputs get more tasks, not larger ones.
    If ``ranges_of`` is given, rows are range-partitioned by those columns instead.
    """
    if df.isStreaming:
        return df.dropDuplicates()
    return aggregate_by_keys(df, df.columns, ranges_of=ranges_of)


def fence_columns(multiplier: float = IQR_MULTIPLIER) -> dict[str, Column]:
    """Build the interquartile range and outlier fence expressions from columns ``q1`` and ``q3``."""
    q1, q3 = col("q1"), col("q3")
    iqr = q3 - q1
    return {
        "iqr": iqr,
        "lower_fence": q1 - multiplier * iqr,
        "upper_fence": q3 + multiplier * iqr,
    }


def iqr_fences(
    df: DataFrame,
    column: str = "quantity",
    multiplier: float = IQR_MULTIPLIER,
    rel_error: float = 0.0,
) -> DataFrame:
    """Return one row with ``q1``, ``q3``, ``iqr``, ``lower_fence`` and ``upper_fence``, all null for empty input.

    Quartiles are not interpolated. Exact quartiles keep a count per distinct value, which suits
    low-cardinality columns such as quantity. For a continuous column, set ``rel_error`` to the
    acceptable rank error to use a fixed-size sketch instead.
    """

    def quartile(fraction: float) -> Column:
        if rel_error:
            return percentile_approx(column, fraction, round(1 / rel_error)).cast(
                "double"
            )
        return expr(f"percentile_disc({fraction}) WITHIN GROUP (ORDER BY `{column}`)")

    return df.agg(quartile(0.25).alias("q1"), quartile(0.75).alias("q3")).withColumns(
        fence_columns(multiplier)
    )


def within_fences(
    fences: Column | Mapping[str, float | None], column: str = "quantity"
) -> Column:
    """Return a predicate for values between the fences, inclusive. Null fences match no rows."""
    return col(column).between(fences["lower_fence"], fences["upper_fence"])


def flag_outliers(
    df: DataFrame, fences: DataFrame, column: str = "quantity"
) -> DataFrame:
    """Add ``is_outlier`` using the bounds in the single-row DataFrame ``fences``."""
    # The pushdown barrier prevents the fences subquery from being duplicated in the plan.
    with_fences = with_pushdown_barrier(
        df.withColumn("fences", as_scalar_subquery(fences))
    )
    return with_fences.withColumn(
        "is_outlier", ~within_fences(col("fences"), column)
    ).drop("fences")


def _drop_outliers(
    df: DataFrame, fences: DataFrame, column: str = "quantity"
) -> DataFrame:
    return (
        flag_outliers(df, fences, column).filter(~col("is_outlier")).drop("is_outlier")
    )


def drop_iqr_outliers(
    df: DataFrame,
    column: str = "quantity",
    multiplier: float = IQR_MULTIPLIER,
    rel_error: float = 0.0,
) -> DataFrame:
    """Keep rows within the IQR fences of ``column``, computed once over the whole DataFrame."""
    return _drop_outliers(df, iqr_fences(df, column, multiplier, rel_error), column)


def clean_lines(raw: DataFrame) -> DataFrame:
    """Apply all cleaning steps. Computing and applying the fences share one scan and one shuffle."""
    return (
        raw.transform(valid_lines)
        .transform(drop_duplicate_rows)
        .transform(drop_iqr_outliers)
    )


def compute_ledger_fences(raw: DataFrame) -> DataFrame:
    """Compute the outlier fences that ``clean_lines`` applies to ``raw``."""
    return iqr_fences(drop_duplicate_rows(valid_lines(raw)))


def select_rfm_columns(lines: DataFrame) -> DataFrame:
    """Select the RFM input columns. Deduplicate first, as the dropped product columns distinguish lines."""
    return lines.select(*RFM_INPUT_COLUMNS)


def cast_columns(
    df: DataFrame, schema: StructType, parse_timestamp: TimestampParser = fixed_time
) -> DataFrame:
    """Cast the columns that ``df`` shares with ``schema`` to their schema types. Invalid values become null."""
    casts = {}
    for field in df.schema:
        target_type = (
            schema[field.name].dataType
            if field.name in schema.names
            else field.dataType
        )
        if field.dataType != target_type:
            value = col(field.name)
            is_string = isinstance(field.dataType, StringType)
            casts[field.name] = (
                parse_field(value, target_type, parse_timestamp)
                if is_string
                else value.try_cast(target_type)
            )
    return df.withColumns(casts) if casts else df


def type_transactions(
    lines: DataFrame, parse_timestamp: TimestampParser = fixed_time
) -> DataFrame:
    """Cast to the invoice schema, drop lines missing required RFM values and add the unrounded ``total_amount``."""
    typed_lines = cast_columns(lines, INVOICE_LINES, parse_timestamp).filter(
        has_required_rfm_values()
    )
    return typed_lines.withColumn("total_amount", col("quantity") * col("price"))


def purchases(raw: DataFrame) -> DataFrame:
    """Return the cleaned lines that have an invoice timestamp. All customer metrics are derived from these."""
    return (
        raw.transform(clean_lines)
        .transform(select_rfm_columns)
        .transform(type_transactions)
    )


def purchase_events(raw: DataFrame) -> DataFrame:
    """Return the customer key, invoice and timestamp of the ``purchases`` lines, without deduplication.

    Duplicates do not affect last purchase times or distinct invoice counts. This is the cheaper input for
    those metrics, because lines read in ledger order are partially aggregated by invoice before the shuffle.
    """
    events = (
        valid_lines(raw)
        .filter(has_required_rfm_values())
        .select(*CUSTOMER_KEY, "invoice", "invoice_ts", "quantity")
    )
    return _drop_outliers(events, compute_ledger_fences(raw)).drop("quantity")
