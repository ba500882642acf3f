"""Recency, frequency and monetary value (RFM): invoice lines aggregated to one row per customer."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    concat,
    count_distinct,
    count_if,
    datediff,
    lit,
    posexplode,
    when,
)

from lapsewatch.frames import with_pushdown_barrier
from lapsewatch.functions.calendar import sale_date
from lapsewatch.functions.conditions import all_not_null
from lapsewatch.functions.csv_text import time_by_layouts
from lapsewatch.functions.numbers import (
    finite_or_null,
    is_finite,
    line_amount,
    round_to_cents,
)
from lapsewatch.operators import cleaning
from lapsewatch.operators.ranking import with_exclusive_running_total
from lapsewatch.schemas import CUSTOMER_KEY, RFM, RFM_MEASURES


def reference_date(df: DataFrame, ts_col: str = "invoice_ts") -> DataFrame:
    """Return a single row with ``reference_ts``, the latest purchase timestamp, used to compute recency."""
    return df.agg(F.max(ts_col).alias("reference_ts"))


def purchase_totals(
    purchases: DataFrame, keys: Sequence[str] = CUSTOMER_KEY
) -> DataFrame:
    """Aggregate ``last_purchase_ts``, ``frequency`` (distinct invoices) and the unrounded ``amount`` per key.

    Spark groups by key and invoice first, which distributes a reseller's lines across tasks and avoids skew.
    """
    return purchases.groupBy(*keys).agg(
        F.max("invoice_ts").alias("last_purchase_ts"),
        count_distinct("invoice").alias("frequency"),
        F.sum(line_amount()).alias("amount"),
    )


def with_recency(
    totals: DataFrame,
    as_of: date | None = None,
    last_purchase: str = "last_purchase_ts",
) -> DataFrame:
    """Add ``recency_days``: calendar days from the last purchase to ``as_of`` (default: the latest purchase overall)."""
    if as_of is not None:
        return totals.withColumn("recency_days", datediff(lit(as_of), last_purchase))
    # Reuse the per-customer shuffle output to find the latest purchase without rescanning the lines.
    totals = with_pushdown_barrier(totals)
    return totals.withColumn(
        "recency_days",
        datediff(reference_date(totals, last_purchase).scalar(), last_purchase),
    )


def rfm_from_totals(
    totals: DataFrame,
    keys: Sequence[str] = CUSTOMER_KEY,
    as_of: date | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Convert ``purchase_totals`` output to the RFM schema, followed by the columns in ``keep``."""
    with_measures = with_recency(totals, as_of).withColumn(
        "monetary", round_to_cents(col("amount"))
    )
    return with_measures.select(*keys, *RFM_MEASURES, "last_purchase_ts", *keep)


def rfm(
    purchases: DataFrame, keys: Sequence[str] = CUSTOMER_KEY, as_of: date | None = None
) -> DataFrame:
    """Build the RFM table from typed, cleaned lines. With ``as_of``, return the snapshot at the end of that day."""
    if as_of is not None:
        purchases = purchases.filter(sale_date() <= as_of)
    return rfm_from_totals(purchase_totals(purchases, keys), keys, as_of)


def recency_and_frequency(events: DataFrame) -> DataFrame:
    """Compute per-customer recency and frequency for the churn rule. Duplicate lines do not affect either."""
    return with_recency(
        events.groupBy(*CUSTOMER_KEY).agg(
            F.max("invoice_ts").alias("last_purchase_ts"),
            count_distinct("invoice").alias("frequency"),
        )
    )


def net_customer_spend(raw: DataFrame) -> DataFrame:
    """Compute each customer's spend, gross and net of the returns that cleaning discards. Outliers are kept."""
    is_return = col("quantity") < 0
    valid_lines = cleaning.keep_positive(
        cleaning.drop_missing(cleaning.fill_missing(raw)), ["price"]
    )
    deduplicated = cleaning.drop_duplicate_rows(
        valid_lines.filter(col("quantity") != 0)
    )

    def sum_amount(condition: Column) -> Column:
        return coalesce(
            F.round(F.abs(F.sum(when(condition, line_amount()))), 2), lit(0)
        )

    return deduplicated.groupBy(*CUSTOMER_KEY).agg(
        sum_amount(~is_return).cast("double").alias("gross_amount"),
        sum_amount(is_return).cast("double").alias("returned_amount"),
        (sum_amount(~is_return) - sum_amount(is_return))
        .cast("double")
        .alias("net_amount"),
        count_if(is_return).alias("return_lines"),
    )


def normalize_rfm_types(
    customers: DataFrame, ts_formats: Sequence[str] = ()
) -> DataFrame:
    """Cast an external customer table to the RFM types. Timestamps may be strings in ``ts_formats`` or ISO format."""
    return cleaning.cast_columns(
        customers, RFM, partial(time_by_layouts, layouts=ts_formats)
    )


def project_customers(
    customers: DataFrame, columns: Sequence[str] = (*CUSTOMER_KEY, *RFM_MEASURES)
) -> DataFrame:
    """Select ``columns`` from a customer table, replacing non-finite spend with null."""
    return customers.select(
        *[
            finite_or_null(col(name)).alias(name) if name == "monetary" else name
            for name in columns
        ]
    )


def has_all_measures() -> Column:
    return all_not_null(RFM_MEASURES) & is_finite(col("monetary"))


def rfm_scores(customers: DataFrame, num_bands: int = 5) -> DataFrame:
    """Score each complete row from 1 to ``num_bands`` on each measure, by the fraction of rows that rank worse.

    Equal values get equal scores. Exact quantile thresholds are computed from value counts,
    so the customer rows themselves are neither sorted nor shuffled.
    """
    complete_rows = customers.filter(has_all_measures()).select(
        *CUSTOMER_KEY, *RFM_MEASURES
    )
    sort_keys = {
        "r_score": -col("recency_days").cast("double"),
        "f_score": col("frequency").cast("double"),
        "m_score": col("monetary"),
    }
    unpivoted = complete_rows.select(
        posexplode(array(*sort_keys.values())).alias("measure", "merit")
    )
    ranked = with_exclusive_running_total(
        unpivoted.groupBy("measure", "merit").count(),
        ["measure", "merit"],
        col("count"),
    )
    row_count = (ranked.agg(F.sum("count")).first()[0] or 0) // len(sort_keys)
    rows_below = col("total_before") - col("measure").cast("bigint") * row_count
    band = call_function("div", rows_below * num_bands, lit(max(row_count, 1))) + 1
    band_minimums = (
        ranked.groupBy("measure", band.alias("band")).agg(F.min("merit")).collect()
    )

    scores = {}
    for index, (name, sort_key) in enumerate(sort_keys.items()):
        thresholds = sorted(
            (
                (band, minimum)
                for measure, band, minimum in band_minimums
                if measure == index
            ),
            reverse=True,
        )
        scores[name] = coalesce(
            *[when(sort_key >= minimum, band) for band, minimum in thresholds], lit(1)
        )
    return complete_rows.withColumns(scores).withColumn("rfm_cell", concat(*scores))
