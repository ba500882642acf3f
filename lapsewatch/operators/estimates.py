"""Approximate aggregates using fixed-size, mergeable sketches. Shuffling sketches avoids skew from large groups."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lag,
    lit,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

from lapsewatch.functions import rules
from lapsewatch.functions.calendar import month_start, sale_date
from lapsewatch.operators.rfm import project_customers
from lapsewatch.schemas import CUSTOMER_KEY, RFM_MEASURES

# The relative standard error of a distinct count, and the rank error of a percentile.
DISTINCT_ERROR = 0.015
RANK_ERROR = 0.001


def _distinct_sketch(column: str, rsd: float) -> Column:
    # Hash first to support any data type and to count empty strings, which the HLL sketch would skip.
    hashed = when(col(column).isNotNull(), xxhash64(column))
    return hll_sketch_agg(hashed, math.ceil(2 * math.log2(1.04 / rsd)))


def _approx_percentiles(
    value: Column, percents: Sequence[int], rank_error: float
) -> Column:
    return percentile_approx(
        value, [percent / 100 for percent in percents], round(1 / rank_error)
    )


def approx_customer_count(
    purchases: DataFrame, rsd: float = DISTINCT_ERROR
) -> DataFrame:
    """Return one row with the line count and the approximate distinct customer count (exact if ``rsd`` is 0)."""
    customer_count = (
        hll_sketch_estimate(_distinct_sketch("customer_id", rsd))
        if rsd
        else count_distinct("customer_id")
    )
    return purchases.agg(
        count("*").alias("typed_lines"), customer_count.alias("approx_customers")
    )


def approx_active_customers(lines: DataFrame, rsd: float = DISTINCT_ERROR) -> DataFrame:
    """Estimate distinct customers and invoices by country and month, by country, by month, and overall.

    The coarser levels merge the country-month sketches, which avoids double counting and scans the
    input only once.
    """
    source_columns = {"approx_customers": "customer_id", "approx_invoices": "invoice"}
    sketches = lines.groupBy(
        "country", month_start(col("invoice_ts")).alias("month_start")
    ).agg(
        *[
            _distinct_sketch(column, rsd).alias(name)
            for name, column in source_columns.items()
        ]
    )
    level = col("level")
    return (
        sketches.withColumn(
            "level", explode(lit(["country_month", "country", "month", "all"]))
        )
        .groupBy(
            level,
            when(level.isin("country_month", "country"), col("country")).alias(
                "country"
            ),
            when(level.isin("country_month", "month"), col("month_start")).alias(
                "month_start"
            ),
        )
        .agg(
            *[
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in source_columns
            ]
        )
    )


def approx_rfm_quantiles(
    customers: DataFrame,
    percents: Sequence[int] = (25, 50, 75, 90, 99),
    rank_error: float = RANK_ERROR,
) -> DataFrame:
    """Estimate percentiles of each RFM measure per country, without interpolation."""
    summaries = [
        struct(
            lit(name).alias("measure"),
            count(name).alias("value_count"),
            _approx_percentiles(col(name).cast("double"), percents, rank_error).alias(
                "percentiles"
            ),
        )
        for name in RFM_MEASURES
    ]
    per_country = (
        project_customers(customers)
        .groupBy("country")
        .agg(array(*summaries).alias("measures"))
    )
    measures = per_country.select("country", inline("measures")).filter(
        col("value_count") > 0
    )
    percentile_cols = {
        f"p{percent}": col("percentiles")[index]
        for index, percent in enumerate(percents)
    }
    return measures.withColumns(percentile_cols).drop("percentiles")


def approx_repurchase_gaps(
    lines: DataFrame,
    threshold_days: int = rules.CHURN.recency_above,
    percents: Sequence[int] = (50, 90, 95),
    rank_error: float = RANK_ERROR,
) -> DataFrame:
    """Summarize days between a customer's purchase dates per country, counting gaps above the churn threshold."""
    # Deduplicate to one row per customer and day to bound the window partition size.
    purchase_days = lines.select(*CUSTOMER_KEY, sale_date().alias("day")).distinct()
    gap = datediff(
        "day", lag("day").over(Window.partitionBy(*CUSTOMER_KEY).orderBy("day"))
    )
    gaps = purchase_days.select("country", gap.alias("gap")).filter(
        col("gap").isNotNull()
    )
    per_country = gaps.groupBy("country").agg(
        count("*").alias("gaps"),
        count_if(col("gap") > threshold_days).alias(f"gaps_over_{threshold_days}"),
        _approx_percentiles(col("gap"), percents, rank_error).alias("percentiles"),
    )
    percentile_cols = {
        f"p{percent}_days": col("percentiles")[index]
        for index, percent in enumerate(percents)
    }
    return per_country.withColumns(percentile_cols).drop("percentiles")
