"""Data quality checks on the raw ledger: null counts and the rows removed by each cleaning step."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    map_from_arrays,
    struct,
    try_divide,
    when,
)

from lapsewatch.frames import with_pushdown_barrier
from lapsewatch.functions.numbers import line_amount, round_to_cents
from lapsewatch.operators import cleaning
from lapsewatch.operators.copies import aggregate_by_keys
from lapsewatch.operators.skew import repeat_rows

MISSING_CUSTOMER = "missing_customer"
INVALID_VALUE = "invalid_value"
DUPLICATE = "duplicate"
OUTLIER = "outlier"

# The cleaning steps in order, each mapped to the ``cleaning_profile`` column that counts its removed rows.
STEPS = {
    MISSING_CUSTOMER: "missing_customer_rows",
    INVALID_VALUE: "invalid_value_rows",
    DUPLICATE: "duplicate_rows",
    OUTLIER: "outlier_rows",
}


def _sum_or_zero(value: Column | str, condition: Column | None = None) -> Column:
    value = col(value) if isinstance(value, str) else value
    return coalesce(
        F.sum(value if condition is None else when(condition, value)), lit(0)
    )


def has_invalid_value() -> Column:
    """Return whether quantity or price is null, non-finite or non-positive."""
    return ~cleaning.has_positive_values().eqNullSafe(True)


def rejection_reason() -> Column:
    """Return the reason a line fails row-level validation, or null if it is valid."""
    return when(col("customer_id").isNull(), MISSING_CUSTOMER).when(
        has_invalid_value(), INVALID_VALUE
    )


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return one row per column with its null count and null fraction, computed in a single scan."""
    columns = columns or df.columns
    null_aggs = array(*[count_if(col(name).isNull()) for name in columns])
    counts = df.agg(
        count("*").alias("total_rows"),
        map_from_arrays(lit(list(columns)), null_aggs).alias("nulls"),
    )
    per_column = counts.select(
        "total_rows", explode("nulls").alias("column_name", "null_rows")
    )
    return per_column.select(
        "column_name",
        "total_rows",
        "null_rows",
        try_divide("null_rows", "total_rows").alias("null_share"),
    )


def duplicate_count(valid_lines: DataFrame) -> DataFrame:
    """Return a single row of duplicate statistics for the valid lines."""
    occurrences = col("count")
    return aggregate_by_keys(
        valid_lines, valid_lines.columns, count("*").alias("count")
    ).agg(
        _sum_or_zero(occurrences).alias("valid_rows"),
        count("*").alias("distinct_rows"),
        _sum_or_zero(occurrences - 1).alias("duplicate_rows"),
        count_if(occurrences > 1).alias("duplicated_groups"),
        coalesce(F.max(occurrences), lit(0)).alias("max_copies"),
    )


def count_line_occurrences(raw: DataFrame) -> DataFrame:
    """Count the occurrences of each distinct raw line, valid or not, as input to the checks below.

    Null descriptions are filled first. ``copies`` counts all occurrences of a line, and
    ``undescribed`` counts those whose description was null.
    """
    filled = cleaning.fill_missing(
        raw.withColumn("undescribed", col("description").isNull())
    )
    return aggregate_by_keys(
        filled,
        raw.columns,
        count("*").alias("copies"),
        count_if(col("undescribed")).alias("undescribed"),
    )


def cleaning_profile(line_counts: DataFrame) -> DataFrame:
    """Return a single row with per-step row counts, the IQR fences and the latest retained timestamp.

    All metrics are derived from a histogram of quantities, so ``line_counts`` is scanned only once.
    """
    reason = col("fault")
    quantity = col("quantity")
    is_valid = reason.isNull()
    histogram = (
        line_counts.withColumn("fault", rejection_reason())
        .groupBy(reason, when(is_valid, quantity).alias("quantity"))
        .agg(
            F.sum("copies").alias("rows"),
            F.sum("undescribed").alias("undescribed"),
            count("*").alias("lines"),
            count("invoice_ts").alias("timed_lines"),
            F.max("invoice_ts").alias("latest"),
        )
    )
    reason_window = Window.partitionBy(reason)
    cumulative_lines = F.sum("lines").over(reason_window.orderBy(quantity))
    total_lines = F.sum("lines").over(reason_window)
    ranked = histogram.withColumns(
        {"lines_so_far": cumulative_lines, "all_lines": total_lines}
    )

    def compute_quartile(quartile: int) -> Column:
        reaches_quartile = col("lines_so_far") * 4 >= col("all_lines") * quartile
        return (
            F.min(when(reaches_quartile, quantity)).over(reason_window).cast("double")
        )

    fences = cleaning.fence_columns()
    with_fences = ranked.withColumns(
        {"q1": compute_quartile(1), "q3": compute_quartile(3)}
    ).withColumns(fences)
    is_inlier = cleaning.within_fences(fences)
    return with_fences.agg(
        _sum_or_zero("rows").alias("raw_rows"),
        _sum_or_zero("undescribed").alias("missing_description_rows"),
        _sum_or_zero("rows", reason == MISSING_CUSTOMER).alias(STEPS[MISSING_CUSTOMER]),
        _sum_or_zero("rows", reason == INVALID_VALUE).alias(STEPS[INVALID_VALUE]),
        _sum_or_zero(col("rows") - col("lines"), is_valid).alias(STEPS[DUPLICATE]),
        _sum_or_zero("lines", ~is_inlier).alias(STEPS[OUTLIER]),
        _sum_or_zero("lines", is_valid).alias("distinct_rows"),
        _sum_or_zero("lines", is_inlier).alias("clean_rows"),
        _sum_or_zero("timed_lines", is_inlier).alias("typed_rows"),
        *[F.max(name).alias(name) for name in ("q1", "q3", *fences)],
        F.max(when(is_inlier, col("latest"))).alias("reference_ts"),
    )


def funnel_steps(profile: DataFrame) -> DataFrame:
    """Unpivot a ``cleaning_profile`` into one row per step, with removed and remaining row counts."""
    steps, remaining = [], col("raw_rows")
    removed_by_step = {
        "raw": lit(0).cast("bigint"),
        **{step: col(count_col) for step, count_col in STEPS.items()},
    }
    for step_no, (step, removed) in enumerate(removed_by_step.items()):
        remaining = remaining - removed
        labels = lit(step_no).alias("step_no"), lit(step).alias("step")
        steps.append(
            struct(*labels, remaining.alias("rows_left"), removed.alias("rows_removed"))
        )
    return profile.select(inline(array(*steps)))


def cleaning_funnel(raw: DataFrame) -> DataFrame:
    """Count the lines removed by, and remaining after, each cleaning step."""
    return funnel_steps(cleaning_profile(count_line_occurrences(raw)))


def with_quality_flags(raw: DataFrame) -> DataFrame:
    """Return line occurrence counts with the rejection reason (``fault``) and, for valid lines, ``is_outlier``."""
    line_counts = count_line_occurrences(raw).withColumn("fault", rejection_reason())
    is_valid = col("fault").isNull()
    flagged = cleaning.flag_outliers(
        line_counts,
        cleaning.iqr_fences(with_pushdown_barrier(line_counts).filter(is_valid)),
    )
    return flagged.withColumn("is_outlier", when(is_valid, col("is_outlier")))


def rejected_lines(raw: DataFrame) -> DataFrame:
    """Return one row per raw row that cleaning removes, with the first ``reason`` that applies."""
    reason = col("fault")
    occurrences = col("copies")
    invalid_or_duplicate = struct(
        coalesce(reason, lit(DUPLICATE)).alias("reason"),
        when(reason.isNull(), occurrences - 1).otherwise(occurrences).alias("times"),
    )
    outlier = struct(
        lit(OUTLIER).alias("reason"), col("is_outlier").cast("bigint").alias("times")
    )
    affected = with_quality_flags(raw).filter(
        reason.isNotNull() | (occurrences > 1) | col("is_outlier")
    )
    return repeat_rows(
        affected.select(*raw.columns, inline(array(invalid_or_duplicate, outlier))),
        "times",
    )


def cleaning_impact_by_country(raw: DataFrame) -> DataFrame:
    """Return per-country line and customer counts before and after cleaning, plus clean and outlier revenue."""
    is_outlier = col("is_outlier")
    per_customer = (
        with_quality_flags(raw)
        .groupBy("country", "customer_id")
        .agg(
            F.sum("copies").alias("raw_lines"),
            count_if(~is_outlier).alias("clean_lines"),
            F.sum(when(~is_outlier, line_amount())).alias("clean_amount"),
            F.sum(when(is_outlier, line_amount())).alias("outlier_amount"),
        )
    )
    return per_customer.groupBy("country").agg(
        F.sum("raw_lines").alias("raw_lines"),
        F.sum("clean_lines").alias("clean_lines"),
        count("customer_id").alias("raw_customers"),
        count_if(col("clean_lines") > 0).alias("clean_customers"),
        round_to_cents(F.sum("clean_amount")).alias("clean_amount"),
        round_to_cents(F.sum("outlier_amount")).alias("outlier_amount"),
    )


def preprocessing_summary(raw: DataFrame) -> DataFrame:
    """Return a single row with per-stage line counts, customer counts and the recency reference timestamp."""
    is_clean = ~col("is_outlier")
    clean_ts = when(is_clean, col("invoice_ts"))
    per_customer = (
        with_quality_flags(raw)
        .groupBy("customer_id", "country")
        .agg(
            F.sum("copies").alias("raw_rows"),
            count_if(is_clean).alias("clean_rows"),
            count(clean_ts).alias("typed_rows"),
            F.max(clean_ts).alias("latest"),
        )
    )
    return per_customer.agg(
        *[
            _sum_or_zero(name).alias(name)
            for name in ("raw_rows", "clean_rows", "typed_rows")
        ],
        count("latest").alias("customer_rows"),
        count_distinct(when(col("latest").isNotNull(), col("customer_id"))).alias(
            "customers"
        ),
        F.max("latest").alias("reference_ts"),
    )


def stage_summary(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row and column counts of each named DataFrame."""
    sizes = [
        df.agg(
            lit(name).alias("stage"),
            count("*").alias("row_count"),
            lit(len(df.columns)).alias("column_count"),
        )
        for name, df in stages.items()
    ]
    return reduce(DataFrame.unionByName, sizes)


def preview(df: DataFrame, n: int, order_by: Sequence[Column | str]) -> DataFrame:
    """Return the first ``n`` rows sorted by ``order_by``, so the preview is reproducible."""
    return df.orderBy(*order_by).limit(n)
