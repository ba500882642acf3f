"""Rule-based churn risk classification and summary reports."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from lapsewatch.functions import rules
from lapsewatch.functions.calendar import calendar_columns
from lapsewatch.functions.numbers import (
    to_decimal_amount,
    finite_or_null,
    round_to_cents,
)
from lapsewatch.functions.rules import RfmThresholds, TierRules
from lapsewatch.operators.rfm import project_customers
from lapsewatch.operators.skew import fan_out_join, join_null_safe
from lapsewatch.schemas import RFM_MEASURES

TIMING_COLUMNS = ("purchase_month", "purchase_hour", "is_weekend")
NOT_RATED = "Not Rated"


def finite_monetary() -> Column:
    return finite_or_null(col("monetary"))


def customer_sort_keys() -> list[Column]:
    """Return tie-breaking sort keys for reports. They also prevent partition skew when many rows tie."""
    return [asc_nulls_last("customer_id"), asc_nulls_last("country")]


def churn_candidates(
    customers: DataFrame, rule: RfmThresholds = rules.CHURN
) -> DataFrame:
    """Filter to customers with long inactivity and low purchase frequency."""
    return project_customers(customers.filter(rule.holds()))


def engagement_tier(
    customers: DataFrame, tiers: TierRules = rules.ENGAGEMENT_TIERS
) -> DataFrame:
    """Add ``risk_tier``, which rates inactive low-spend customers as the highest risk."""
    return customers.withColumn("risk_tier", tiers.label())


def revenue_risk_tier(
    customers: DataFrame, tiers: TierRules = rules.REVENUE_TIERS
) -> DataFrame:
    """Return all rows with ``risk_segment``, which rates inactive higher-spend customers as the highest risk."""
    return project_customers(customers).withColumn("risk_segment", tiers.label())


def high_value_tier(
    customers: DataFrame,
    tiers: TierRules = rules.HIGH_VALUE_TIERS,
    high_value: RfmThresholds = rules.HIGH_VALUE,
) -> DataFrame:
    """Filter to high-value customers and add a ``risk_segment`` based on inactivity."""
    return project_customers(customers.filter(high_value.holds())).withColumn(
        "risk_segment", tiers.label()
    )


def risk_score(customers: DataFrame) -> DataFrame:
    """Return all rows with their engagement tier and numeric ``risk_score``."""
    tiered_df = engagement_tier(project_customers(customers))
    return tiered_df.withColumn(
        "risk_score", rules.compute_risk_score(col("risk_tier"))
    )


def total_risk_score(customers: DataFrame) -> DataFrame:
    """Return a single row with the total risk score and the counts of scored and unscored rows."""
    return risk_score(customers).agg(
        F.sum("risk_score").alias("total_risk_score"),
        count("risk_score").alias("scored_rows"),
        count_if(col("risk_score").isNull()).alias("unscored_rows"),
    )


def high_value_churn_count(
    customers: DataFrame, high_value: RfmThresholds = rules.HIGH_VALUE
) -> DataFrame:
    """Return a single row with the total and high-value churn candidate counts."""
    return churn_candidates(customers).agg(
        count("*").alias("churn_candidates"),
        count_if(high_value.holds()).alias("high_value_churners"),
    )


def most_inactive_churners(customers: DataFrame, n: int = 5) -> DataFrame:
    """Return the top ``n`` churn candidates by days since last purchase."""
    return (
        churn_candidates(customers)
        .orderBy(desc("recency_days"), *customer_sort_keys())
        .limit(n)
    )


def distinct_customers(customers: DataFrame) -> DataFrame:
    """Return one row per customer ID with its row counts and a flag for conflicting churn classifications."""
    counts = customers.groupBy("customer_id").agg(
        count("*").alias("country_rows"),
        count_if(rules.CHURN.holds()).alias("churn_rows"),
    )
    return counts.withColumn(
        "mixed_verdict", col("churn_rows").between(1, col("country_rows") - 1)
    )


def country_risk_summary(customers: DataFrame) -> DataFrame:
    """Compute the row count, high-risk engagement tier ratio, mean frequency and mean spend per country."""
    summary = customers.groupBy("country").agg(
        count("*").alias("customers"),
        count_if(rules.LAPSED_SMALL_SPENDER.holds()).alias("high_risk_customers"),
        avg("frequency").alias("avg_frequency"),
        avg(finite_monetary()).alias("avg_monetary"),
    )
    return summary.withColumn(
        "high_risk_ratio", col("high_risk_customers") / col("customers")
    )


def risk_profiles(
    customers: DataFrame, on: Sequence[str] = ("customer_id",)
) -> DataFrame:
    """Self-join customers to combine RFM measures and engagement tier with purchase timing.

    Joining on ID alone is many-to-many: a customer in n countries produces n * n profiles. Add
    ``country`` to ``on`` for one profile per row. The join is null-safe.
    """
    return fan_out_join(*_project_risk_and_timing(customers, on), on)


def first_n_risk_profiles(
    customers: DataFrame, n: int, on: Sequence[str] = ("customer_id",)
) -> DataFrame:
    """Return the first ``n`` rows of ``risk_profiles``, ordered by all columns.

    The limit is pushed down to both sides, so the join produces at most n * n rows regardless of key skew.
    """
    risk_df, timing_df = (
        df.orderBy(*df.columns).limit(n)
        for df in _project_risk_and_timing(customers, on)
    )
    profiles = join_null_safe(risk_df, timing_df, on)
    return profiles.orderBy(*profiles.columns).limit(n)


def _project_risk_and_timing(
    customers: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    risk_df = engagement_tier(project_customers(customers, [*on, *RFM_MEASURES]))
    return risk_df, project_customers(customers, [*on, *TIMING_COLUMNS])


def risk_rule_overlap(customers: DataFrame) -> DataFrame:
    """Count rows by engagement tier, revenue tier, value tier and churn flag."""
    value_tier = when(
        rules.HIGH_VALUE.holds(), rules.HIGH_VALUE_TIERS.label()
    ).otherwise(NOT_RATED)
    return customers.groupBy(
        rules.ENGAGEMENT_TIERS.label().alias("engagement_tier"),
        rules.REVENUE_TIERS.label().alias("revenue_tier"),
        value_tier.alias("value_tier"),
        rules.CHURN.flag().alias("churn_candidate"),
    ).agg(count("*").alias("customers"))


def churn_threshold_grid(
    customers: DataFrame,
    recency_thresholds: Sequence[int] = (30, 60, 90, 180, 365),
    frequency_thresholds: Sequence[int] = (2, 3, 5, 8),
) -> DataFrame:
    """Compute churn candidate counts and spend for each pair of recency and frequency thresholds.

    Rows are pre-aggregated by the strictest thresholds they meet, so only the small aggregate is
    exploded across the grid.
    """
    recency_cases = [
        when(col("recency_days") > limit, limit)
        for limit in sorted(recency_thresholds, reverse=True)
    ]
    frequency_cases = [
        when(col("frequency") < limit, limit) for limit in sorted(frequency_thresholds)
    ]
    bucket_totals = customers.groupBy(
        coalesce(*recency_cases).alias("recency_met"),
        coalesce(*frequency_cases).alias("frequency_met"),
    ).agg(
        count("*").alias("rows"),
        count_if(rules.HIGH_VALUE.holds()).alias("high_value_rows"),
        F.sum(to_decimal_amount(finite_monetary())).alias("spend"),
    )
    # A zero-count placeholder row keeps every threshold pair in the result, even for empty input.
    placeholder_df = customers.sparkSession.sql("SELECT 0L AS rows")
    grid = [
        struct(
            lit(recency).alias("recency_above"), lit(frequency).alias("frequency_below")
        )
        for recency, frequency in product(recency_thresholds, frequency_thresholds)
    ]
    exploded_df = bucket_totals.unionByName(
        placeholder_df, allowMissingColumns=True
    ).select("*", inline(array(*grid)))
    is_candidate = (col("recency_met") >= col("recency_above")) & (
        col("frequency_met") <= col("frequency_below")
    )

    def sum_for_candidates(name: str) -> Column:
        return F.sum(when(is_candidate, col(name)).otherwise(0))

    return exploded_df.groupBy("recency_above", "frequency_below").agg(
        sum_for_candidates("rows").alias("candidates"),
        sum_for_candidates("high_value_rows").alias("high_value_candidates"),
        try_divide(sum_for_candidates("rows"), F.sum("rows")).alias("candidate_share"),
        round_to_cents(sum_for_candidates("spend")).alias("candidate_monetary"),
    )


def revenue_at_risk(customers: DataFrame) -> DataFrame:
    """Compute total spend and share of spend by revenue risk tier, per country and overall."""
    per_country = (
        revenue_risk_tier(customers)
        .groupBy("country", "risk_segment")
        .agg(
            count("*").alias("customers"),
            F.sum(to_decimal_amount(col("monetary"))).alias("spend"),
        )
    )
    is_overall = col("all_countries")
    totals = (
        per_country.withColumn("all_countries", explode(lit([False, True])))
        .groupBy(
            is_overall,
            when(~is_overall, col("country")).alias("country"),
            "risk_segment",
        )
        .agg(
            F.sum("customers").alias("customers"),
            coalesce(F.round(F.sum("spend"), 2), lit(0)).alias("spend"),
        )
    )
    spend = col("spend").cast("double")
    total_spend = (
        F.sum("spend").over(Window.partitionBy(is_overall, "country")).cast("double")
    )
    return totals.withColumns(
        {"total_monetary": spend, "monetary_share": try_divide(spend, total_spend)}
    ).drop("spend")


def risk_by_purchase_time(customers: DataFrame) -> DataFrame:
    """Count rows per engagement tier by the month, hour, day of week and weekend flag of the last purchase."""
    calendar = calendar_columns(col("last_purchase_ts"))
    dimensions = {
        "month": calendar["purchase_month"],
        "hour": calendar["purchase_hour"],
        "day_of_week": calendar["day_of_week"],
        "is_weekend": calendar["is_weekend"],
    }
    tiers = {
        "high_risk": "High Risk",
        "medium_risk": "Medium Risk",
        "low_risk": "Low Risk",
    }
    counts_by_time = (
        engagement_tier(customers)
        .groupBy(*[value.alias(name) for name, value in dimensions.items()])
        .agg(
            *[
                count_if(col("risk_tier") == tier).alias(name)
                for name, tier in tiers.items()
            ]
        )
    )
    counts = (
        counts_by_time.unpivot(list(tiers), list(dimensions), "dimension", "bucket")
        .groupBy("dimension", "bucket")
        .agg(*[F.sum(name).alias(name) for name in tiers])
    )
    return counts.withColumn(
        "high_risk_ratio", col("high_risk") / sum(col(name) for name in tiers)
    )
