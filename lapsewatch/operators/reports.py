"""The six standard reports on customer value and churn, and ad hoc SQL over the same table."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    dense_rank,
    desc,
    percentile_approx,
)

from lapsewatch.functions import rules
from lapsewatch.functions.numbers import (
    to_decimal_amount,
    percentage,
    rounded_mean,
    rounded_variance,
)
from lapsewatch.functions.rules import RfmThresholds
from lapsewatch.operators import churn

CUSTOMER_VIEW = "customers"

# The approximate median has a relative rank error of at most 1 / MEDIAN_ACCURACY.
MEDIAN_ACCURACY = 10_000


def register_customer_view(
    customers: DataFrame,
    view_name: str = CUSTOMER_VIEW,
    names: Mapping[str, str] | None = None,
) -> None:
    """Register a customer table as a temp view, renaming the columns in ``names``. Non-finite spend becomes null."""
    if dict(customers.dtypes).get("monetary") == "double":
        customers = customers.withColumn("monetary", churn.finite_monetary())
    customers.withColumnsRenamed(dict(names or {})).createOrReplaceTempView(view_name)


def query_customers(
    customers: DataFrame,
    statement: str,
    view_name: str = CUSTOMER_VIEW,
    names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Register the customer table as the temp view ``view_name`` and run a SQL statement."""
    register_customer_view(customers, view_name, names)
    return customers.sparkSession.sql(statement)


def _mean_measures() -> list[Column]:
    return [
        rounded_mean(col("recency_days")).alias("avg_recency"),
        rounded_mean(col("frequency")).alias("avg_frequency"),
        rounded_mean(to_decimal_amount(churn.finite_monetary())).alias("avg_monetary"),
    ]


def country_value_profile(
    customers: DataFrame,
    min_customers: int = 5,
    high_value: RfmThresholds = rules.HIGH_VALUE,
    keyed: bool = False,
) -> DataFrame:
    """Profile countries with at least ``min_customers`` distinct customer IDs, highest mean spend first.

    Set ``keyed`` if IDs are unique within each country, to avoid the shuffle for a distinct count.
    """
    count_ids = count if keyed else count_distinct
    profile = customers.groupBy("country").agg(
        count_ids("customer_id").alias("total_customers"),
        *_mean_measures(),
        count_if(high_value.holds()).alias("high_value_customers"),
    )
    eligible = profile.filter(col("total_customers") >= min_customers)
    return eligible.orderBy(
        desc("avg_monetary"), desc("avg_frequency"), asc_nulls_last("country")
    )


def top_inactive_high_value(customers: DataFrame, n: int = 20) -> DataFrame:
    """Return the ``n`` longest-inactive high-value customer rows, with their risk segment."""
    sort_keys = [desc("recency_days"), desc("monetary"), *churn.customer_sort_keys()]
    return churn.high_value_tier(customers).orderBy(*sort_keys).limit(n)


def churn_list(customers: DataFrame, rule: RfmThresholds = rules.CHURN) -> DataFrame:
    """Return all churn candidates, longest inactive first."""
    return churn.churn_candidates(customers, rule).orderBy(
        desc("recency_days"), *churn.customer_sort_keys()
    )


def country_churn_rate(
    customers: DataFrame, rule: RfmThresholds = rules.CHURN
) -> DataFrame:
    """Return the percentage of each country's rows that are churn candidates, highest first."""
    total_count = count("*")
    churn_count = count_if(rule.holds())
    rates = customers.groupBy("country").agg(
        total_count.alias("total_customers"),
        churn_count.alias("churn_customers"),
        percentage(churn_count, total_count).alias("churn_percentage"),
    )
    return rates.orderBy(desc("churn_percentage"), asc_nulls_last("country"))


def top_at_risk_per_country(customers: DataFrame, n: int = 3) -> DataFrame:
    """Return each country's at-risk rows in the top ``n`` dense ranks by spend, including ties.

    Filtering directly on the rank lets each task keep only its local top ranks before the shuffle,
    so the window does not receive every row of the largest country.
    """
    at_risk = churn.revenue_risk_tier(customers.filter(rules.REVENUE_TIERS.any_holds()))
    rank = dense_rank().over(Window.partitionBy("country").orderBy(desc("monetary")))
    top_ranked = at_risk.withColumn("rank_in_country", rank).filter(
        col("rank_in_country") <= n
    )
    return top_ranked.orderBy("country", "rank_in_country", "customer_id")


def country_risk_statistics(customers: DataFrame, min_rows: int = 10) -> DataFrame:
    """Return the critical-risk percentage and spend statistics for countries with at least ``min_rows`` rows."""
    total_count = count("*")
    critical_count = count_if(rules.LAPSED_LARGE_SPENDER.holds())
    spend = churn.finite_monetary()
    statistics = customers.groupBy("country").agg(
        total_count.alias("total_customers"),
        critical_count.alias("high_risk_customers"),
        percentage(critical_count, total_count).alias("churn_percentage"),
        *_mean_measures(),
        F.round(percentile_approx(spend, 0.5, MEDIAN_ACCURACY), 2).alias(
            "median_monetary"
        ),
        rounded_variance(spend).alias("monetary_variance"),
    )
    eligible = statistics.filter(col("total_customers") >= min_rows)
    return eligible.orderBy(
        desc("churn_percentage"), desc("avg_monetary"), asc_nulls_last("country")
    )
