"""Survival analysis of the time until customers first become churn candidates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_add,
    datediff,
    desc,
    lead,
    least,
    lit,
    product,
    when,
)

from lapsewatch.frames import with_pushdown_barrier
from lapsewatch.functions import rules
from lapsewatch.functions.calendar import sale_date
from lapsewatch.functions.rules import RfmThresholds
from lapsewatch.schemas import CUSTOMER_KEY


def compute_tenures(
    purchases: DataFrame, rule: RfmThresholds = rules.CHURN
) -> DataFrame:
    """Compute ``tenure_days`` per customer key, from the first purchase to the first day ``rule`` is met.

    Customers who have not ``churned`` by the latest purchase in the data are right-censored at that date.
    Later purchases do not reverse churn. ``rule`` requires a recency threshold; a frequency threshold is optional.
    """
    invoice_days = purchases.select(
        *CUSTOMER_KEY, "invoice", sale_date().alias("day")
    ).distinct()
    day = col("day")
    first_invoice_day = F.min("day").over(Window.partitionBy(*CUSTOMER_KEY, "invoice"))
    daily_invoices = (
        invoice_days.withColumn(
            "opens_invoice", col("invoice").isNotNull() & (day == first_invoice_day)
        )
        .groupBy(*CUSTOMER_KEY, "day")
        .agg(count_if("opens_invoice").alias("invoices"))
    )
    customer_window = Window.partitionBy(*CUSTOMER_KEY).orderBy("day")
    # Assume the final inactive period exceeds the threshold; it is checked against the observation end date below.
    inactive_days = (
        coalesce(
            datediff(lead("day").over(customer_window), day),
            lit(rule.recency_above + 2),
        )
        - 1
    )
    intervals = daily_invoices.withColumns(
        {
            "frequency": F.sum("invoices").over(customer_window),
            "recency_days": inactive_days,
        }
    )
    churn_date = F.min(when(rule.holds(), date_add(day, rule.recency_above + 1))).alias(
        "due"
    )
    customers = with_pushdown_barrier(
        intervals.groupBy(*CUSTOMER_KEY).agg(
            F.min(day).alias("first"), F.max(day).alias("last"), churn_date
        )
    )

    with_end_date = with_pushdown_barrier(
        customers.withColumn("end", customers.agg(F.max("last")).scalar())
    )
    tenure = datediff(least("due", "end"), "first").alias("tenure_days")
    return with_end_date.select(
        *CUSTOMER_KEY,
        tenure,
        (col("due") <= col("end")).eqNullSafe(True).alias("churned")
    )


def survival_curves(tenures: DataFrame) -> DataFrame:
    """Compute each country's Kaplan-Meier curve from ``compute_tenures`` output, with one row per distinct tenure."""
    event_counts = tenures.groupBy("country", "tenure_days").agg(
        count_if("churned").alias("churned"),
        count_if(~col("churned")).alias("censored"),
    )
    country_window = Window.partitionBy("country")
    at_risk = F.sum(col("churned") + col("censored")).over(
        country_window.orderBy(desc("tenure_days"))
    )
    risk_table = event_counts.select(
        "country", "tenure_days", at_risk.alias("at_risk"), "churned", "censored"
    )
    conditional_survival = (col("at_risk") - col("churned")) / col("at_risk")
    return risk_table.withColumn(
        "survival",
        product(conditional_survival).over(country_window.orderBy("tenure_days")),
    )
