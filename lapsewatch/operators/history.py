"""Customer history: RFM snapshots and the trends, class transitions and backtests derived from them.

Lines are aggregated by period before window functions are applied. Each per-customer window partition
therefore holds at most one row per period, however many lines the customer has.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    expr,
    first,
    floor,
    inline,
    lag,
    lead,
    lit,
    struct,
    try_divide,
    when,
)

from lapsewatch.functions import rules
from lapsewatch.functions.calendar import (
    month_start,
    calendar_months_between,
    sale_date,
)
from lapsewatch.functions.numbers import line_amount, round_to_cents
from lapsewatch.functions.rules import RfmThresholds
from lapsewatch.schemas import CUSTOMER_KEY

NEW_CUSTOMER = "New"
CHURN_HORIZON_DAYS = 90


def _build_snapshots(
    lines: DataFrame, dates: Sequence[date], amount: Column
) -> DataFrame:
    dates = sorted(set(dates))
    # Assign each line to the period of the first snapshot that includes it.
    period = coalesce(
        *[when(col("day") <= end, index) for index, end in enumerate(dates)]
    )
    invoice_periods = (
        lines.withColumn("day", sale_date())
        .filter(col("day") <= dates[-1])
        .groupBy(*CUSTOMER_KEY, "invoice", period.alias("period"))
        .agg(F.max("day").alias("last_day"), F.sum(amount).alias("amount"))
    )
    first_period = F.min("period").over(Window.partitionBy(*CUSTOMER_KEY, "invoice"))
    customer_periods = (
        invoice_periods.withColumn(
            "opens_invoice",
            col("invoice").isNotNull() & (col("period") == first_period),
        )
        .groupBy(*CUSTOMER_KEY, "period")
        .agg(
            F.max("last_day").alias("last_day"),
            count_if(col("opens_invoice")).alias("invoices"),
            F.sum("amount").alias("amount"),
        )
    )
    customer_window = Window.partitionBy(*CUSTOMER_KEY).orderBy("period")
    running_totals = customer_periods.withColumns(
        {
            "frequency": F.sum("invoices").over(customer_window),
            "monetary": round_to_cents(F.sum("amount").over(customer_window)),
            "periods_held": lead("period", default=len(dates)).over(customer_window)
            - col("period"),
        }
    )
    snapshot_date = explode(F.slice(lit(dates), col("period") + 1, col("periods_held")))
    recency = datediff("snapshot_date", "last_day").alias("recency_days")
    return running_totals.withColumn("snapshot_date", snapshot_date).select(
        "snapshot_date", *CUSTOMER_KEY, recency, "frequency", "monetary"
    )


def rfm_snapshots(purchases: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Compute each customer's RFM as of the end of each of ``dates``, starting from their first purchase.

    The input is scanned once for all dates. Running totals are forward-filled over periods with no purchases.
    """
    return _build_snapshots(purchases, dates, line_amount())


def _previous_snapshot_value(value: Column) -> Column:
    return lag(value).over(Window.partitionBy(*CUSTOMER_KEY).orderBy("snapshot_date"))


def churn_trend(
    events: DataFrame, dates: Sequence[date], rule: RfmThresholds = rules.CHURN
) -> DataFrame:
    """Count churn candidates, newly flagged customers and recovered customers per country and snapshot date.

    The first date is only a baseline for the second and is excluded from the output. Amounts are not
    read from ``events``, so ``rule`` may only set recency and frequency thresholds.
    """
    is_flagged = col("flagged")
    was_flagged = col("was_flagged")
    snapshots = (
        _build_snapshots(events, dates, lit(None).cast("bigint"))
        .withColumn("flagged", rule.flag())
        .withColumn(
            "was_flagged", _previous_snapshot_value(is_flagged).eqNullSafe(True)
        )
        .filter(col("snapshot_date") > min(dates))
    )
    return snapshots.groupBy("snapshot_date", "country").agg(
        count("*").alias("total_customers"),
        count_if(is_flagged).alias("churn_customers"),
        count_if(is_flagged & ~was_flagged).alias("newly_flagged"),
        count_if(was_flagged & ~is_flagged).alias("recovered"),
    )


def _rfm_as_of_dates(
    purchases: DataFrame, keys: Sequence[str], dates: Mapping[str, date]
) -> DataFrame:
    """Return one row per key, with an RFM and tenure struct as of each named date (null before the first purchase)."""
    day = sale_date()
    invoice_aggs, key_aggs = [], []
    for name, as_of in dates.items():
        first_col = f"{name}_first"
        last_col = f"{name}_last"
        amount_col = f"{name}_amount"
        invoice_aggs += [
            F.min(when(day <= as_of, day)).alias(first_col),
            F.max(when(day <= as_of, day)).alias(last_col),
            F.sum(when(day <= as_of, col("amount"))).alias(amount_col),
        ]
        rfm_struct = struct(
            datediff(lit(as_of), F.max(last_col)).alias("recency_days"),
            count_if(col("invoice").isNotNull() & col(last_col).isNotNull()).alias(
                "frequency"
            ),
            round_to_cents(F.sum(amount_col)).alias("monetary"),
            datediff(lit(as_of), F.min(first_col)).alias("tenure_days"),
        )
        key_aggs.append(when(F.max(last_col).isNotNull(), rfm_struct).alias(name))
    lines = purchases.filter(day <= max(dates.values())).withColumn(
        "amount", line_amount()
    )
    return (
        lines.groupBy(*keys, "invoice").agg(*invoice_aggs).groupBy(*keys).agg(*key_aggs)
    )


def count_class_transitions(
    purchases: DataFrame,
    start: date,
    end: date,
    classify: Callable[[DataFrame, str], DataFrame],
    name: str,
) -> DataFrame:
    """Count customer rows for each transition from a class on ``start`` to a class on ``end``.

    ``classify(df, column)`` adds a class label column to an RFM DataFrame. Measures are null for customers
    with no purchases yet. The result has ``from_<name>``, ``to_<name>``, the ``customers`` count and its
    ``share`` of the starting class.
    """
    from_col, to_col = f"from_{name}", f"to_{name}"
    start_rfm = _rfm_as_of_dates(
        purchases, CUSTOMER_KEY, {"before": start, "after": end}
    ).select("before.*", "after")
    end_rfm = classify(start_rfm, from_col).select(from_col, "after.*")
    transitions = (
        classify(end_rfm, to_col)
        .groupBy(from_col, to_col)
        .agg(count("*").alias("customers"))
    )
    return transitions.withColumn(
        "share",
        col("customers") / F.sum("customers").over(Window.partitionBy(from_col)),
    )


def tier_migration(purchases: DataFrame, start: date, end: date) -> DataFrame:
    """Count transitions between engagement tiers. Customers acquired after ``start`` have the starting tier "New"."""
    tier = when(col("recency_days").isNull(), NEW_CUSTOMER).otherwise(
        rules.ENGAGEMENT_TIERS.label()
    )
    return count_class_transitions(
        purchases, start, end, lambda df, column: df.withColumn(column, tier), "tier"
    )


def churn_outcomes(
    purchases: DataFrame,
    cutoff: date,
    horizon_days: int = CHURN_HORIZON_DAYS,
    keys: Sequence[str] = CUSTOMER_KEY,
) -> DataFrame:
    """Return each customer's RFM and tenure as of ``cutoff``, with a ``churned`` label.

    A customer has churned if they made no purchase in the ``horizon_days`` after ``cutoff``.
    """
    snapshots = _rfm_as_of_dates(
        purchases,
        keys,
        {"known": cutoff, "later": cutoff + timedelta(days=horizon_days)},
    )
    churned = col("later.recency_days") >= horizon_days
    return snapshots.filter(col("known").isNotNull()).select(
        *keys, "known.*", churned.alias("churned")
    )


def backtest_rules(
    outcomes: DataFrame,
    predictors: Mapping[str, RfmThresholds] = rules.CHURN_PREDICTORS,
) -> DataFrame:
    """Compute the confusion matrix, precision and recall of each rule against ``churn_outcomes``."""
    churned = col("churned")

    def confusion_matrix(name: str, predicted: Column) -> Column:
        return struct(
            lit(name).alias("rule"),
            count_if(predicted & churned).alias("true_positives"),
            count_if(predicted & ~churned).alias("false_positives"),
            count_if(~predicted & churned).alias("false_negatives"),
            count_if(~predicted & ~churned).alias("true_negatives"),
        )

    counts = outcomes.agg(
        array(
            *[confusion_matrix(name, rule.flag()) for name, rule in predictors.items()]
        ).alias("rules")
    )
    true_positives = col("true_positives")
    return counts.select(inline("rules")).withColumns(
        {
            "precision": try_divide(
                true_positives, true_positives + col("false_positives")
            ),
            "recall": try_divide(
                true_positives, true_positives + col("false_negatives")
            ),
        }
    )


def risk_score_lift(outcomes: DataFrame) -> DataFrame:
    """Compute observed churn by integer risk score (``points``), with months of inactivity as a baseline score.

    ``contacted_share`` and ``caught_share`` are the cumulative shares of all customers and of all churners
    at or above each score: the contact rate and recall when that score is used as the threshold.
    """
    scores = {
        "risk_score": floor(rules.compute_risk_score(rules.ENGAGEMENT_TIERS.label())),
        "silent_months": floor(col("recency_days") / rules.INACTIVE_DAYS_PER_POINT),
    }
    score_bands = (
        outcomes.withColumns(scores)
        .unpivot("churned", list(scores), "score", "points")
        .groupBy("score", "points")
        .agg(count("*").alias("customers"), count_if("churned").alias("churners"))
    )
    score_window = Window.partitionBy("score")

    def cumulative_share(column: str) -> Column:
        return try_divide(
            F.sum(column).over(score_window.orderBy(desc("points"))),
            F.sum(column).over(score_window),
        )

    metrics = {
        "churn_rate": col("churners") / col("customers"),
        "contacted_share": cumulative_share("customers"),
        "caught_share": cumulative_share("churners"),
    }
    return score_bands.withColumns(metrics).orderBy("score", desc("points"))


def cohort_retention(purchases: DataFrame) -> DataFrame:
    """Compute monthly active customers, retention and revenue per cohort, defined by month of first purchase."""
    monthly_spend = purchases.groupBy(
        "customer_id", month_start(col("invoice_ts")).alias("month")
    ).agg(F.sum(line_amount()).alias("amount"))
    cohorts = (
        monthly_spend.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            "cohort_month",
            calendar_months_between(col("month"), col("cohort_month")).alias(
                "months_since"
            ),
        )
        .agg(
            count("*").alias("active_customers"),
            round_to_cents(F.sum("amount")).alias("amount"),
        )
    )
    cohort_size = first("active_customers").over(
        Window.partitionBy("cohort_month").orderBy("months_since")
    )
    retention = cohorts.withColumn("cohort_size", cohort_size).withColumn(
        "retention", expr("active_customers / cohort_size")
    )
    return retention.select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        "retention",
        "amount",
    )
