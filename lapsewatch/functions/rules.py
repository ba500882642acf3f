"""The churn rule, the three risk classifications and the risk score.

The classifications share label names but not meanings: engagement's "High Risk" is a lapsed *small*
spender, revenue's "Critical Risk" a lapsed *larger* one. Null or non-finite values never meet a threshold.
"""

import operator
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

from lapsewatch.functions.conditions import all_of, any_of
from lapsewatch.functions.numbers import is_finite


@dataclass(frozen=True)
class RfmThresholds:
    """Thresholds on a customer's recency, frequency and spend, all of which must be met."""

    recency_above: int | None = None
    frequency_below: int | None = None
    frequency_at_most: int | None = None
    monetary_above: float | None = None
    monetary_below: float | None = None

    def holds(self) -> Column:
        """Build the predicate for filters and counts. It is null when a missing value makes the result unknown."""
        comparisons = [
            (operator.gt, "recency_days", self.recency_above),
            (operator.lt, "frequency", self.frequency_below),
            (operator.le, "frequency", self.frequency_at_most),
            (operator.gt, "monetary", self.monetary_above),
            (operator.lt, "monetary", self.monetary_below),
        ]
        conditions = [
            op(col(name), threshold)
            for op, name, threshold in comparisons
            if threshold is not None
        ]
        if self.monetary_above is not None or self.monetary_below is not None:
            conditions.append(is_finite(col("monetary")))
        return all_of(conditions)

    def flag(self) -> Column:
        """Return the predicate as a boolean column, treating null as false."""
        return self.holds().eqNullSafe(True)


@dataclass(frozen=True)
class TierRules:
    """Ordered classification rules that label each row with the first matching tier."""

    tiers: tuple[tuple[str, RfmThresholds], ...]
    otherwise: str

    @property
    def names(self) -> list[str]:
        return [*(name for name, _ in self.tiers), self.otherwise]

    def label(self) -> Column:
        matches = [when(thresholds.holds(), name) for name, thresholds in self.tiers]
        return coalesce(*matches, lit(self.otherwise))

    def any_holds(self) -> Column:
        """Check whether the row matches any tier other than the default."""
        return any_of(thresholds.holds() for _, thresholds in self.tiers)


# Business thresholds for days of inactivity, invoice count and total spend.
CHURN = RfmThresholds(recency_above=90, frequency_below=5)
HIGH_VALUE = RfmThresholds(monetary_above=500)
HIGH_VALUE_CHURN = replace(CHURN, monetary_above=HIGH_VALUE.monetary_above)
LAPSED_SMALL_SPENDER = RfmThresholds(
    recency_above=90, frequency_at_most=2, monetary_below=300
)
LAPSED_LARGE_SPENDER = RfmThresholds(
    recency_above=90, frequency_at_most=2, monetary_above=300
)
DECLINING_ACTIVITY = RfmThresholds(recency_above=60, frequency_at_most=4)

ENGAGEMENT_TIERS = TierRules(
    (("High Risk", LAPSED_SMALL_SPENDER), ("Medium Risk", DECLINING_ACTIVITY)),
    otherwise="Low Risk",
)
REVENUE_TIERS = TierRules(
    (("Critical Risk", LAPSED_LARGE_SPENDER), ("Moderate Risk", DECLINING_ACTIVITY)),
    otherwise="Low Risk",
)
HIGH_VALUE_TIERS = TierRules(
    (
        ("Critical Risk", RfmThresholds(recency_above=180, frequency_below=5)),
        ("High Risk", CHURN),
        ("Moderate Risk", RfmThresholds(recency_above=90, frequency_below=8)),
    ),
    otherwise="Lower Risk",
)

# All rules that reports use as churn predictions.
CHURN_PREDICTORS = {
    "candidate": CHURN,
    "engagement": LAPSED_SMALL_SPENDER,
    "revenue": LAPSED_LARGE_SPENDER,
    "high_value": HIGH_VALUE_CHURN,
}

# Risk score weights.
TIER_POINTS = {"High Risk": 3.0, "Medium Risk": 2.0, "Low Risk": 1.0}
INACTIVE_DAYS_PER_POINT = 30.0
SMALL_SPEND_BELOW = 100
SMALL_SPEND_POINTS = 1.5
OTHER_SPEND_POINTS = 1.0


def compute_risk_score(engagement_tier: Column) -> Column:
    """Compute a risk score that increases with tier and inactivity, and decreases with frequency and spend.

    The score is null if a metric is missing or the frequency is negative.
    """
    frequency = col("frequency")
    monetary = col("monetary")
    tier_score = coalesce(
        *[when(engagement_tier == name, points) for name, points in TIER_POINTS.items()]
    )
    recency_score = col("recency_days") / INACTIVE_DAYS_PER_POINT
    frequency_score = try_divide(lit(1.0), frequency + 1.0)
    monetary_score = when(monetary < SMALL_SPEND_BELOW, SMALL_SPEND_POINTS).otherwise(
        OTHER_SPEND_POINTS
    )
    return when(
        (frequency >= 0) & is_finite(monetary),
        tier_score + recency_score + frequency_score + monetary_score,
    )
