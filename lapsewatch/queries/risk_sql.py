"""DuckDB SQL equivalents of the risk queries."""

from lapsewatch.queries.shared_sql import (
    CHURN,
    CUSTOMERS,
    ENGAGEMENT_TIER,
    HIGH_VALUE_TIER,
    MEASURES,
    REVENUE_TIER,
    RISK_SCORE,
    calendar,
    round_to_cents,
    risk_profiles,
)

DISTINCT_CUSTOMERS = f"""
SELECT customer_id, count(*) AS country_rows, count(*) FILTER ({CHURN}) AS churn_rows,
       count(DISTINCT {CHURN}) = 2 AS mixed_verdict
FROM customer_base GROUP BY customer_id"""

RISK_SCORES = f"""
WITH {CUSTOMERS} SELECT {MEASURES}, {ENGAGEMENT_TIER} AS risk_tier, {RISK_SCORE} AS risk_score FROM customers"""

TOTAL_RISK_SCORE = f"""
SELECT sum(risk_score) AS total_risk_score, count(risk_score) AS scored_rows,
       count(*) - count(risk_score) AS unscored_rows
FROM ({RISK_SCORES})"""

HIGH_VALUE_TIERS = f"""
WITH {CUSTOMERS} SELECT {MEASURES}, {HIGH_VALUE_TIER} AS risk_segment FROM customers WHERE monetary > 500"""

REVENUE_RISK_TIERS = (
    f"WITH {CUSTOMERS} SELECT {MEASURES}, {REVENUE_TIER} AS risk_segment FROM customers"
)

EXPORT_RISK_PROFILES = (
    f"WITH {CUSTOMERS}, {calendar('customers')} {risk_profiles('timed')}"
)

CHURN_CANDIDATES = f"WITH {CUSTOMERS} SELECT {MEASURES} FROM customers WHERE {CHURN}"

HIGH_VALUE_CHURN_COUNT = f"""
SELECT count(*) AS churn_candidates, count(*) FILTER (monetary > 500) AS high_value_churners
FROM ({CHURN_CANDIDATES})"""

MOST_INACTIVE_CHURNERS = (
    f"{CHURN_CANDIDATES} ORDER BY recency_days DESC, customer_id, country LIMIT 5"
)

RISK_RULE_OVERLAP = f"""
WITH {CUSTOMERS}
SELECT {ENGAGEMENT_TIER} AS engagement_tier, {REVENUE_TIER} AS revenue_tier,
       if(monetary > 500, {HIGH_VALUE_TIER}, 'Not Rated') AS value_tier, {CHURN} AS churn_candidate,
       count(*) AS customers
FROM customers GROUP BY ALL"""

_MEETS_THRESHOLDS = "recency_days > recency_above AND frequency < frequency_below"

CHURN_THRESHOLD_GRID = f"""
WITH {CUSTOMERS},
grid AS (FROM unnest([30, 60, 90, 180, 365]) r(recency_above), unnest([2, 3, 5, 8]) f(frequency_below))
SELECT recency_above, frequency_below, count(*) FILTER ({_MEETS_THRESHOLDS}) AS candidates,
       count(*) FILTER ({_MEETS_THRESHOLDS} AND monetary > 500) AS high_value_candidates,
       candidates / nullif(count(customer_id), 0) AS candidate_share,
       {round_to_cents(f"sum(monetary::DECIMAL(27, 6)) FILTER ({_MEETS_THRESHOLDS})")} AS candidate_monetary
FROM grid LEFT JOIN customers ON true GROUP BY recency_above, frequency_below"""

COUNTRY_RISK_SUMMARY = f"""
SELECT country, count(*) AS customers, count(*) FILTER (risk_tier = 'High Risk') AS high_risk_customers,
       avg(frequency) AS avg_frequency, avg(monetary) AS avg_monetary,
       high_risk_customers / count(*) AS high_risk_ratio
FROM ({RISK_SCORES}) GROUP BY country"""

REVENUE_AT_RISK = f"""
WITH totals AS (
    SELECT grouping(country) = 1 AS all_countries, country, risk_segment, count(*) AS customers,
           coalesce(round(sum(monetary::DECIMAL(27, 6)), 2), 0) AS spend
    FROM ({REVENUE_RISK_TIERS}) GROUP BY risk_segment, ROLLUP (country)
)
SELECT * EXCLUDE (spend), spend::DOUBLE AS total_monetary,
       spend::DOUBLE / nullif(sum(spend) OVER (PARTITION BY all_countries, country), 0) AS monetary_share
FROM totals"""

RISK_BY_PURCHASE_TIME = f"""
WITH {CUSTOMERS}, {calendar("customers")},
placed AS (
    SELECT {ENGAGEMENT_TIER} AS tier, unnest(['month', 'hour', 'day_of_week', 'is_weekend']) AS dimension,
           unnest([purchase_month, purchase_hour, day_of_week, is_weekend]) AS bucket
    FROM timed
)
SELECT dimension, bucket, count(*) FILTER (tier = 'High Risk') AS high_risk,
       count(*) FILTER (tier = 'Medium Risk') AS medium_risk, count(*) FILTER (tier = 'Low Risk') AS low_risk,
       high_risk / count(*) AS high_risk_ratio
FROM placed GROUP BY dimension, bucket"""
