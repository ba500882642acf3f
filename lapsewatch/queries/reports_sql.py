"""The six reports, stated in DuckDB's SQL. Rounded figures are worked out in whole numbers."""

from lapsewatch.queries.reports import REPEAT_BUYERS
from lapsewatch.queries.risk_sql import (
    CHURN_CANDIDATES,
    HIGH_VALUE_TIERS,
    REVENUE_RISK_TIERS,
)
from lapsewatch.queries.shared_sql import CUSTOMERS, churn_rates, rounded_ratio

_MILLIONTHS = "(monetary::DECIMAL(27, 6) * 1000000)::HUGEINT"
_MEANS = f"""
    {rounded_ratio("sum(recency_days)", "count(recency_days)")} AS avg_recency,
    {rounded_ratio("sum(frequency)", "count(frequency)")} AS avg_frequency,
    {rounded_ratio(f"sum({_MILLIONTHS})", "1000000 * count(monetary)")} AS avg_monetary"""
_VARIANCE = rounded_ratio(
    f"count(monetary) * sum({_MILLIONTHS} * {_MILLIONTHS}) - sum({_MILLIONTHS}) * sum({_MILLIONTHS})",
    "1000000000000::HUGEINT * count(monetary) * (count(monetary) - 1)",
)

QUERY_CUSTOMERS = f"WITH {CUSTOMERS} {REPEAT_BUYERS}"

COUNTRY_VALUE_PROFILE = f"""
WITH {CUSTOMERS}
SELECT country, count(DISTINCT customer_id) AS total_customers, {_MEANS},
       count(*) FILTER (monetary > 500) AS high_value_customers
FROM customers GROUP BY country HAVING total_customers >= 5"""

TOP_INACTIVE_HIGH_VALUE = f"{HIGH_VALUE_TIERS} ORDER BY recency_days DESC, monetary DESC, customer_id, country LIMIT 20"

CHURN_LIST = f"{CHURN_CANDIDATES} ORDER BY recency_days DESC"

COUNTRY_CHURN_RATE = churn_rates("customer_base")

TOP_AT_RISK_PER_COUNTRY = f"""
SELECT *, dense_rank() OVER (PARTITION BY country ORDER BY monetary DESC NULLS LAST)::INT AS rank_in_country
FROM ({REVENUE_RISK_TIERS}) WHERE risk_segment <> 'Low Risk' QUALIFY rank_in_country <= 3"""

# The median here is exact. The report's is too, in a country of fewer than 5,000 customers.
COUNTRY_RISK_STATISTICS = f"""
SELECT country, count(*) AS total_customers,
       count(*) FILTER (risk_segment = 'Critical Risk') AS high_risk_customers,
       {rounded_ratio("100 * high_risk_customers", "total_customers")} AS churn_percentage, {_MEANS},
       round(quantile_disc(monetary::DECIMAL(27, 6), 0.5), 2)::DOUBLE AS median_monetary,
       {_VARIANCE} AS monetary_variance
FROM ({REVENUE_RISK_TIERS}) GROUP BY country HAVING total_customers >= 10"""
