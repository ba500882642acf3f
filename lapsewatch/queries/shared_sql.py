"""DuckDB SQL expressions and CTEs shared across queries."""

LINE_COLUMNS = "invoice, stock_code, description, quantity, invoice_ts, price, customer_id, country"
FILLED_COLUMNS = LINE_COLUMNS.replace(
    "description", "coalesce(description, 'Unknown') AS description"
)
HAS_POSITIVE_VALUES = "coalesce(quantity > 0 AND price > 0 AND isfinite(price), false)"
IS_VALID = f"customer_id IS NOT NULL AND {HAS_POSITIVE_VALUES}"
WITHIN_FENCES = "quantity BETWEEN (SELECT lower_fence FROM fences) AND (SELECT upper_fence FROM fences)"
AMOUNT = "quantity * price::DECIMAL(27, 6)"

CHURN = "coalesce(recency_days > 90 AND frequency < 5, false)"
ENGAGEMENT_TIER = """
    CASE WHEN recency_days > 90 AND frequency <= 2 AND monetary < 300 THEN 'High Risk'
         WHEN recency_days > 60 AND frequency <= 4 THEN 'Medium Risk'
         ELSE 'Low Risk' END"""
REVENUE_TIER = """
    CASE WHEN recency_days > 90 AND frequency <= 2 AND monetary > 300 THEN 'Critical Risk'
         WHEN recency_days > 60 AND frequency <= 4 THEN 'Moderate Risk'
         ELSE 'Low Risk' END"""
HIGH_VALUE_TIER = """
    CASE WHEN recency_days > 180 AND frequency < 5 THEN 'Critical Risk'
         WHEN recency_days > 90 AND frequency < 5 THEN 'High Risk'
         WHEN recency_days > 90 AND frequency < 8 THEN 'Moderate Risk'
         ELSE 'Lower Risk' END"""
RISK_SCORE = f"""
    CASE WHEN frequency >= 0 THEN list_position(['Low Risk', 'Medium Risk', 'High Risk'], {ENGAGEMENT_TIER})
         + recency_days / 30 + 1 / (frequency::DOUBLE + 1) + (2 + (monetary < 100)::INT) / 2 END"""

BASELINE_DISTANCES = """
    [pow((recency_days - c[1]) / 230, 2) + pow((frequency - c[2]) / 5, 2) + pow((monetary - c[3]) / 1560, 2)
     FOR c IN [[30, 15, 4500], [60, 4, 900], [250, 2, 500], [550, 1, 250]]]"""
BASELINE_SEGMENT = (
    f"(list_position({BASELINE_DISTANCES}, list_min({BASELINE_DISTANCES})) - 1)"
)

MEASURES = "customer_id, country, recency_days, frequency, monetary"
CUSTOMERS = """customers AS (
    SELECT * REPLACE (CASE WHEN isfinite(monetary) THEN monetary END AS monetary) FROM customer_base
)"""


def round_to_cents(total: str) -> str:
    return f"coalesce(round({total}, 2), 0)::DOUBLE"


def rounded_ratio(numerator: str, denominator: str) -> str:
    """Build SQL for the ratio of two integers, rounded half up to two decimal places with integer arithmetic."""
    dividend = f"({numerator})::HUGEINT"
    divisor = f"nullif({denominator}, 0)::HUGEINT"
    return f"(sign({dividend}) * ((200 * abs({dividend}) + {divisor}) // (2 * {divisor})) / 100)::DOUBLE"


def cleaning(source_table: str = "invoice_lines", columns: str = FILLED_COLUMNS) -> str:
    """Build the ``valid``, ``fences``, ``clean`` and ``purchases`` CTEs from a table of raw invoice lines."""
    return f"""
valid AS (SELECT DISTINCT {columns} FROM {source_table} WHERE {IS_VALID}),
quartiles AS (
    SELECT max(quantity) FILTER (place = ceil(n / 4))::DOUBLE AS q1,
           max(quantity) FILTER (place = ceil(3 * n / 4))::DOUBLE AS q3
    FROM (SELECT quantity, row_number() OVER (ORDER BY quantity) AS place, count(*) OVER () AS n FROM valid)
),
fences AS (
    SELECT *, q3 - q1 AS iqr, q1 - 1.5 * iqr AS lower_fence, q3 + 1.5 * iqr AS upper_fence FROM quartiles
),
clean AS (SELECT * FROM valid WHERE {WITHIN_FENCES}),
purchases AS (SELECT * FROM clean WHERE invoice_ts IS NOT NULL)"""


def rfm(source_table: str = "purchases") -> str:
    """Build the ``rfm`` CTE from a table of cleaned invoice lines with non-null timestamps."""
    return f"""
rfm AS (
    SELECT customer_id, country,
           ((SELECT max(invoice_ts) FROM {source_table})::DATE - max(invoice_ts)::DATE)::INT AS recency_days,
           count(DISTINCT invoice) AS frequency,
           {round_to_cents(f"sum({AMOUNT})")} AS monetary,
           max(invoice_ts) AS last_purchase_ts
    FROM {source_table} GROUP BY customer_id, country
)"""


def churn_rates(customer_table: str) -> str:
    return f"""
SELECT country, count(*) AS total_customers, count(*) FILTER ({CHURN}) AS churn_customers,
       {rounded_ratio("100 * churn_customers", "total_customers")} AS churn_percentage
FROM {customer_table} GROUP BY country"""


def calendar(customer_table: str) -> str:
    """Build the ``timed`` CTE, which adds calendar features derived from each customer's last purchase."""
    return f"""
timed AS (
    SELECT *, last_purchase_ts::DATE AS purchase_date,
           hour(last_purchase_ts)::INT AS purchase_hour, month(last_purchase_ts)::INT AS purchase_month,
           (dayofweek(last_purchase_ts) + 1)::INT AS day_of_week,
           coalesce(dayname(last_purchase_ts) IN ('Friday', 'Saturday'), false)::INT AS is_weekend
    FROM {customer_table}
)"""


def country_index_cte(customer_table: str) -> str:
    """Build the ``numbered`` CTE, where ``number`` indexes non-null countries by descending row count."""
    return f"""
numbered AS (
    SELECT country, row_number() OVER (ORDER BY count(*) DESC, country) - 1 AS number
    FROM {customer_table} WHERE country IS NOT NULL GROUP BY country
)"""


COUNTRY_INDEX = (
    "coalesce(number, (SELECT count(*) FROM numbered))::DOUBLE AS country_index"
)


def z_score(column: str, condition: str = "true") -> str:
    """Build a z-score expression using the mean and sample standard deviation of rows matching ``condition``."""
    min_value, max_value, mean, stddev = (
        f"{agg_func}({column}) FILTER ({condition}) OVER ()"
        for agg_func in ("min", "max", "avg", "stddev_samp")
    )
    return f"CASE WHEN {min_value} < {max_value} THEN ({column} - {mean}) / {stddev} WHEN {column} IS NOT NULL THEN 0 END"


def feature_table(customer_table: str) -> str:
    """Build the CTEs and final SELECT that derive the 13-column feature table from an RFM table."""
    feature_cols = [
        "recency_days",
        "frequency",
        "monetary",
        "purchase_hour",
        "purchase_month",
        "is_weekend",
        "country_index",
    ]

    def build_vector(exprs: list[str]) -> str:
        return (
            "["
            + ", ".join(f"coalesce(({expr})::DOUBLE, 'NaN')" for expr in exprs)
            + "]"
        )

    return f"""{calendar(customer_table)}, {country_index_cte(customer_table)},
indexed AS (SELECT timed.*, {COUNTRY_INDEX} FROM timed LEFT JOIN numbered USING (country))
SELECT customer_id, country, country_index, recency_days, frequency, monetary, last_purchase_ts,
       purchase_hour, purchase_month, day_of_week, is_weekend,
       {build_vector(feature_cols)} AS features, {build_vector([z_score(column) for column in feature_cols])} AS scaled_features
FROM indexed"""


def risk_profiles(customer_table: str) -> str:
    return f"""
SELECT customer_id, recency_days, frequency, monetary, {ENGAGEMENT_TIER} AS risk_tier,
       purchase_month, purchase_hour, is_weekend
FROM (SELECT {MEASURES} FROM {customer_table})
JOIN (SELECT customer_id, purchase_month, purchase_hour, is_weekend FROM {customer_table}) USING (customer_id)"""


# The ledger cleaning CTEs, followed by CTEs for the cleaned feed and the union of ledger and feed purchases.
LEDGER_AND_FEED = f"""{cleaning()},
clean_feed AS (SELECT DISTINCT {FILLED_COLUMNS} FROM invoice_feed WHERE {IS_VALID} AND {WITHIN_FENCES}),
feed_purchases AS (SELECT * FROM clean_feed WHERE invoice_ts IS NOT NULL),
all_purchases AS (SELECT * FROM purchases UNION SELECT * FROM feed_purchases)"""
