"""DuckDB SQL equivalents of the trend queries. Each snapshot is recomputed from the invoice lines."""

from lapsewatch.queries.shared_sql import (
    AMOUNT,
    CHURN,
    ENGAGEMENT_TIER,
    BASELINE_SEGMENT,
    RISK_SCORE,
    round_to_cents,
    churn_rates,
    cleaning,
    rfm,
)

_SNAPSHOTS = f"""{cleaning()},
month_ends AS (
    SELECT last_day(month) AS snapshot_date
    FROM generate_series(DATE '2022-12-01', DATE '2024-12-01', INTERVAL 1 MONTH) months(month)
),
snapshots AS (
    SELECT snapshot_date, customer_id, country, (snapshot_date - max(invoice_ts)::DATE)::INT AS recency_days,
           count(DISTINCT invoice) AS frequency, {round_to_cents(f"sum({AMOUNT})")} AS monetary
    FROM month_ends JOIN purchases ON invoice_ts::DATE <= snapshot_date
    GROUP BY snapshot_date, customer_id, country
)"""

_CUSTOMER_WINDOW = "OVER (PARTITION BY customer_id, country ORDER BY snapshot_date)"

INVOICES_TO_COUNTRY_CHURN = f"WITH {cleaning()}, {rfm()} {churn_rates('rfm')}"

MONTHLY_RFM_SNAPSHOTS = (
    f"WITH {_SNAPSHOTS} SELECT * FROM snapshots WHERE year(snapshot_date) >= 2023"
)

MONTHLY_CHURN_TREND = f"""
WITH {_SNAPSHOTS},
states AS (SELECT *, {CHURN} AS flagged, lag({CHURN}, 1, false) {_CUSTOMER_WINDOW} AS was_flagged FROM snapshots)
SELECT snapshot_date, country, count(*) AS total_customers, count(*) FILTER (flagged) AS churn_customers,
       count(*) FILTER (flagged AND NOT was_flagged) AS newly_flagged,
       count(*) FILTER (was_flagged AND NOT flagged) AS recovered
FROM states WHERE year(snapshot_date) >= 2023 GROUP BY snapshot_date, country"""


def _migration(label: str, name: str) -> str:
    return f"""
WITH {_SNAPSHOTS},
moves AS (
    SELECT lag({label}, 1, 'New') {_CUSTOMER_WINDOW} AS from_{name}, {label} AS to_{name}
    FROM snapshots WHERE snapshot_date IN ('2024-06-30', '2024-09-30') QUALIFY snapshot_date = '2024-09-30'
)
SELECT *, count(*) AS customers, count(*) / sum(count(*)) OVER (PARTITION BY from_{name}) AS share
FROM moves GROUP BY from_{name}, to_{name}"""


TIER_MIGRATION = _migration(ENGAGEMENT_TIER, "tier")

SEGMENT_MIGRATION = _migration(
    f"if(monetary < 10000, {BASELINE_SEGMENT}::VARCHAR, 'Trade')", "segment"
)

_OUTCOMES = f"""{_SNAPSHOTS},
outcomes AS (
    SELECT *, NOT EXISTS (
        FROM purchases p WHERE p.customer_id = s.customer_id AND p.country IS NOT DISTINCT FROM s.country
        AND invoice_ts::DATE BETWEEN '2024-09-01' AND '2024-11-29'
    ) AS churned
    FROM snapshots s WHERE snapshot_date = '2024-08-31'
)"""

RISK_SCORE_LIFT = f"""
WITH {_OUTCOMES},
scored AS (
    SELECT 'risk_score' AS score, floor({RISK_SCORE})::BIGINT AS own, churned FROM outcomes
    UNION ALL SELECT 'silent_months', recency_days // 30, churned FROM outcomes
)
SELECT score, points, count(*) FILTER (own = points) AS customers,
       count(*) FILTER (own = points AND churned) AS churners, churners / customers AS churn_rate,
       avg((own >= points)::INT) AS contacted_share, avg((own >= points)::INT) FILTER (churned) AS caught_share
FROM (SELECT DISTINCT score, own AS points FROM scored) JOIN scored USING (score) GROUP BY score, points"""

CHURN_RULE_BACKTEST = f"""
WITH {_OUTCOMES},
predictions AS (
    SELECT rule, churned, recency_days > 90 AND CASE rule
               WHEN 'candidate' THEN frequency < 5
               WHEN 'engagement' THEN frequency <= 2 AND monetary < 300
               WHEN 'revenue' THEN frequency <= 2 AND monetary > 300
               WHEN 'high_value' THEN frequency < 5 AND monetary > 500 END AS predicted
    FROM unnest(['candidate', 'engagement', 'revenue', 'high_value']) rules(rule) LEFT JOIN outcomes ON true
)
SELECT rule, count(*) FILTER (predicted AND churned) AS true_positives,
       count(*) FILTER (predicted AND NOT churned) AS false_positives,
       count(*) FILTER (NOT predicted AND churned) AS false_negatives,
       count(*) FILTER (NOT predicted AND NOT churned) AS true_negatives,
       avg(churned::INT) FILTER (predicted) AS "precision", avg(predicted::INT) FILTER (churned) AS recall
FROM predictions GROUP BY rule"""

COHORT_RETENTION = f"""
WITH {cleaning()},
members AS (
    SELECT customer_id, date_trunc('month', min(invoice_ts))::DATE AS cohort_month FROM purchases GROUP BY ALL
),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM members GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, invoice_ts)::INT AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention,
       {round_to_cents(f"sum({AMOUNT})")} AS amount
FROM purchases JOIN members USING (customer_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size"""
