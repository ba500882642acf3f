"""DuckDB SQL equivalents of the retention queries."""

from lapsewatch.queries.shared_sql import CHURN, FILLED_COLUMNS, cleaning, rfm

_CUSTOMER_JOIN_CONDITION = (
    "a.customer_id = b.customer_id AND a.country IS NOT DISTINCT FROM b.country"
)

TIME_TO_CHURN = f"""
WITH {cleaning()},
days AS (SELECT DISTINCT customer_id, country, invoice, invoice_ts::DATE AS day FROM purchases),
tested AS (
    SELECT a.customer_id, a.country, min(b.day) AS first_day, a.day + 91 AS due,
           max(b.day) = a.day AND count(DISTINCT b.invoice) < 5 AS flagged
    FROM (SELECT DISTINCT customer_id, country, day FROM days) a JOIN days b ON {_CUSTOMER_JOIN_CONDITION} AND b.day <= a.day + 91
    GROUP BY a.customer_id, a.country, a.day
),
pairs AS (
    SELECT country, min(due) FILTER (flagged AND due <= last_day) AS churn_day,
           (coalesce(churn_day, last_day) - first_day)::INT AS tenure_days
    FROM (SELECT *, (SELECT max(day) FROM days) AS last_day FROM tested)
    GROUP BY customer_id, country, first_day, last_day
),
steps AS (
    SELECT country, tenure_days, sum(count(*)) OVER (PARTITION BY country ORDER BY tenure_days DESC)::BIGINT AS at_risk,
           count(churn_day) AS churned, count(*) - count(churn_day) AS censored
    FROM pairs GROUP BY country, tenure_days
)
SELECT *, product(1 - churned / at_risk) OVER (PARTITION BY country ORDER BY tenure_days) AS survival FROM steps"""

WINBACK_OFFERS = f"""
WITH {cleaning()}, {rfm()},
baskets AS (
    SELECT *, count(*) OVER (PARTITION BY stock_code) AS sold
    FROM (SELECT DISTINCT invoice, stock_code FROM purchases WHERE invoice IS NOT NULL AND stock_code IS NOT NULL)
),
similarity AS (
    SELECT a.stock_code AS because_of, b.stock_code, count(*) / (a.sold + b.sold - count(*)) AS score
    FROM baskets a JOIN baskets b USING (invoice) GROUP BY a.stock_code, b.stock_code, a.sold, b.sold
),
bought AS (
    SELECT DISTINCT a.customer_id, a.country, stock_code AS because_of
    FROM rfm a JOIN purchases b ON {_CUSTOMER_JOIN_CONDITION} WHERE {CHURN}
),
scored AS (
    SELECT customer_id, country, stock_code, max(score) AS score, min((-score, because_of))[2] AS reason
    FROM bought JOIN similarity USING (because_of)
    GROUP BY customer_id, country, stock_code HAVING NOT bool_or(because_of = stock_code)
)
SELECT customer_id, country,
       row_number() OVER (PARTITION BY customer_id, country ORDER BY score DESC, stock_code)::INT AS offer_rank,
       stock_code, score, reason AS because_of
FROM scored QUALIFY offer_rank <= 3"""

MATCH_RETURNS_TO_SALES = f"""
WITH lines AS (
    SELECT row_number() OVER () AS line, *
    FROM (SELECT DISTINCT {FILLED_COLUMNS} FROM invoice_lines)
    WHERE customer_id IS NOT NULL AND price > 0 AND isfinite(price)
)
SELECT r.* EXCLUDE (line), s.invoice AS sale_invoice, s.invoice_ts AS sale_ts, s.quantity AS sale_quantity,
       (r.invoice_ts::DATE - s.invoice_ts::DATE)::INT AS days_to_return,
       -r.quantity::BIGINT >= s.quantity AS fully_returned
FROM (FROM lines WHERE quantity < 0) r LEFT JOIN (FROM lines WHERE quantity > 0) s
    ON r.customer_id = s.customer_id AND r.stock_code = s.stock_code AND s.invoice_ts <= r.invoice_ts
QUALIFY row_number() OVER (PARTITION BY r.line ORDER BY s.invoice_ts DESC, s.quantity DESC, s.invoice NULLS LAST) = 1"""
