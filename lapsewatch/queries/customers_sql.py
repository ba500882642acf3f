"""DuckDB reference SQL for the RFM and feature queries."""

from lapsewatch.queries import shared_sql as shared
from lapsewatch.queries.shared_sql import (
    AMOUNT,
    CUSTOMERS,
    FILLED_COLUMNS,
    MEASURES,
    round_to_cents,
    cleaning,
    rfm,
)

CUSTOMER_RFM = f"WITH {cleaning()}, {rfm()} SELECT * FROM rfm"

CUSTOMER_RFM_AS_OF = f"""
WITH {cleaning()}
SELECT customer_id, (DATE '2024-06-30' - max(invoice_ts)::DATE)::INT AS recency_days,
       count(DISTINCT invoice) AS frequency, {round_to_cents(f"sum({AMOUNT})")} AS monetary,
       max(invoice_ts) AS last_purchase_ts
FROM purchases WHERE invoice_ts < TIMESTAMP '2024-07-01' GROUP BY customer_id"""

MERGE_FEED_INTO_RFM = f"""
WITH {shared.LEDGER_AND_FEED}, {rfm("all_purchases")},
added AS (SELECT * FROM feed_purchases EXCEPT SELECT * FROM purchases)
SELECT *, CASE WHEN NOT EXISTS (FROM purchases p WHERE p.customer_id = rfm.customer_id
                                AND p.country IS NOT DISTINCT FROM rfm.country) THEN 'new'
               WHEN EXISTS (FROM added a WHERE a.customer_id = rfm.customer_id
                            AND a.country IS NOT DISTINCT FROM rfm.country) THEN 'updated'
               ELSE 'unchanged' END AS change
FROM rfm"""

NET_CUSTOMER_SPEND = f"""
WITH lines AS (
    SELECT DISTINCT {FILLED_COLUMNS} FROM invoice_lines
    WHERE customer_id IS NOT NULL AND quantity <> 0 AND price > 0 AND isfinite(price)
),
totals AS (
    SELECT customer_id, country, count(*) FILTER (quantity < 0) AS return_lines,
           round(sum(greatest({AMOUNT}, 0)), 2) AS gross, round(-sum(least({AMOUNT}, 0)), 2) AS returned
    FROM lines GROUP BY customer_id, country
)
SELECT customer_id, country, gross::DOUBLE AS gross_amount, returned::DOUBLE AS returned_amount,
       (gross - returned)::DOUBLE AS net_amount, return_lines
FROM totals"""

RFM_QUINTILE_SCORES = f"""
WITH {CUSTOMERS},
scored AS (
    SELECT {MEASURES},
           (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
           (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
           (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score
    FROM customers WHERE monetary + recency_days + frequency IS NOT NULL
)
SELECT *, concat(r_score, f_score, m_score) AS rfm_cell FROM scored"""

CALENDAR_FEATURES = f"""
WITH {shared.calendar("customer_base")}
SELECT customer_id, country, purchase_date, purchase_hour, purchase_month, day_of_week, is_weekend FROM timed"""

ENCODE_COUNTRIES = f"""
WITH {shared.country_index_cte("customer_base")},
counts AS (
    SELECT country, count(*) FILTER (NOT in_feed) AS customer_rows, count(*) FILTER (in_feed) AS feed_lines
    FROM (SELECT country, false AS in_feed FROM customer_base UNION ALL SELECT country, true FROM invoice_feed)
    GROUP BY country
)
SELECT country, {shared.COUNTRY_INDEX}, customer_rows, feed_lines FROM counts LEFT JOIN numbered USING (country)"""

STANDARDIZE_FEATURES = f"WITH {CUSTOMERS}, {shared.feature_table('customers')}"

CUSTOMER_DRIFT = f"""
WITH {cleaning()}, {rfm()},
sides AS (
    FROM (
        SELECT true AS is_base, [recency_days, frequency, monetary] AS measures FROM customer_base
        UNION ALL SELECT false, [recency_days, frequency, monetary] FROM rfm
    )
    WHERE list_count(measures) = 3 AND isfinite(measures[3]) AND measures[3] < 10000
),
sizes AS (
    SELECT unnest(['recency_days', 'frequency', 'monetary']) AS measure, *
    FROM (SELECT count(*) FILTER (is_base) AS base_rows, count(*) FILTER (NOT is_base) AS new_rows FROM sides)
),
counts AS (
    SELECT measure, value, count(*) FILTER (is_base) AS b, count(*) FILTER (NOT is_base) AS n
    FROM (SELECT is_base, unnest(['recency_days', 'frequency', 'monetary']) AS measure,
                 unnest(measures) AS value FROM sides)
    GROUP BY measure, value
),
running AS (
    SELECT *, abs(sum(b) OVER so_far / base_rows - sum(n) OVER so_far / new_rows) AS gap,
           least(9, 10 * (sum(b) OVER so_far - b) // base_rows) AS bin
    FROM counts JOIN sizes USING (measure) WHERE base_rows > 0 AND new_rows > 0
    WINDOW so_far AS (PARTITION BY measure ORDER BY value)
),
bins AS (
    SELECT measure, max(gap) AS gap, greatest(sum(b) / base_rows, 0.0001) AS p, greatest(sum(n) / new_rows, 0.0001) AS q
    FROM running GROUP BY measure, bin, base_rows, new_rows
)
SELECT measure, base_rows, new_rows, max(gap) AS ks_distance, sum((p - q) * ln(p / q)) AS psi
FROM sizes LEFT JOIN bins USING (measure) GROUP BY ALL"""

COUNTRY_SPELLINGS = """
WITH counts AS (
    SELECT country, nfc_normalize(lower(trim(country, ' '))) AS country_key, count(*) AS n,
           count(*) FILTER (is_customer) AS customer_rows, count(*) FILTER (NOT is_customer) AS ledger_lines
    FROM (SELECT country, true AS is_customer FROM customer_base UNION ALL SELECT country, false FROM invoice_lines)
    WHERE country IS NOT NULL GROUP BY country
)
SELECT country, country_key, first(country) OVER (alike ORDER BY n DESC, country) AS commonest_spelling,
       count(*) OVER alike AS spellings, customer_rows, ledger_lines, n / sum(n) OVER alike AS row_share
FROM counts WINDOW alike AS (PARTITION BY country_key) QUALIFY spellings > 1"""
