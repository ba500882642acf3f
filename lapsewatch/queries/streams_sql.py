"""DuckDB SQL for the expected output of each streaming job after all input has been processed."""

from lapsewatch.queries import shared_sql as shared
from lapsewatch.queries.exports_sql import INVOICE_RECORDS, HAS_REQUIRED_RFM_VALUES
from lapsewatch.queries.segments_sql import ASSIGN_NEAREST_CENTRE
from lapsewatch.queries.shared_sql import (
    AMOUNT,
    FILLED_COLUMNS,
    LEDGER_AND_FEED,
    HAS_POSITIVE_VALUES,
    IS_VALID,
    round_to_cents,
    rfm,
)

STREAM_INVOICE_FILES = f"""
WITH {INVOICE_RECORDS}
SELECT file_name, count(*) FILTER (skipped) AS skipped_lines,
       count(*) FILTER (NOT skipped AND NOT well_formed) AS malformed_lines,
       count(*) FILTER (NOT skipped AND well_formed AND NOT {HAS_REQUIRED_RFM_VALUES}) AS untyped_lines,
       count(*) FILTER (NOT skipped AND {HAS_REQUIRED_RFM_VALUES}) AS loaded_lines,
       max(invoice_ts) FILTER (NOT skipped AND {HAS_REQUIRED_RFM_VALUES}) AS latest_invoice_ts
FROM invoice_text GROUP BY file_name"""

STREAM_CLEAN_LINES = (
    f"WITH {LEDGER_AND_FEED} SELECT * FROM clean_feed EXCEPT SELECT * FROM clean"
)

STREAM_RFM_UPSERT = f"WITH {LEDGER_AND_FEED}, {rfm('feed_purchases')} SELECT * FROM rfm"

STREAM_QUALITY_COUNTS = f"""
SELECT received_ts::DATE AS received_date, count(*) AS received_lines,
       count(*) - count(description) AS missing_description, count(*) - count(customer_id) AS missing_customer,
       count(*) - count(invoice_ts) AS missing_time, count(*) FILTER (NOT {HAS_POSITIVE_VALUES}) AS invalid_value,
       count(*) FILTER (received_ts > invoice_ts + INTERVAL 24 HOUR) AS late_lines
FROM invoice_feed GROUP BY received_date"""

STREAM_DAILY_COUNTRY_TOTALS = f"""
SELECT invoice_ts::DATE AS sale_date, country, count(*) AS valid_lines, count(DISTINCT invoice) AS invoices,
       count(DISTINCT customer_id) AS customers, {round_to_cents(f"sum({AMOUNT})")} AS amount
FROM (
    SELECT DISTINCT {FILLED_COLUMNS} FROM invoice_feed
    WHERE {IS_VALID} AND received_ts <= invoice_ts + INTERVAL 168 HOUR
)
GROUP BY sale_date, country"""

STREAM_COUNTRY_CHURN = (
    f"WITH {LEDGER_AND_FEED}, {rfm('all_purchases')} {shared.churn_rates('rfm')}"
)

STREAM_CHURN_ALERTS = f"""
WITH {LEDGER_AND_FEED},
days AS (
    SELECT DISTINCT customer_id, country, invoice_ts::DATE AS last_purchase_date,
           count(DISTINCT invoice) OVER (PARTITION BY customer_id, country ORDER BY invoice_ts::DATE) AS frequency
    FROM all_purchases
),
silences AS (
    SELECT *, last_purchase_date + 91 AS alert_date,
           lead(last_purchase_date) OVER (PARTITION BY customer_id, country ORDER BY last_purchase_date)
           AS returned_date
    FROM days
)
SELECT * FROM silences
WHERE frequency < 5 AND coalesce(returned_date, (SELECT max(last_purchase_date) FROM days)) >= alert_date"""

STREAM_CUSTOMER_SCORING = f"""
WITH {shared.CUSTOMERS}
SELECT c.customer_id, c.country, {shared.ENGAGEMENT_TIER} AS risk_tier, {shared.CHURN} AS churn_candidate,
       cluster_id
FROM customers c LEFT JOIN ({ASSIGN_NEAREST_CENTRE}) n
ON c.customer_id = n.customer_id AND c.country IS NOT DISTINCT FROM n.country"""
