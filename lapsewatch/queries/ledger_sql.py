"""DuckDB SQL equivalents of the ledger queries."""

from lapsewatch.queries.shared_sql import (
    AMOUNT,
    WITHIN_FENCES,
    FILLED_COLUMNS,
    LINE_COLUMNS,
    HAS_POSITIVE_VALUES,
    IS_VALID,
    round_to_cents,
    cleaning,
)

CLEAN_TRANSACTIONS = f"WITH {cleaning()} SELECT * FROM clean"

REJECTED_LINES = f"""
WITH {cleaning()},
judged AS (
    SELECT *, CASE WHEN customer_id IS NULL THEN 'missing_customer'
                   WHEN NOT {HAS_POSITIVE_VALUES} THEN 'invalid_value'
                   WHEN row_number() OVER (PARTITION BY {LINE_COLUMNS}) > 1 THEN 'duplicate'
                   WHEN NOT {WITHIN_FENCES} THEN 'outlier' END AS reason
    FROM (SELECT {FILLED_COLUMNS} FROM invoice_lines)
)
SELECT * FROM judged WHERE reason IS NOT NULL"""

MISSING_VALUE_COUNTS = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) AS total_rows, count(*) - count({name}) AS null_rows,
               null_rows / nullif(total_rows, 0) AS null_share FROM invoice_lines"""
    for name in LINE_COLUMNS.split(", ")
)

DUPLICATE_COUNT = f"""
SELECT coalesce(sum(copies), 0)::BIGINT AS valid_rows, count(*) AS distinct_rows,
       valid_rows - distinct_rows AS duplicate_rows, count(*) FILTER (copies > 1) AS duplicated_groups,
       coalesce(max(copies), 0) AS max_copies
FROM (SELECT {FILLED_COLUMNS}, count(*) AS copies FROM invoice_lines WHERE {IS_VALID} GROUP BY ALL)"""

CLEANING_FUNNEL = f"""
WITH {cleaning()},
steps(step_no, step, rows_left) AS (
    SELECT 0, 'raw', count(*) FROM invoice_lines
    UNION ALL SELECT 1, 'missing_customer', count(customer_id) FROM invoice_lines
    UNION ALL SELECT 2, 'invalid_value', count(*) FROM invoice_lines WHERE {IS_VALID}
    UNION ALL SELECT 3, 'duplicate', count(*) FROM valid
    UNION ALL SELECT 4, 'outlier', count(*) FROM clean
)
SELECT *, coalesce(lag(rows_left) OVER (ORDER BY step_no) - rows_left, 0) AS rows_removed FROM steps"""

QUANTITY_FENCES = f"""
WITH {cleaning()}
SELECT (SELECT count(*) FROM valid) AS valid_lines, *,
       (SELECT count(*) FROM valid) - (SELECT count(*) FROM clean) AS outlier_lines
FROM fences"""

PREPROCESSING_SUMMARY = f"""
WITH {cleaning()}
SELECT (SELECT count(*) FROM invoice_lines) AS raw_rows, (SELECT count(*) FROM clean) AS clean_rows,
       count(*) AS typed_rows, count(DISTINCT (customer_id, country)) AS customer_rows,
       count(DISTINCT customer_id) AS customers, max(invoice_ts) AS reference_ts
FROM purchases"""

CLEANING_IMPACT_BY_COUNTRY = f"""
WITH {cleaning()},
staged AS (
    SELECT 'raw' AS stage, country, customer_id, NULL AS amount FROM invoice_lines
    UNION ALL
    SELECT CASE WHEN {WITHIN_FENCES} THEN 'clean' ELSE 'outlier' END, country, customer_id, {AMOUNT} FROM valid
)
SELECT country,
       count(*) FILTER (stage = 'raw') AS raw_lines, count(*) FILTER (stage = 'clean') AS clean_lines,
       count(DISTINCT customer_id) AS raw_customers,
       count(DISTINCT customer_id) FILTER (stage = 'clean') AS clean_customers,
       {round_to_cents("sum(amount) FILTER (stage = 'clean')")} AS clean_amount,
       {round_to_cents("sum(amount) FILTER (stage = 'outlier')")} AS outlier_amount
FROM staged GROUP BY country"""
