"""DuckDB SQL equivalents of the individual pipeline steps."""

from lapsewatch.queries import (
    customers_sql,
    exports_sql,
    ledger_sql,
    risk_sql,
    segments_sql,
)
from lapsewatch.queries.shared_sql import (
    CUSTOMERS,
    FILLED_COLUMNS,
    MEASURES,
    HAS_POSITIVE_VALUES,
    cleaning,
    rfm,
)

_RFM_COLUMNS = "invoice, quantity, invoice_ts, price, customer_id, country"

FILL_MISSING = f"SELECT {FILLED_COLUMNS} FROM invoice_lines"
DROP_MISSING = f"{FILL_MISSING} WHERE customer_id IS NOT NULL"
KEEP_POSITIVE = f"{DROP_MISSING} AND {HAS_POSITIVE_VALUES}"
DROP_DUPLICATE_ROWS = f"SELECT DISTINCT * FROM ({KEEP_POSITIVE})"
DROP_IQR_OUTLIERS = ledger_sql.CLEAN_TRANSACTIONS
SELECT_RFM_COLUMNS = f"WITH {cleaning()} SELECT {_RFM_COLUMNS} FROM clean"
TYPE_TRANSACTIONS = f"WITH {cleaning()} SELECT {_RFM_COLUMNS}, quantity * price AS total_amount FROM purchases"
REFERENCE_DATE = (
    f"WITH {cleaning()} SELECT max(invoice_ts) AS reference_ts FROM purchases"
)

STAGE_SUMMARY = f"""
WITH {cleaning()}, {rfm()}
SELECT 'raw' AS stage, count(*) AS row_count, 8 AS column_count FROM invoice_lines
UNION ALL SELECT 'clean', count(*), 8 FROM clean
UNION ALL SELECT 'typed', count(*), 7 FROM purchases
UNION ALL SELECT 'rfm', count(*), 6 FROM rfm"""

NORMALIZE_RFM_TYPES = f"SELECT {MEASURES}, last_purchase_ts FROM ({exports_sql.select_customers_by_header(exports_sql.iso_time)})"
PROJECT_CUSTOMERS = f"WITH {CUSTOMERS} SELECT {MEASURES} FROM customers"
PREVIEW = f"{PROJECT_CUSTOMERS} ORDER BY customer_id, country LIMIT 10"
CHURN_CANDIDATES = risk_sql.CHURN_CANDIDATES
ENGAGEMENT_TIER = f"SELECT * EXCLUDE (risk_score) FROM ({risk_sql.RISK_SCORES})"
RISK_PROFILES = risk_sql.EXPORT_RISK_PROFILES

INDEX_CATEGORY = f"SELECT {MEASURES}, last_purchase_ts, country_index FROM ({customers_sql.STANDARDIZE_FEATURES})"
ASSEMBLE_FEATURES = (
    f"SELECT customer_id, country, features FROM ({customers_sql.STANDARDIZE_FEATURES})"
)

CLUSTERING_INPUT = segments_sql.CLUSTERING_INPUT
CLUSTER_SIZES = f"SELECT cluster_id, customers FROM ({segments_sql.CLUSTER_PROFILES})"
