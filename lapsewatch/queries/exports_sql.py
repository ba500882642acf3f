"""DuckDB reference SQL for the export queries."""

from collections.abc import Callable

from lapsewatch.queries.shared_sql import FILLED_COLUMNS, cleaning, rfm, risk_profiles

_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'
_SPLIT_FIELDS_TEMPLATE = f"""
    CASE WHEN regexp_full_match(',' || {{0}}, '(,({_FIELD_PATTERN}))+')
         THEN [CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
               FOR f IN regexp_extract_all(',' || {{0}}, ',({_FIELD_PATTERN})', 1)]
         ELSE [] END"""


def _parse_integer(field: str, data_type: str) -> str:
    cast_expr = f"try_cast(split_part({field}, '.', 1) AS {data_type})"
    return rf"if(regexp_full_match({field}, '-?\d+(\.0+)?'), {cast_expr}, NULL)"


def _parse_decimal(field: str) -> str:
    cast_expr = f"try_cast({field} AS DOUBLE)"
    return rf"if(regexp_full_match({field}, '-?\d+(\.\d+)?') AND isfinite({cast_expr}), {cast_expr}, NULL)"


_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d"


def _parse_fixed_timestamp(field: str) -> str:
    return f"if(regexp_full_match({field}, '{_DATE_PATTERN} {_TIME_PATTERN}'), try_cast({field} AS TIMESTAMP), NULL)"


def _parse_flexible_timestamp(
    field: str, time_pattern: str = rf"{_TIME_PATTERN}(\.\d+)?"
) -> str:
    offset_pattern = r"(Z|[+-]\d\d:\d\d)"
    local_ts_expr = (
        f"try_cast(regexp_replace({field}, '{offset_pattern}$', '') AS TIMESTAMP)"
    )
    return f"if(regexp_full_match({field}, '{_DATE_PATTERN}([ T]{time_pattern}{offset_pattern}?)?'), {local_ts_expr}, NULL)"


def iso_time(field: str) -> str:
    return _parse_flexible_timestamp(
        field, r"([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?"
    )


# CTEs: ``invoice_text`` has every line with its parsed values; ``invoice_records`` excludes header and blank lines.
INVOICE_RECORDS = f"""
invoice_fields AS (
    SELECT *, line_text = '' OR line_text LIKE 'Invoice,%' AS skipped, {_SPLIT_FIELDS_TEMPLATE.format("line_text")} AS fields,
           len(fields) IN (8, 9) AS well_formed, if(well_formed, fields, []) AS f
    FROM invoice_csv
),
invoice_text AS (
    SELECT skipped, file_name, line_no, well_formed,
           nullif(f[1], '') AS invoice, nullif(f[2], '') AS stock_code, nullif(f[3], '') AS description,
           {_parse_integer("f[4]", "INT")} AS quantity, {_parse_fixed_timestamp("f[5]")} AS invoice_ts, {_parse_decimal("f[6]")} AS price,
           {_parse_integer("f[7]", "BIGINT")} AS customer_id, nullif(f[8], '') AS country
    FROM invoice_fields
),
invoice_records AS (SELECT * EXCLUDE (skipped) FROM invoice_text WHERE NOT skipped)"""

HAS_REQUIRED_RFM_VALUES = "(quantity IS NOT NULL AND price IS NOT NULL AND customer_id IS NOT NULL AND invoice_ts IS NOT NULL)"

READ_INVOICE_FILES = f"WITH {INVOICE_RECORDS} SELECT * FROM invoice_records"

TYPE_INVOICE_LINES = f"""
WITH {INVOICE_RECORDS}
SELECT invoice, quantity, invoice_ts, price, customer_id, country, quantity * price AS total_amount
FROM invoice_records WHERE {HAS_REQUIRED_RFM_VALUES}"""

INVOICE_FILES_TO_RFM = (
    f"WITH {INVOICE_RECORDS}, {cleaning('invoice_records')}, {rfm()} SELECT * FROM rfm"
)


def _lines_with_header(table: str) -> str:
    return f"""
    SELECT '{table}' AS source, file_name, line_no, line_text NOT IN ('', first_line) AS is_record,
           {_SPLIT_FIELDS_TEMPLATE.format("line_text")} AS fields, {_SPLIT_FIELDS_TEMPLATE.format("first_line")} AS headings
    FROM (SELECT *, arg_min(line_text, line_no) OVER (PARTITION BY file_name) AS first_line FROM {table})"""


_CUSTOMER_RECORDS = (
    f"customer_records AS (FROM ({_lines_with_header('customer_csv')}) WHERE is_record)"
)


def _field_by_header(column_name: str) -> str:
    return f"fields[list_position(headings, '{column_name}')]"


def select_customers_by_header(parse_timestamp: Callable[[str], str]) -> str:
    return f"""
WITH {_CUSTOMER_RECORDS}
SELECT file_name, line_no,
       {_parse_integer(_field_by_header("CustomerID"), "BIGINT")} AS customer_id,
       nullif({_field_by_header("Country")}, '') AS country,
       {_parse_integer(_field_by_header("RecencyDays"), "INT")} AS recency_days,
       {_parse_integer(_field_by_header("Frequency"), "BIGINT")} AS frequency,
       {_parse_decimal(_field_by_header("Monetary"))} AS monetary,
       {parse_timestamp(_field_by_header("LastPurchaseTS"))} AS last_purchase_ts,
       {_parse_integer(_field_by_header("DayOfWeek"), "INT")} AS day_of_week,
       {_parse_integer(_field_by_header("is_weekend"), "INT")} AS is_weekend
FROM customer_records WHERE len(fields) = len(headings)"""


READ_CUSTOMERS_BY_NAME = select_customers_by_header(_parse_flexible_timestamp)

_POSITIONAL_CTES = f"""{_CUSTOMER_RECORDS},
typed AS (
    SELECT file_name, line_no, len(fields) AS field_count,
           {_parse_integer("fields[1]", "BIGINT")} AS customer_id,
           nullif(fields[2], '') AS country,
           {_parse_integer("fields[4]", "INT")} AS recency_days,
           {_parse_integer("fields[5]", "BIGINT")} AS frequency,
           {_parse_decimal("fields[6]")} AS monetary,
           {_parse_integer("fields[8]", "INT")} AS purchase_hour,
           {_parse_integer("fields[9]", "INT")} AS purchase_month,
           {_parse_integer("fields[11]", "INT")} AS is_weekend
    FROM customer_records
),
judged AS (
    SELECT file_name, line_no,
           CASE WHEN field_count <> 13 THEN 'wrong_field_count'
                WHEN monetary + customer_id + recency_days + frequency + purchase_hour + purchase_month
                     + is_weekend IS NULL THEN 'bad_number'
                ELSE 'ok' END AS status,
           * EXCLUDE (file_name, line_no, field_count)
    FROM typed
),
accepted AS (SELECT * FROM judged WHERE status = 'ok')"""

READ_CUSTOMERS_BY_POSITION = f"""
WITH {_POSITIONAL_CTES}
SELECT * FROM accepted UNION ALL BY NAME SELECT file_name, line_no, status FROM judged WHERE status <> 'ok'"""

CHURN_ANALYSIS = f"WITH {_POSITIONAL_CTES} {risk_profiles('accepted')}"

CLEAN_INVOICE_EXPORTS = f"""
WITH bound AS (
    SELECT nullif({_field_by_header("Invoice")}, '') AS invoice, nullif({_field_by_header("StockCode")}, '') AS stock_code,
           nullif({_field_by_header("Description")}, '') AS description, {_parse_integer(_field_by_header("Quantity"), "INT")} AS quantity,
           {_parse_fixed_timestamp(_field_by_header("InvoiceDate"))} AS invoice_ts, {_parse_decimal(_field_by_header("Price"))} AS price,
           {_parse_integer(_field_by_header("Customer ID"), "BIGINT")} AS customer_id, nullif({_field_by_header("Country")}, '') AS country,
           if(headings[9] = '', nullif(fields[9], ''), NULL) AS _c8
    FROM ({_lines_with_header("invoice_csv")}) WHERE is_record AND len(fields) = len(headings)
), {cleaning("bound", f"{FILLED_COLUMNS}, _c8")}
SELECT * FROM clean"""

_EXPORT_RECORDS_CTES = f"""
headed AS ({_lines_with_header("invoice_csv")} UNION ALL {_lines_with_header("customer_csv")}),
records AS (FROM headed WHERE is_record AND len(fields) = len(headings))"""

INFER_EXPORT_SCHEMA = rf"""
WITH {_EXPORT_RECORDS_CTES},
named AS (
    SELECT source, file_name, unnest(range(len(headings)))::INT AS column_no, unnest(headings) AS heading
    FROM (SELECT DISTINCT source, file_name, headings FROM headed)
),
judged AS (
    SELECT *, regexp_full_match(value, '[+-]?\d+') AS digits,
           regexp_full_match(value, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AS number,
           {iso_time("value")} IS NOT NULL AS moment, lower(value) IN ('true', 'false') AS flag
    FROM (SELECT source, file_name, unnest(range(len(fields))) AS column_no, nullif(unnest(fields), '') AS value
          FROM records)
)
SELECT source, file_name, named.column_no, if(heading = '', '_c' || named.column_no, heading) AS column_name,
       CASE WHEN count(value) = 0 THEN 'string'
            WHEN count(value) = count(try_cast(value AS INT)) FILTER (digits) THEN 'int'
            WHEN count(value) = count(try_cast(value AS BIGINT)) FILTER (digits) THEN 'bigint'
            WHEN bool_and(number) THEN 'double'
            WHEN count(value) = count(*) FILTER (moment AND length(value) = 10) THEN 'date'
            WHEN count(value) = count(*) FILTER (moment) THEN 'timestamp'
            WHEN bool_and(flag) THEN 'boolean' ELSE 'string' END AS inferred_type,
       count(judged.column_no) - count(value) AS empty_values, count(value) AS filled_values,
       count(*) FILTER (NOT (number OR moment OR flag)) AS text_values
FROM named LEFT JOIN judged USING (source, file_name, column_no)
GROUP BY source, file_name, named.column_no, heading"""

PARSE_EXPORT_TIMES = rf"""
WITH {_EXPORT_RECORDS_CTES},
times AS (
    SELECT source, file_name, line_no, [h IN ('InvoiceDate', 'LastPurchaseTS') FOR h IN headings] AS is_time,
           nullif(fields[list_position(is_time, true)], '') AS time_text,
           {_parse_fixed_timestamp("time_text")} AS house, {iso_time("time_text")} AS iso,
           if(regexp_full_match(time_text, '\d+/\d+/\d{{4}} \d+:\d\d'),
              try_strptime(time_text, '%m/%d/%Y %H:%M'), NULL) AS us
    FROM records
)
SELECT source, file_name, line_no, time_text,
       CASE WHEN house IS NOT NULL THEN 'yyyy-MM-dd HH:mm:ss' WHEN us IS NOT NULL THEN 'M/d/yyyy H:mm'
            WHEN iso IS NOT NULL THEN 'fallback' WHEN time_text IS NULL THEN 'missing' ELSE 'unreadable' END AS layout,
       coalesce(house, us, iso) AS parsed_ts
FROM times"""
