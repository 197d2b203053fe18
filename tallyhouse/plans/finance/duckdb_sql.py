"""The finance jobs' results in plain DuckDB SQL. The tests compare both forms."""

from tallyhouse.plans.warehouse.duckdb_sql import LANDED_LINES_CTE

_RATES = """
bodies AS MATERIALIZED (FROM rate_responses WHERE json_valid(response_body)),
entries AS (
    SELECT response_no, response_body ->> 'base' AS base, e.key AS code, requested_date,
           try_cast(e.value ->> '$' AS DOUBLE) AS units
    FROM bodies, json_each(response_body, '$.rates') e
    WHERE json_type(response_body, '$.base') = 'VARCHAR'
      AND json_type(response_body, '$.rates') = 'OBJECT'
    QUALIFY e.id = max(e.id) OVER (PARTITION BY response_no, e.key)),
quotes AS (
    SELECT *, CASE WHEN length(base) > 10 OR length(code) > 10 THEN 'code_too_long'
                   WHEN units = 0 THEN 'zero_rate' END AS reason
    FROM entries WHERE base <> '' AND isfinite(units)),
rates AS (
    SELECT response_no, code AS from_currency, base AS to_currency, 1 / units AS exchange_rate,
           requested_date AS effective_date
    FROM quotes WHERE reason IS NULL)"""

_AT_DAILY_RATES = f"""{_RATES},
rated AS (
    SELECT t.*, r.exchange_rate IS NULL AS unrated, coalesce(r.exchange_rate, 1) AS rate
    FROM financial_transactions t
    LEFT JOIN rates r ON from_currency = currency AND effective_date = transaction_date
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY response_no) = 1)"""

_VALIDATED_LINES = rf"""{LANDED_LINES_CTE},
checked AS (
    SELECT *, CASE
        WHEN len(f) <> 4 THEN 'field_count'
        WHEN folder = 'rates' THEN if(isfinite(try_cast(f[3] AS DOUBLE)), NULL, 'bad_rate')
        WHEN NOT regexp_full_match(f[1], '\d{{1,18}}') THEN 'bad_supplier_id'
        WHEN length(f[2]) > 50 THEN 'supplier_name_too_long'
        WHEN length(f[3]) > 50 THEN 'contact_name_too_long'
        WHEN length(f[4]) > 25 THEN 'phone_too_long' END AS reason
    FROM landed WHERE folder IN ('suppliers', 'rates')),
suppliers AS (
    SELECT file_path, line_no, try_cast(f[1] AS BIGINT) AS supplier_id, f[2] AS supplier_name,
           f[3] AS contact_name, f[4] AS phone
    FROM checked WHERE folder = 'suppliers' AND reason IS NULL)"""

_AT_SHEET_RATES = r"""
rated AS (
    SELECT t.*, coalesce(try_cast(f[3] AS DOUBLE), 1) AS rate
    FROM financial_transactions t
    LEFT JOIN (FROM checked WHERE folder = 'rates' AND reason IS NULL) ON f[1] = currency
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY try_cast(regexp_extract(f[4], '^\d{4}-\d\d-\d\d$') AS DATE) DESC NULLS LAST,
                 file_path, line_no) = 1)"""

_ENRICHED = """
SELECT transaction_id, customer_id, t.supplier_name, transaction_date, amount, currency,
       concat(first_name, ' ', last_name) AS customer_name, email AS customer_email,
       c.phone AS customer_phone, rate AS exchange_rate, amount::DOUBLE * rate AS amount_usd,
       contact_name AS supplier_contact_name, s.phone AS supplier_phone
FROM rated t JOIN dim_customers c USING (customer_id)
LEFT JOIN suppliers s ON lower(s.supplier_name) = lower(t.supplier_name)
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY file_path, line_no) = 1"""

RATE_REQUEST_DATES = """
SELECT DISTINCT strftime(transaction_date, '%Y-%m-%d') AS request_date
FROM financial_transactions WHERE transaction_date IS NOT NULL"""

RATE_DATES_OUTSTANDING = f"""
WITH {_RATES}
SELECT * FROM ({RATE_REQUEST_DATES})
WHERE request_date::DATE NOT IN (SELECT effective_date FROM rates)"""

EXCHANGE_RATES_LOAD = f"WITH {_RATES} SELECT * FROM rates"

EXCHANGE_RATE_REJECTS = f"""
WITH {_RATES}
SELECT response_no, base AS from_currency, code AS to_currency, units AS exchange_rate,
       requested_date AS effective_date, reason
FROM quotes WHERE reason IS NOT NULL"""

SUPPLIERS_LOAD = f"WITH {_VALIDATED_LINES} SELECT * FROM suppliers"

FINANCE_FILE_REJECTS = f"""
WITH {_VALIDATED_LINES}
SELECT folder, file_path, line_no, line, reason FROM checked WHERE reason IS NOT NULL"""

FINANCE_WAREHOUSE_LOAD = f"""
WITH {_VALIDATED_LINES}, {_AT_DAILY_RATES} SELECT * EXCLUDE (exchange_rate) FROM ({_ENRICHED})"""

MISSING_SUPPLIER_REPORT = f"""
WITH {_VALIDATED_LINES}, {_AT_DAILY_RATES}
SELECT * FROM ({_ENRICHED}) WHERE supplier_contact_name IS NULL"""

FINANCE_SHEET_RATES_LOAD = f"""
WITH {_VALIDATED_LINES}, {_AT_SHEET_RATES} SELECT * EXCLUDE (exchange_rate) FROM ({_ENRICHED})"""

RATE_COVERAGE_GAPS = f"""
WITH {_AT_DAILY_RATES}
SELECT currency, date_trunc('month', transaction_date)::DATE AS month_start,
       count(*) AS transactions, count(*) FILTER (unrated) AS unrated_transactions,
       (sum(amount) FILTER (unrated))::DECIMAL(20, 2) AS unrated_amount
FROM rated WHERE currency IS DISTINCT FROM 'USD' GROUP BY ALL HAVING bool_or(unrated)"""

SUPPLIER_MONTHLY_SPEND = f"""
WITH {_AT_DAILY_RATES},
months AS (
    SELECT lower(supplier_name) AS supplier,
           date_trunc('month', transaction_date)::DATE AS month_start, count(*) AS transactions,
           count(DISTINCT customer_id) AS customers, sum(amount::DOUBLE * rate) AS spend_usd
    FROM rated SEMI JOIN dim_customers USING (customer_id)
    WHERE supplier_name IS NOT NULL AND transaction_date IS NOT NULL GROUP BY ALL)
SELECT *, sum(spend_usd) OVER (PARTITION BY supplier ORDER BY month_start) AS running_spend_usd
FROM months"""

TRANSACTIONS_STREAM_DAILY_USD = f"""
WITH {_AT_DAILY_RATES}
SELECT transaction_date, currency, count(*) AS transactions, count(*) FILTER (unrated) AS defaulted,
       sum(amount)::DECIMAL(20, 2) AS total_amount, sum(amount::DOUBLE * rate) AS total_usd
FROM rated GROUP BY ALL"""
