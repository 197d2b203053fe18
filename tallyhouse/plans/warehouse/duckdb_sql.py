"""The warehouse jobs' results in plain DuckDB SQL. The tests compare both forms."""

from tallyhouse.plans.sales.duckdb_sql import SALES_LINES_ENRICHED
from tallyhouse.plans.sales.star import TABLES
from tallyhouse.sources.datasets import SCHEMAS

from tallyhouse.plans.sales import duckdb_sql as sales

# Every landed line after its file's header, cut at each comma.
LANDED_LINES_CTE = r"""
landed AS (
    SELECT *, string_split(line, ',') AS f
    FROM (SELECT folder, file_path, unnest(ls) AS line, generate_subscripts(ls, 1) AS line_no
          FROM (SELECT *, regexp_split_to_array(file_text, '\r?\n') AS ls FROM landing_files))
    WHERE line_no > 1 AND line <> '')"""

WAREHOUSE_VIEWS_PUBLISH = f"""
SELECT 'total_customers_by_country' AS view_name, country AS label, total_customers AS measure
FROM ({sales.CUSTOMERS_BY_COUNTRY})
UNION ALL SELECT 'total_customers_by_gender', * FROM ({sales.CUSTOMERS_BY_GENDER})
UNION ALL SELECT 'total_sold_items_by_country', * FROM ({sales.ITEMS_SOLD_BY_COUNTRY})
UNION ALL SELECT * FROM (
    SELECT 'total_products_by_category', * FROM ({sales.PRODUCTS_BY_CATEGORY})
    UNION ALL SELECT 'avg_cost_by_category', * FROM ({sales.AVG_COST_BY_CATEGORY})
    UNION ALL SELECT 'total_revenue_by_category', * FROM ({sales.REVENUE_BY_CATEGORY}))
WHERE category IS NOT NULL AND category <> 'n/a'"""

WAREHOUSE_KEY_VIOLATIONS = """
SELECT 'null_line_key' AS violation, order_number, product_key AS key_value, count(*) AS row_count
FROM fact_sales WHERE order_number IS NULL OR product_key IS NULL GROUP BY ALL
UNION ALL
SELECT 'duplicate_line_key', order_number, product_key, count(*) FROM fact_sales
WHERE order_number IS NOT NULL AND product_key IS NOT NULL GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'orphan_product', NULL, product_key, count(*)
FROM fact_sales ANTI JOIN dim_products USING (product_key)
WHERE product_key IS NOT NULL GROUP BY product_key
UNION ALL
SELECT 'orphan_customer', NULL, customer_key, count(*)
FROM fact_sales ANTI JOIN dim_customers USING (customer_key)
WHERE customer_key IS NOT NULL GROUP BY customer_key
UNION ALL
SELECT 'orphan_transaction_customer', NULL, customer_id, count(*)
FROM financial_transactions ANTI JOIN dim_customers USING (customer_id)
WHERE customer_id IS NOT NULL GROUP BY customer_id"""

PRODUCT_DIMENSION_BUILD = rf"""
WITH {LANDED_LINES_CTE},
tidy AS (SELECT folder, file_path, line_no, [nullif(trim(x, ' '), '') FOR x IN f] AS f FROM landed),
crm AS (
    SELECT f[2] AS source_key, f[3] AS product_name, f[5] AS code,
           try_cast(regexp_extract(f[1], '^[+-]?\d+$') AS BIGINT) AS product_id,
           try_cast(regexp_extract(f[4], '^[+-]?\d+$') AS INT) AS cost,
           try_cast(regexp_extract(f[6], '^\d\d\d\d-\d\d-\d\d$') AS DATE) AS start_date,
           replace(left(f[2], 5), '-', '_') AS category_id
    FROM tidy WHERE folder = 'crm' AND len(f) = 7 AND f[2] IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY source_key ORDER BY start_date DESC, product_id DESC, file_path, line_no) = 1),
erp AS (
    SELECT f[1] AS category_id, f[2] AS category, f[3] AS subcategory, f[4] AS maintenance
    FROM tidy WHERE folder = 'erp' AND len(f) = 4
    QUALIFY row_number() OVER (PARTITION BY category_id ORDER BY file_path, line_no) = 1)
SELECT row_number() OVER (ORDER BY source_key) AS product_key, source_key, product_id,
       source_key[7:] AS product_number, product_name, category_id, category, subcategory,
       maintenance, cost,
       CASE code WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road' ELSE coalesce(code, 'n/a') END
           AS product_line,
       start_date
FROM crm LEFT JOIN erp USING (category_id)"""

SALES_LINES_CLEANSE = """
SELECT *, CASE
    WHEN order_number IS NULL OR product_key IS NULL OR customer_key IS NULL OR order_date IS NULL
        OR sales_amount IS NULL OR quantity IS NULL OR price IS NULL THEN 'missing_value'
    WHEN customer_key NOT IN (SELECT customer_key FROM dim_customers) THEN 'unknown_customer'
    WHEN product_key NOT IN (SELECT product_key FROM dim_products) THEN 'unknown_product'
    WHEN shipping_date < order_date OR due_date < order_date THEN 'date_order'
    WHEN sales_amount <> quantity::BIGINT * price THEN 'amount_mismatch' END AS reason
FROM (SELECT *, count(*) AS copies FROM fact_sales GROUP BY ALL)"""

WAREHOUSE_BUCKETED_EXTRACT = SALES_LINES_ENRICHED

WAREHOUSE_COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS row_count,
           count(*) - count({name}) AS null_count,
           count(*) FILTER ({name}::VARCHAR IN ('', 'n/a')) AS placeholder_count,
           count(DISTINCT {name}) AS distinct_count,
           min({name})::VARCHAR AS min_value, max({name})::VARCHAR AS max_value,
           (SELECT {name}::VARCHAR FROM {table} GROUP BY {name}
            ORDER BY count({name}) DESC, {name} LIMIT 1) AS top_value,
           (SELECT coalesce(max(n), 0) FROM (SELECT count({name}) AS n FROM {table} GROUP BY {name}))
               AS top_count
    FROM {table}""" for table in TABLES for name in SCHEMAS[table].split()[::2])
