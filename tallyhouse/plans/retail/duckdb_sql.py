"""The shop reports in plain DuckDB SQL, without regard to scale. The tests compare both forms."""

_LINES = r"""
typed AS (
    SELECT line_no, order_id, product, string_split(purchase_address, ',') AS address,
           try_cast(regexp_extract(quantity_ordered, '^ *[+-]?\d+ *$') AS INT) AS quantity,
           try_cast(regexp_extract(price_each, '^[ \d.eE+-]+$') AS DOUBLE) AS number,
           CASE WHEN regexp_full_match(order_date, '\d\d/\d\d/\d\d \d\d:\d\d') THEN try_strptime(
               order_date[:6] || '20' || order_date[7:], '%m/%d/%Y %H:%M') END AS ordered_at
    FROM retail_lines
    WHERE file_name NOT LIKE '.%' AND coalesce(order_date, '') NOT LIKE 'Or%' AND coalesce(
        order_id, product, quantity_ordered, price_each, order_date, purchase_address) IS NOT NULL),
lines AS (
    SELECT line_no, order_id, product, quantity, if(isfinite(number), number, NULL) AS price_each,
           quantity * price_each AS sales, ordered_at, month(ordered_at)::INT AS order_month,
           hour(ordered_at)::INT AS order_hour, minute(ordered_at)::INT AS order_minute,
           trim(address[2], ' ') || '  (' || regexp_extract(address[3], '[^ ]+') || ')' AS city
    FROM typed),
sold AS (FROM lines WHERE order_id IS NOT NULL AND product IS NOT NULL)"""

_TOTALS = """
    coalesce(sum(sales), 0) AS total_sales, coalesce(sum(quantity), 0)::BIGINT AS total_quantity"""

RETAIL_MERGE_CLEAN = f"WITH {_LINES} SELECT * FROM lines"

RETAIL_MISSING_VALUE_AUDIT = """
SELECT *, (6 - list_count([order_id, product, quantity_ordered, price_each, order_date,
                           purchase_address]))::INT AS missing_fields
FROM retail_lines WHERE file_name NOT LIKE '.%' AND missing_fields > 0"""

RETAIL_SALES_BY_MONTH = f"""
WITH {_LINES} SELECT order_month, {_TOTALS} FROM lines WHERE order_month IS NOT NULL GROUP BY ALL"""

RETAIL_SALES_BY_CITY = f"""
WITH {_LINES} SELECT city, {_TOTALS} FROM lines WHERE city IS NOT NULL GROUP BY ALL"""

RETAIL_LINES_BY_HOUR = f"""
WITH {_LINES}
SELECT order_hour, count(*) AS order_lines FROM lines WHERE order_hour IS NOT NULL GROUP BY ALL"""

RETAIL_PRODUCT_VOLUME_PRICE = f"""
WITH {_LINES}
SELECT product, coalesce(sum(quantity), 0)::BIGINT AS total_quantity, avg(price_each) AS mean_price
FROM lines WHERE product IS NOT NULL GROUP BY ALL"""

RETAIL_PRICE_RESPONSE = f"""
WITH {_LINES}
SELECT product, count(*) AS order_lines,
       covar_pop(quantity, price_each) / nullif(var_pop(price_each), 0) AS slope,
       avg(quantity) - slope * avg(price_each) AS intercept
FROM lines WHERE product IS NOT NULL AND sales IS NOT NULL
GROUP BY product HAVING count(DISTINCT price_each) > 1"""

RETAIL_MULTI_LINE_ORDERS = f"""
WITH {_LINES} SELECT * FROM lines QUALIFY count(order_id) OVER (PARTITION BY order_id) > 1"""

RETAIL_ORDER_BASKETS = f"""
WITH {_LINES}
SELECT order_id, count(*) AS line_count, string_agg(product, ',' ORDER BY line_no) AS products
FROM sold GROUP BY ALL HAVING line_count > 1"""

RETAIL_BOUGHT_TOGETHER = f"""
WITH {_LINES},
pairs AS (
    SELECT a.product AS first_product, b.product AS second_product, count(*) AS pair_count
    FROM sold a JOIN sold b ON a.order_id = b.order_id AND a.line_no < b.line_no GROUP BY ALL)
SELECT row_number() OVER (ORDER BY pair_count DESC, first_product, second_product)::INT
           AS position, *
FROM pairs QUALIFY position <= 10"""

RETAIL_FREQUENT_PRODUCT_SETS = f"""
WITH RECURSIVE {_LINES},
contents AS (SELECT DISTINCT order_id, product FROM sold),
orders AS (SELECT count(DISTINCT order_id) AS total FROM contents),
found AS (
    SELECT order_id, [product] AS products FROM contents
    UNION ALL
    SELECT order_id, list_append(products, product)
    FROM found JOIN contents USING (order_id) WHERE product > products[-1]
    QUALIFY count(*) OVER (PARTITION BY products, product)
        >= (SELECT greatest(3, total / 1000) FROM orders))
SELECT products, len(products)::INT AS set_size, count(*) AS baskets,
       count(*) / (SELECT total FROM orders) AS support
FROM found WHERE len(products) > 1 GROUP BY products"""
