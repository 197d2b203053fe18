"""The sales reports in plain DuckDB SQL, without regard to scale. The tests compare both forms."""

# Every order line beside whatever its dimensions know.
_LINES = """
lines AS (
    SELECT f.*, c.customer_key AS known_customer, p.product_key AS known_product,
           c.* EXCLUDE (customer_key), p.* EXCLUDE (product_key)
    FROM fact_sales f
    LEFT JOIN dim_customers c USING (customer_key)
    LEFT JOIN dim_products p USING (product_key)),
dated AS (FROM lines WHERE order_date IS NOT NULL)"""

_AGE_GROUP = """
    CASE WHEN age < 20 THEN 'Under 20'
         WHEN age < 50 THEN printf('%d0-%d9', age // 10, age // 10)
         ELSE '50 and above' END"""

_SEGMENT = """
    CASE WHEN lifespan IS NULL OR lifespan < 12 OR total_sales IS NULL THEN 'New'
         ELSE if(total_sales > 5000, 'VIP', 'Regular') END"""

_BUYERS = f"""
buyers AS (
    SELECT known_customer AS buyer, {_AGE_GROUP} AS age_group
    FROM (SELECT DISTINCT known_customer, 2025 - year(birthdate) AS age FROM dated))"""

WAREHOUSE_OVERVIEW = """
SELECT min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       date_diff('month', first_order_date, last_order_date)::INT AS order_range_months,
       sum(sales_amount)::BIGINT AS total_sales, sum(quantity)::BIGINT AS total_quantity,
       (sum(price) // nullif(count(price), 0))::BIGINT AS avg_price,
       count(order_number) AS order_lines, count(DISTINCT order_number) AS total_orders,
       count(DISTINCT customer_key) AS ordering_customers,
       (SELECT count(product_name) FROM dim_products) AS total_products,
       (SELECT count(*) FROM dim_customers) AS total_customers,
       (SELECT min(birthdate) FROM dim_customers) AS oldest_birthdate,
       (SELECT max(birthdate) FROM dim_customers) AS youngest_birthdate,
       (SELECT max(2025 - year(birthdate))::INT FROM dim_customers) AS oldest_age,
       (SELECT min(2025 - year(birthdate))::INT FROM dim_customers) AS youngest_age
FROM fact_sales"""

DIMENSION_MEMBERS = """
SELECT 'country' AS list_name, row_number() OVER (ORDER BY country NULLS FIRST) AS position, country
FROM (SELECT DISTINCT country FROM dim_customers)
UNION ALL BY NAME
SELECT 'product' AS list_name, row_number() OVER (
    ORDER BY category NULLS FIRST, subcategory NULLS FIRST, product_name NULLS FIRST) AS position, *
FROM (SELECT DISTINCT category, subcategory, product_name FROM dim_products)"""

SALES_LINES_ENRICHED = f"""
WITH {_LINES}
SELECT order_number, order_date, customer_key, country, gender, product_key, product_name,
       category, subcategory, sales_amount, quantity
FROM lines WHERE known_customer IS NOT NULL"""

MAINTENANCE_PRODUCT_BUYERS = f"""
WITH {_LINES}
SELECT DISTINCT customer_key, customer_number, country, email
FROM lines WHERE known_customer IS NOT NULL AND maintenance = 'Yes'"""

KEY_METRICS = f"""
SELECT unnest(['Total Sales', 'Total Quantity', 'Average Price', 'Total Orders', 'Total Products',
               'Total Customers']) AS measure_name,
       unnest([total_sales, total_quantity, avg_price, total_orders,
               (SELECT count(DISTINCT product_name) FROM dim_products),
               total_customers]) AS measure_value
FROM ({WAREHOUSE_OVERVIEW})"""

CUSTOMERS_BY_COUNTRY = (
    "SELECT country, count(*) AS total_customers FROM dim_customers GROUP BY ALL"
)

CUSTOMERS_BY_GENDER = (
    "SELECT gender, count(*) AS total_customers FROM dim_customers GROUP BY ALL"
)

PRODUCTS_BY_CATEGORY = (
    "SELECT category, count(*) AS total_products FROM dim_products GROUP BY ALL"
)

AVG_COST_BY_CATEGORY = """
SELECT category, trunc(avg(cost))::BIGINT AS avg_cost FROM dim_products GROUP BY ALL"""

REVENUE_BY_CATEGORY = f"""
WITH {_LINES} SELECT category, sum(sales_amount)::BIGINT AS total_revenue FROM lines GROUP BY ALL"""

ITEMS_SOLD_BY_COUNTRY = f"""
WITH {_LINES} SELECT country, sum(quantity)::BIGINT AS total_sold_items FROM lines GROUP BY ALL"""

REVENUE_BY_CUSTOMER = f"""
WITH {_LINES}
SELECT known_customer AS customer_key, first_name, last_name,
       sum(sales_amount)::BIGINT AS total_revenue
FROM lines GROUP BY ALL"""

CATEGORY_SHARE = f"""
SELECT category, total_revenue AS total_sales,
       (sum(total_revenue) OVER ())::BIGINT AS overall_sales,
       sign(total_sales) * sign(overall_sales) * ((20000 * abs(total_sales) + abs(overall_sales))
           // nullif(2 * abs(overall_sales), 0)) / 100 AS percentage_of_total
FROM ({REVENUE_BY_CATEGORY})"""

_NAME_REVENUE = f"""
WITH {_LINES}
SELECT product_name, sum(sales_amount)::BIGINT AS total_revenue FROM lines GROUP BY ALL"""

TOP_PRODUCTS = f"""
SELECT row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, product_name NULLS FIRST)::INT
           AS position, *,
       rank() OVER (ORDER BY total_revenue DESC NULLS LAST)::INT AS revenue_rank
FROM ({_NAME_REVENUE}) QUALIFY revenue_rank <= 5"""

BOTTOM_PRODUCTS = f"""
SELECT row_number() OVER (ORDER BY total_revenue NULLS FIRST, product_name NULLS FIRST)::INT
           AS position, *
FROM ({_NAME_REVENUE}) QUALIFY position <= 5"""

TOP_CUSTOMERS = f"""
SELECT row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, customer_key NULLS FIRST)::INT
           AS position, *
FROM ({REVENUE_BY_CUSTOMER}) QUALIFY position <= 10"""

FEWEST_ORDER_CUSTOMERS = f"""
WITH {_LINES},
counted AS (
    SELECT known_customer AS customer_key, first_name, last_name,
           count(DISTINCT order_number) AS total_orders
    FROM lines GROUP BY ALL)
SELECT row_number() OVER (ORDER BY total_orders, customer_key NULLS FIRST)::INT AS position, *
FROM counted QUALIFY position <= 3"""

MONTHLY_SALES_TREND = """
SELECT date_trunc('month', order_date)::DATE AS month_start, year(order_date)::INT AS order_year,
       month(order_date)::INT AS order_month, strftime(order_date, '%Y-%b') AS month_label,
       sum(sales_amount)::BIGINT AS total_sales, count(DISTINCT customer_key) AS total_customers,
       sum(quantity)::BIGINT AS total_quantity
FROM fact_sales WHERE order_date IS NOT NULL GROUP BY ALL"""

CUMULATIVE_SALES = """
WITH years AS (
    SELECT date_trunc('year', order_date)::DATE AS year_start,
           sum(sales_amount)::BIGINT AS total_sales, trunc(avg(price))::BIGINT AS avg_price
    FROM fact_sales WHERE order_date IS NOT NULL GROUP BY ALL)
SELECT *, (sum(total_sales) OVER so_far)::BIGINT AS running_total_sales,
       trunc(avg(avg_price) OVER so_far)::BIGINT AS moving_average_price
FROM years WINDOW so_far AS (ORDER BY year_start)"""

PRODUCT_YEAR_OVER_YEAR = f"""
WITH {_LINES},
years AS (
    SELECT year(order_date)::INT AS order_year, product_name,
           sum(sales_amount)::BIGINT AS current_sales
    FROM dated GROUP BY ALL)
SELECT *, trunc(avg(current_sales) OVER (PARTITION BY product_name))::BIGINT AS avg_sales,
       current_sales - avg_sales AS diff_avg,
       ['Below Avg', 'Avg', 'Above Avg'][2 + coalesce(sign(diff_avg), 0)] AS avg_change,
       lag(current_sales) OVER in_turn AS py_sales, current_sales - py_sales AS diff_py,
       ['Decrease', 'No Change', 'Increase'][2 + coalesce(sign(diff_py), 0)] AS py_change
FROM years WINDOW in_turn AS (PARTITION BY product_name ORDER BY order_year)"""

QUARTER_TOP_PRODUCTS = f"""
WITH {_LINES},
months AS (
    SELECT quarter(order_date)::INT AS order_quarter, month(order_date)::INT AS order_month,
           product_name, sum(quantity)::BIGINT AS month_quantity
    FROM dated GROUP BY ALL),
summed AS (
    SELECT *, (sum(month_quantity) OVER its_months)::BIGINT AS product_quarter_quantity,
           (sum(month_quantity) OVER its_quarter)::BIGINT AS quarter_quantity,
           dense_rank() OVER (its_quarter ORDER BY month_quantity DESC)::INT AS product_rank
    FROM months
    WINDOW its_months AS (PARTITION BY order_quarter, product_name),
           its_quarter AS (PARTITION BY order_quarter))
SELECT *, dense_rank() OVER (ORDER BY quarter_quantity DESC)::INT AS quarter_rank
FROM summed WHERE product_rank <= 3"""

PRODUCT_SALES_BY_YEAR = f"""
WITH {_LINES},
years AS (
    SELECT year(order_date)::INT AS order_year, product_key, product_name,
           sum(sales_amount)::BIGINT AS yearly_sales,
           (sum(yearly_sales) OVER (PARTITION BY product_name))::BIGINT AS total_sales
    FROM dated GROUP BY 1, 2, 3)
SELECT *, dense_rank() OVER (ORDER BY total_sales DESC NULLS LAST) AS sales_rank FROM years"""

CATEGORY_SALES_BY_YEAR = f"""
WITH {_LINES},
years AS (
    SELECT year(order_date)::INT AS order_year, category, sum(sales_amount)::BIGINT AS yearly_sales,
           (sum(yearly_sales) OVER (PARTITION BY category))::BIGINT AS total_sales
    FROM dated WHERE category IS NOT NULL GROUP BY 1, 2)
SELECT *, dense_rank() OVER (ORDER BY total_sales DESC NULLS LAST) AS sales_rank FROM years"""

CUSTOMER_REPORT = f"""
WITH {_LINES},
history AS (
    SELECT known_customer AS customer_key, customer_number,
           concat(first_name, ' ', last_name) AS customer_name,
           (2025 - year(birthdate))::INT AS age, max(order_date) AS last_order_date,
           count(DISTINCT order_number) AS total_orders, sum(sales_amount)::BIGINT AS total_sales,
           sum(quantity)::BIGINT AS total_quantity, count(DISTINCT product_key) AS total_products,
           date_diff('month', min(order_date), max(order_date))::INT AS lifespan
    FROM dated GROUP BY ALL)
SELECT customer_key, customer_number, customer_name, age, {_AGE_GROUP} AS age_group,
       {_SEGMENT} AS customer_segment, last_order_date,
       date_diff('month', last_order_date, DATE '2025-01-01')::INT AS recency,
       total_orders, total_sales, total_quantity, total_products, lifespan,
       if(total_sales = 0, 0, total_sales // nullif(total_orders, 0)) AS avg_order_value,
       if(lifespan = 0, total_sales, total_sales // nullif(lifespan, 0)) AS avg_monthly_spend
FROM history"""

CUSTOMER_SEGMENTS = f"""
WITH {_LINES},
history AS (
    SELECT known_customer, sum(sales_amount) AS total_sales,
           date_diff('month', min(order_date), max(order_date)) AS lifespan
    FROM lines GROUP BY ALL)
SELECT {_SEGMENT} AS customer_segment, count(known_customer) AS total_customers
FROM history GROUP BY ALL"""

CUSTOMER_NAME_FIELDS = """
SELECT customer_key, strlen(first_name)::INT AS name_bytes,
       upper(replace(first_name, 'ß', 'ss')) AS upper_name, lower(first_name) AS lower_name,
       trim(first_name, ' ') AS trimmed_name, left(first_name, 4) AS first_four,
       right(first_name, 4) AS last_four, replace(first_name, 'a', 'z') AS replaced_name,
       instr(replace(first_name, 'A', 'a'), 'a')::INT AS a_position,
       a_position = 1 AS starts_with_a, starts_with_a AND length(first_name) = 3 AS three_letter_a,
       first_name || ' ' || last_name AS full_name, strftime(birthdate, '%Y') AS birth_year
FROM dim_customers"""

PRODUCT_REPORT = f"""
WITH {_LINES},
history AS (
    SELECT known_product AS product_key, product_name, category, subcategory, cost,
           max(order_date) AS last_sale_date,
           date_diff('month', max(order_date), DATE '2025-01-01')::INT AS recency_in_months,
           ['Low-Performer', 'Mid-Range', 'High-Performer'][1 + coalesce(
               (sum(sales_amount) >= 10000)::INT + (sum(sales_amount) > 50000)::INT, 0)]
               AS product_segment,
           date_diff('month', min(order_date), max(order_date))::INT AS lifespan,
           count(DISTINCT order_number) AS total_orders, sum(sales_amount)::BIGINT AS total_sales,
           sum(quantity)::BIGINT AS total_quantity, count(DISTINCT customer_key) AS total_customers,
           round(avg(sales_amount / nullif(quantity, 0))::DECIMAL(28, 10), 1)::DOUBLE
               AS avg_selling_price
    FROM dated GROUP BY ALL)
SELECT *, if(total_orders = 0, 0, total_sales // nullif(total_orders, 0)) AS avg_order_revenue,
       if(lifespan = 0, total_sales, total_sales // nullif(lifespan, 0)) AS avg_monthly_revenue
FROM history"""

PRODUCT_COST_SEGMENTS = """
SELECT CASE WHEN cost IS NULL OR cost > 1000 THEN 'Above 1000' WHEN cost > 500 THEN '500-1000'
            WHEN cost >= 100 THEN '100-500' ELSE 'Below 100' END AS cost_range,
       count(*) AS total_products
FROM dim_products GROUP BY ALL"""

AGE_GROUP_SPENDING = f"""
WITH {_LINES}, {_BUYERS}
SELECT age_group, sum(sales_amount)::BIGINT AS total_sales, count(*) AS total_orders,
       trunc(avg(sales_amount))::BIGINT AS average_order_value
FROM buyers JOIN fact_sales ON buyer = customer_key GROUP BY ALL"""

AGE_GROUP_PRODUCTS = f"""
WITH {_LINES}, {_BUYERS},
sold AS (SELECT DISTINCT known_product, category, subcategory, product_name FROM dated),
bought AS (
    SELECT age_group, category, subcategory, product_name, sum(quantity)::BIGINT AS product_quantity
    FROM buyers LEFT JOIN fact_sales ON buyer = customer_key
    LEFT JOIN sold ON known_product = product_key GROUP BY ALL),
summed AS (
    SELECT *, (sum(product_quantity) OVER its_category)::BIGINT AS category_quantity,
           (sum(product_quantity) OVER its_subcategory)::BIGINT AS subcategory_quantity
    FROM bought
    WINDOW its_category AS (PARTITION BY age_group, category),
           its_subcategory AS (PARTITION BY age_group, subcategory))
SELECT *, dense_rank() OVER (its_group ORDER BY product_quantity DESC) AS product_rank,
       dense_rank() OVER (its_group ORDER BY category_quantity DESC) AS category_rank,
       dense_rank() OVER (its_group ORDER BY subcategory_quantity DESC) AS subcategory_rank
FROM summed WINDOW its_group AS (PARTITION BY age_group)"""

# The exact figures that the sketches estimate.
CUSTOMERS_BY_PERIOD = """
SELECT grain, CASE WHEN grain = 'month' THEN date_trunc('month', order_date)::DATE
                   WHEN grain = 'year' THEN date_trunc('year', order_date)::DATE
              END AS period_start,
       count(*) AS order_lines, count(DISTINCT customer_key) AS customers,
       count(DISTINCT order_number) AS orders
FROM (SELECT *, unnest(['month', 'year', 'all']) AS grain FROM fact_sales)
WHERE order_date IS NOT NULL GROUP BY ALL"""

CUSTOMER_COHORT_RETENTION = """
WITH cohorts AS (
    SELECT customer_key, date_trunc('month', min(order_date))::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_customers
    FROM fact_sales SEMI JOIN dim_customers USING (customer_key) GROUP BY customer_key)
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INT AS months_since,
       cohort_customers, count(DISTINCT customer_key) AS active_customers,
       active_customers / cohort_customers * 100 AS retention_percent,
       sum(sales_amount)::BIGINT AS total_sales
FROM fact_sales JOIN cohorts USING (customer_key) WHERE order_date IS NOT NULL GROUP BY 1, 2, 3"""

CUSTOMER_FLOW_BY_PERIOD = """
WITH grains(grain, months) AS (VALUES ('month', 1), ('quarter', 3), ('year', 12)),
buyers AS (
    SELECT DISTINCT grain, months, date_trunc(grain, order_date)::DATE AS period_start, customer_key
    FROM fact_sales, grains WHERE order_date IS NOT NULL),
pauses AS (
    SELECT *, date_diff('month', lag(period_start) OVER in_time, period_start) AS pause
    FROM buyers WINDOW in_time AS (PARTITION BY grain, customer_key ORDER BY period_start))
SELECT grain, period_start, count(customer_key) AS customers,
       count(customer_key) FILTER (pause IS NULL) AS new_customers,
       count(customer_key) FILTER (pause = months) AS retained_customers,
       count(customer_key) FILTER (pause > months) AS returning_customers
FROM pauses GROUP BY ALL"""
