"""Aggregate metrics by country, gender, category and customer.

These reports are Spark SQL strings because the same SQL defines the dashboard views in the catalog.
Order lines are always pre-aggregated by join key before they are joined to a dimension.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.functions.numbers import rounded_quotient
from tallyhouse.operators.aggregates import with_global_aggregates
from tallyhouse.plans.sales.star import Star

CUSTOMERS_BY_COUNTRY = """
    SELECT country, count(*) AS total_customers FROM {dim_customers} GROUP BY country"""

CUSTOMERS_BY_GENDER = """
    SELECT gender, count(*) AS total_customers FROM {dim_customers} GROUP BY gender"""

PRODUCTS_BY_CATEGORY = """
    SELECT category, count(*) AS total_products FROM {dim_products} GROUP BY category"""

AVG_COST_BY_CATEGORY = """
    SELECT category, sum(cost) div nullif(count(cost), 0) AS avg_cost
    FROM {dim_products} GROUP BY category"""

REVENUE_BY_CATEGORY = """
    WITH sold AS (SELECT product_key, sum(sales_amount) AS amount FROM {fact_sales} GROUP BY ALL)
    SELECT category, sum(amount) AS total_revenue
    FROM sold LEFT JOIN {dim_products} USING (product_key) GROUP BY category"""

ITEMS_SOLD_BY_COUNTRY = """
    WITH bought AS (SELECT customer_key, sum(quantity) AS items FROM {fact_sales} GROUP BY ALL)
    SELECT country, sum(items) AS total_sold_items
    FROM bought LEFT JOIN {dim_customers} USING (customer_key) GROUP BY country"""

REVENUE_BY_CUSTOMER = """
    WITH bought AS (
        SELECT customer_key AS buyer, sum(sales_amount) AS amount FROM {fact_sales} GROUP BY ALL)
    SELECT customer_key, first_name, last_name, sum(amount) AS total_revenue
    FROM bought LEFT JOIN {dim_customers} ON buyer = customer_key GROUP BY ALL"""

KEY_METRICS = """
    SELECT stack(4,
        'Total Sales', sum(sales_amount),
        'Total Quantity', sum(quantity),
        'Average Price', sum(price) div nullif(count(price), 0),
        'Total Orders', count(DISTINCT order_number)) AS (measure_name, measure_value)
    FROM {fact_sales}
    UNION ALL SELECT 'Total Products', count(DISTINCT product_name) FROM {dim_products}
    UNION ALL SELECT 'Total Customers', count(*) FROM {dim_customers}"""


def filter_known_categories(query: str) -> str:
    """Wrap a query to exclude rows whose category is null or ``n/a``."""
    return f"SELECT * FROM ({query}) WHERE category <> 'n/a'"


def run_report(star: Star, query: str) -> DataFrame:
    """Run one of this module's queries against the star schema's DataFrames."""
    return star.sales.sparkSession.sql(
        query,
        fact_sales=star.sales,
        dim_customers=star.customers,
        dim_products=star.products,
    )


def category_share(star: Star) -> DataFrame:
    """Return sales per category with the grand total and percentage of total (two decimals)."""
    category_totals = star.product_totals("sales_amount", "total_sales", ["category"])
    grand_total = category_totals.agg(F.sum("total_sales").alias("overall_sales"))
    scaled_sales = col("total_sales").cast("decimal(19,0)") * 100
    share = rounded_quotient(scaled_sales, col("overall_sales"), 2).cast("double")
    return with_global_aggregates(category_totals, grand_total).withColumn(
        "percentage_of_total", share
    )
