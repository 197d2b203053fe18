"""Product cost and sales performance reports."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, when

from tallyhouse.functions.dates import months_crossed
from tallyhouse.functions.numbers import truncated_quotient
from tallyhouse.functions.text import first_matching_label
from tallyhouse.plans.sales.star import REPORT_DATE, Star

# Revenue lower bounds for the High-Performer (exclusive) and Mid-Range (inclusive) segments.
HIGH_REVENUE = 50_000
MID_REVENUE = 10_000


def product_report(
    star: Star,
    as_of: date = REPORT_DATE,
    high_revenue: int = HIGH_REVENUE,
    mid_revenue: int = MID_REVENUE,
    distinct_counts: bool = True,
) -> DataFrame:
    """Return revenue segment, recency, totals and prices for each product with dated order lines.

    If ``distinct_counts`` is false, the order count, customer count and average order revenue are
    null.
    """
    history = star.dated().order_history("product_key", "customer_key", distinct_counts)
    sales = col("total_sales")
    orders = col("total_orders")
    rules = {"High-Performer": sales > high_revenue, "Mid-Range": sales >= mid_revenue}
    avg_order_revenue = when(orders == 0, 0).otherwise(
        truncated_quotient(sales, orders)
    )
    return history.select(
        "product_key",
        "product_name",
        "category",
        "subcategory",
        "cost",
        col("last_date").alias("last_sale_date"),
        months_crossed(col("last_date"), lit(as_of)).alias("recency_in_months"),
        first_matching_label(rules, "Low-Performer").alias("product_segment"),
        "lifespan",
        "total_orders",
        "total_sales",
        "total_quantity",
        col("counterparts").alias("total_customers"),
        F.round("mean_price", 1).alias("avg_selling_price"),
        avg_order_revenue.alias("avg_order_revenue"),
        truncated_quotient(sales, greatest("lifespan", lit(1))).alias(
            "avg_monthly_revenue"
        ),
    )


def cost_segments(products: DataFrame) -> DataFrame:
    """Count products per cost range. A null cost falls into the highest range."""
    cost = col("cost")
    rules = {"Below 100": cost < 100, "100-500": cost <= 500, "500-1000": cost <= 1000}
    grouped = products.groupBy(
        first_matching_label(rules, "Above 1000").alias("cost_range")
    )
    return grouped.agg(count("*").alias("total_products"))
