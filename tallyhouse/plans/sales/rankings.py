"""Top-k and bottom-k rankings of products and customers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from tallyhouse.operators.ordering import with_position
from tallyhouse.operators.selection import top_k, top_k_with_ties
from tallyhouse.plans.sales.magnitudes import REVENUE_BY_CUSTOMER, run_report
from tallyhouse.plans.sales.star import Star


def get_revenue_by_product_name(star: Star) -> DataFrame:
    """Return total revenue for each product name that has order lines."""
    return star.product_totals("sales_amount", "total_revenue", ["product_name"])


def get_top_products(star: Star, k: int = 5, include_ties: bool = True) -> DataFrame:
    """Return the top ``k`` product names by revenue; ``include_ties`` may yield additional rows."""
    ranked = top_k_with_ties(
        get_revenue_by_product_name(star), "total_revenue", k, "revenue_rank"
    )
    if not include_ties:
        return top_k(ranked, ["revenue_rank", "product_name"], k)
    numbered = with_position(ranked, ["revenue_rank", "product_name"])
    return numbered.withColumn("position", col("position").cast("int"))


def get_bottom_products(star: Star, k: int = 5) -> DataFrame:
    """Return the bottom ``k`` product names by revenue, excluding unsold products."""
    return top_k(
        get_revenue_by_product_name(star), ["total_revenue", "product_name"], k
    )


def top_customers(star: Star, k: int = 10) -> DataFrame:
    """The ``k`` customers with the most revenue."""
    revenue = run_report(star, REVENUE_BY_CUSTOMER)
    return top_k(revenue, [desc("total_revenue"), "customer_key"], k)


def fewest_order_customers(star: Star, k: int = 3) -> DataFrame:
    """Return the ``k`` customers with the fewest distinct orders, among those with order lines."""
    order_counts = star.order_counts("customer_key")
    projected = order_counts.select(
        "customer_key", "first_name", "last_name", "total_orders"
    )
    return top_k(projected, ["total_orders", "customer_key"], k)
