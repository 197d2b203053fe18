"""Exploratory summaries and denormalized extracts of the warehouse."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from tallyhouse.functions.dates import years_crossed
from tallyhouse.functions.numbers import truncated_mean
from tallyhouse.operators.aggregates import with_global_aggregates
from tallyhouse.operators.lookups import Lookup, keep_matching
from tallyhouse.operators.ordering import with_position
from tallyhouse.operators.routing import union_with_label
from tallyhouse.plans.sales.star import REPORT_DATE, Star, lifespan_months


def overview(star: Star, as_of: date = REPORT_DATE) -> DataFrame:
    """Return one row with the order date range, overall measures and customer age range."""
    sales_stats = star.sales.agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        lifespan_months().alias("order_range_months"),
        F.sum("sales_amount").alias("total_sales"),
        F.sum("quantity").alias("total_quantity"),
        truncated_mean("price").alias("avg_price"),
        count("order_number").alias("order_lines"),
        count_distinct("order_number").alias("total_orders"),
        count_distinct("customer_key").alias("ordering_customers"),
    )
    product_stats = star.products.agg(count("product_name").alias("total_products"))
    customer_stats = star.customers.agg(
        count("*").alias("total_customers"),
        F.min("birthdate").alias("oldest_birthdate"),
        F.max("birthdate").alias("youngest_birthdate"),
        years_crossed(F.min("birthdate"), lit(as_of)).alias("oldest_age"),
        years_crossed(F.max("birthdate"), lit(as_of)).alias("youngest_age"),
    )
    return with_global_aggregates(
        with_global_aggregates(sales_stats, product_stats), customer_stats
    )


def number_distinct_values(dimension: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct values of ``columns``, numbered in ascending order with nulls first."""
    return with_position(dimension.select(*columns).distinct(), columns)


def dimension_members(star: Star) -> DataFrame:
    """Union the distinct customer countries and product hierarchy, each numbered in sort order."""
    members = {
        "country": number_distinct_values(star.customers, "country"),
        "product": number_distinct_values(
            star.products, "category", "subcategory", "product_name"
        ),
    }
    return union_with_label(members, "list_name")


def enrich_lines(star: Star) -> DataFrame:
    """Add customer and product attributes to order lines, dropping those with no customer match."""
    order_cols = ["order_number", "order_date"]
    customer_cols = ["customer_key", "country", "gender"]
    product_cols = ["product_key", "product_name", "category", "subcategory"]
    measure_cols = ["sales_amount", "quantity"]
    return star.sales_with(
        [*order_cols, "customer_key", "product_key", *measure_cols],
        Lookup(star.customers.select(customer_cols), ["customer_key"], required=True),
        Lookup(star.products.select(product_cols), ["product_key"]),
    ).select(*order_cols, *customer_cols, *product_cols, *measure_cols)


def maintenance_buyers(star: Star) -> DataFrame:
    """Return the distinct customers who bought a product that requires maintenance."""
    product_keys = star.products.filter(col("maintenance") == "Yes").select(
        "product_key"
    )
    purchases = keep_matching(
        star.sales.select("customer_key", "product_key"), product_keys
    )
    customer_keys = purchases.select("customer_key").distinct()
    contacts = star.customers.select(
        "customer_key", "customer_number", "country", "email"
    )
    return contacts.join(customer_keys, "customer_key", "left_semi")
