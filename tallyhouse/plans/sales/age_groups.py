"""Spending and purchases by age group, built on the customer and product reports.

The reports determine which customers and products are matched. All their order lines are then
aggregated, including those with a null order date.
"""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, dense_rank, desc, grouping

from tallyhouse.functions.numbers import truncated_quotient
from tallyhouse.operators.lookups import (
    SaltFactor,
    Lookup,
    salt_factor_from_counts,
    enrich,
    summary_lookup,
)
from tallyhouse.operators.ordering import dense_ranks
from tallyhouse.operators.routing import union_by_name
from tallyhouse.plans.sales import customers, products
from tallyhouse.plans.sales.star import Star
from tallyhouse.sources.workspace import materialize

HIERARCHY = ("category", "subcategory", "product_name")


def spending_by_age_group(sales: DataFrame, customer_report: DataFrame) -> DataFrame:
    """Return total sales, order line count and average line amount per age group."""
    customer_totals = sales.groupBy("customer_key").agg(
        F.sum("sales_amount").alias("amount"),
        count("sales_amount").alias("priced_lines"),
        count("*").alias("lines"),
    )
    joined = customer_totals.join(
        customer_report.select("customer_key", "age_group"), "customer_key"
    )
    return joined.groupBy("age_group").agg(
        F.sum("amount").alias("total_sales"),
        F.sum("lines").alias("total_orders"),
        truncated_quotient(F.sum("amount"), F.sum("priced_lines")).alias(
            "average_order_value"
        ),
    )


def purchases_from_star(star: Star, as_of: date) -> DataFrame:
    """Compute ``purchases_by_age_group`` without stored reports, in two fact table scans.

    The first scan aggregates by customer and by product. That is enough to determine which rows
    each report contains and to detect skewed customer keys.
    """
    keys = ("customer_key", "product_key")
    sum_exprs = (F.sum(name).alias(name) for name in ("sales_amount", "quantity"))
    totals = materialize(
        star.sales.groupingSets([[key] for key in keys], *keys).agg(
            (grouping("product_key") == 1).alias("of_customer"),
            F.max("order_date").alias("order_date"),
            count("*").alias("lines"),
            *sum_exprs,
        )
    )
    customer_totals = totals.filter("of_customer")
    product_totals = totals.filter("NOT of_customer")
    return purchases_by_age_group(
        star.sales,
        customers.customer_report(
            replace(star, sales=customer_totals), as_of, distinct_counts=False
        ),
        products.product_report(
            replace(star, sales=product_totals), as_of, distinct_counts=False
        ),
        salt_factor_from_counts(customer_totals, "customer_key", "lines"),
    )


def purchases_by_age_group(
    sales: DataFrame,
    customer_report: DataFrame,
    product_report: DataFrame,
    salt_factor: SaltFactor | None = None,
) -> DataFrame:
    """Return quantities per age group and product, with subtotals and dense ranks at three levels.

    ``salt_factor`` controls salting of the customer join. By default it is derived from the data.
    """
    quantities = materialize(
        _aggregate_quantities(sales, customer_report, product_report, salt_factor)
    )
    product_ranks = dense_ranks(
        quantities, "product_quantity", "product_rank", ["age_group"]
    )
    ranked = enrich(
        quantities,
        summary_lookup(product_ranks, ["age_group", "product_quantity"]),
        _ranked_subtotals(quantities, "category"),
        _ranked_subtotals(quantities, "subcategory"),
    )
    return ranked.select(
        *quantities.columns,
        "category_quantity",
        "subcategory_quantity",
        "product_rank",
        "category_rank",
        "subcategory_rank",
    )


def _aggregate_quantities(
    sales: DataFrame,
    customer_report: DataFrame,
    product_report: DataFrame,
    salt_factor: SaltFactor | None,
) -> DataFrame:
    age_groups = customer_report.select("customer_key", "age_group")
    enriched = enrich(
        sales.select("customer_key", "product_key", "quantity"),
        Lookup(age_groups, ["customer_key"], required=True, copies=salt_factor),
    )
    # Pre-aggregate to avoid join skew: a hot product key is reduced to one row per age group.
    totals = enriched.groupBy("age_group", "product_key").agg(
        F.sum("quantity").alias("quantity")
    )
    joined = totals.join(
        product_report.select("product_key", *HIERARCHY), "product_key", "left"
    )
    # The report's unknown-customer row matches no order line, but its age group must still appear.
    unknown_customers = age_groups.filter(col("customer_key").isNull())
    grouped = union_by_name([joined, unknown_customers]).groupBy(
        "age_group", *HIERARCHY
    )
    return grouped.agg(F.sum("quantity").alias("product_quantity"))


def _ranked_subtotals(quantities: DataFrame, level: str) -> Lookup:
    total_col = f"{level}_quantity"
    subtotals = quantities.groupBy("age_group", level).agg(
        F.sum("product_quantity").alias(total_col)
    )
    # Unlike products, categories and subcategories have low enough cardinality for a plain window.
    rank = dense_rank().over(Window.partitionBy("age_group").orderBy(desc(total_col)))
    ranked = subtotals.withColumn(f"{level}_rank", rank.cast("bigint"))
    return summary_lookup(ranked, ["age_group", level])
