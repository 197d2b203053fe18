"""Customer demographics, segmentation, spending and retention reports."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    left,
    lit,
    lower,
    octet_length,
    replace,
    right,
    substring,
    trim,
    trunc,
    upper,
    when,
)

from tallyhouse.functions.dates import months_crossed, years_crossed
from tallyhouse.functions.numbers import percentage, truncated_quotient
from tallyhouse.functions.text import (
    first_matching_label,
    full_name,
    locate_ignore_case,
)
from tallyhouse.plans.sales.star import REPORT_DATE, Star

# Exclusive upper bound of each age group. A null age falls into the oldest group.
AGE_LIMITS = {"Under 20": 20, "20-29": 30, "30-39": 40, "40-49": 50}
OLDEST_GROUP = "50 and above"

# Minimum lifespan of an established customer, and the spend one must exceed to be a VIP.
ESTABLISHED_MONTHS = 12
VIP_SPEND = 5000


def age_group(age: Column) -> Column:
    """Return the age group label for an age."""
    return first_matching_label(
        {label: age < limit for label, limit in AGE_LIMITS.items()}, OLDEST_GROUP
    )


def segment(lifespan: Column, spend: Column, vip_spend: int = VIP_SPEND) -> Column:
    """Return ``VIP`` or ``Regular`` for established customers with non-null spend, else ``New``."""
    is_established = lifespan >= ESTABLISHED_MONTHS
    rules = {
        "VIP": is_established & (spend > vip_spend),
        "Regular": is_established & spend.isNotNull(),
    }
    return first_matching_label(rules, "New")


def customer_report(
    star: Star,
    as_of: date = REPORT_DATE,
    vip_spend: int = VIP_SPEND,
    distinct_counts: bool = True,
) -> DataFrame:
    """Return age group, segment, recency and spend for each customer with dated order lines.

    If ``distinct_counts`` is false, the order count, product count and average order value are null.
    """
    history = star.dated().order_history("customer_key", "product_key", distinct_counts)
    sales = col("total_sales")
    lifespan = col("lifespan")
    age = years_crossed(col("birthdate"), lit(as_of))
    avg_order_value = when(sales == 0, 0).otherwise(
        truncated_quotient(sales, col("total_orders"))
    )
    return history.select(
        "customer_key",
        "customer_number",
        full_name("first_name", "last_name").alias("customer_name"),
        age.alias("age"),
        age_group(age).alias("age_group"),
        segment(lifespan, sales, vip_spend).alias("customer_segment"),
        col("last_date").alias("last_order_date"),
        months_crossed(col("last_date"), lit(as_of)).alias("recency"),
        "total_orders",
        "total_sales",
        "total_quantity",
        col("counterparts").alias("total_products"),
        "lifespan",
        avg_order_value.alias("avg_order_value"),
        truncated_quotient(sales, greatest(lifespan, lit(1))).alias(
            "avg_monthly_spend"
        ),
    )


def segment_counts(star: Star, vip_spend: int = VIP_SPEND) -> DataFrame:
    """Count known customers per segment using all order lines, including those with a null date."""
    customer_totals = star.sales.groupBy(col("customer_key").alias("buyer")).agg(
        F.sum("sales_amount").alias("spend"),
        F.min("order_date").alias("first"),
        F.max("order_date").alias("last"),
    )
    lifespan = months_crossed(F.min("first"), F.max("last"))
    return (
        customer_totals.join(
            star.customers, col("buyer") == col("customer_key"), "left"
        )
        .groupBy("customer_key")
        .agg(segment(lifespan, F.sum("spend"), vip_spend).alias("customer_segment"))
        .groupBy("customer_segment")
        .agg(count("customer_key").alias("total_customers"))
    )


def cohort_retention(star: Star) -> DataFrame:
    """Return monthly retention and sales for customer cohorts defined by first purchase month.

    Order lines are pre-aggregated by customer and month, so each window partition has at most one
    row per month.
    """
    grouped = star.dated().sales.groupBy(
        "customer_key", trunc("order_date", "month").alias("month")
    )
    monthly = grouped.agg(F.sum("sales_amount").alias("sales"))
    cohort_month = F.min("month").over(Window.partitionBy("customer_key"))
    matched = monthly.join(star.customers, "customer_key", "left_semi").withColumn(
        "cohort_month", cohort_month
    )
    months_since = months_crossed(col("cohort_month"), col("month")).alias(
        "months_since"
    )
    cohort_activity = matched.groupBy("cohort_month", months_since).agg(
        count("*").alias("active_customers"), F.sum("sales").alias("total_sales")
    )
    # Every customer is active in the cohort's first month, so the maximum is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohort_activity.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_customers"),
        "active_customers",
        percentage("active_customers", cohort_size).alias("retention_percent"),
        "total_sales",
    )


def name_fields(customers: DataFrame) -> DataFrame:
    """Derive normalized, substring and pattern-match columns from each customer's name."""
    name = col("first_name")
    return customers.select(
        "customer_key",
        octet_length(name).alias("name_bytes"),
        upper(name).alias("upper_name"),
        lower(name).alias("lower_name"),
        trim(name).alias("trimmed_name"),
        left(name, lit(4)).alias("first_four"),
        right(name, lit(4)).alias("last_four"),
        replace(name, lit("a"), lit("z")).alias("replaced_name"),
        locate_ignore_case("a", name).alias("a_position"),
        name.ilike("a%").alias("starts_with_a"),
        (name.like("a__") | name.like("A__")).alias("three_letter_a"),
        full_name(name, "last_name", nulls_as_empty=False).alias("full_name"),
        substring(col("birthdate").cast("string"), 1, 4).alias("birth_year"),
    )
