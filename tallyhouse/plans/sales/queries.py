"""Sales reports for a directory containing ``fact_sales``, ``dim_customers`` and ``dim_products``.

Reports that dashboards or other reports depend on are also published as session views, each named
after its function.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.sales import (
    age_groups,
    customers,
    exploration,
    magnitudes,
    products,
    rankings,
    trends,
)
from tallyhouse.plans.sales.magnitudes import run_report
from tallyhouse.plans.sales.star import REPORT_DATE, Star
from tallyhouse.sources.datasets import read_table
from tallyhouse.sources.metastore import publish_view


def warehouse_overview(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return one row with the order date range, overall measures and customer age range."""
    return exploration.overview(Star.read(spark, data_dir), as_of)


def dimension_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return numbered lists of customer countries and product hierarchy members."""
    return exploration.dimension_members(Star.read(spark, data_dir))


def sales_lines_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return denormalized order lines with customer and product attributes."""
    return exploration.enrich_lines(Star.read(spark, data_dir))


def maintenance_product_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contact details of customers who bought a product that requires maintenance."""
    return exploration.maintenance_buyers(Star.read(spark, data_dir))


def key_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six key metrics as name-value rows."""
    return run_report(Star.read(spark, data_dir), magnitudes.KEY_METRICS)


def customers_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by country."""
    return run_report(Star.read(spark, data_dir), magnitudes.CUSTOMERS_BY_COUNTRY)


def customers_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by gender."""
    return run_report(Star.read(spark, data_dir), magnitudes.CUSTOMERS_BY_GENDER)


def products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count products by category, including uncategorized products."""
    return run_report(Star.read(spark, data_dir), magnitudes.PRODUCTS_BY_CATEGORY)


def avg_cost_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the integer-truncated average cost per category, including uncategorized products."""
    return run_report(Star.read(spark, data_dir), magnitudes.AVG_COST_BY_CATEGORY)


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per category, grouping unknown products under the null category."""
    return run_report(Star.read(spark, data_dir), magnitudes.REVENUE_BY_CATEGORY)


def items_sold_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quantity sold per country, grouping unknown customers under the null country."""
    return run_report(Star.read(spark, data_dir), magnitudes.ITEMS_SOLD_BY_COUNTRY)


def revenue_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per customer with orders, grouping unknown customers into one row."""
    return run_report(Star.read(spark, data_dir), magnitudes.REVENUE_BY_CUSTOMER)


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's percentage of total sales."""
    return magnitudes.category_share(Star.read(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the top ``k`` product names by revenue, including ties."""
    return rankings.get_top_products(Star.read(spark, data_dir), k)


def bottom_products(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the bottom ``k`` product names by revenue, excluding unsold products."""
    return rankings.get_bottom_products(Star.read(spark, data_dir), k)


def top_customers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten customers with the most revenue."""
    return rankings.top_customers(Star.read(spark, data_dir), k)


def fewest_order_customers(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Return the ``k`` customers with the fewest orders, among those with order lines."""
    return rankings.fewest_order_customers(Star.read(spark, data_dir), k)


def monthly_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, customer count and quantity per month."""
    return trends.monthly_trend(Star.read(spark, data_dir))


def cumulative_sales(
    spark: SparkSession, data_dir: str, grain: str = "year"
) -> DataFrame:
    """Return sales per ``grain`` period with a running total and a running average price."""
    return trends.compute_cumulative_sales(Star.read(spark, data_dir), grain)


def product_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's yearly sales with its average and its previous year."""
    return trends.compute_year_over_year(Star.read(spark, data_dir))


def quarter_top_products(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Return the top products in each quarter, ranked by monthly quantity sold."""
    return trends.quarter_top_products(Star.read(spark, data_dir), k)


def approx_customers_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct customer and order counts per month, per year and overall."""
    return trends.estimate_customers_by_period(Star.read(spark, data_dir))


def customer_flow_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact counts of active and new customers per month, quarter and year."""
    return trends.compute_customer_flow(Star.read(spark, data_dir))


def product_sales_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a view of yearly sales per product, with all-time total and rank by product name."""
    report = trends.product_sales_by_year(Star.read(spark, data_dir))
    return publish_view(report, "product_sales_by_year")


def category_sales_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a view of yearly sales per category, with its all-time total and rank."""
    report = trends.category_sales_by_year(Star.read(spark, data_dir))
    return publish_view(report, "category_sales_by_year")


def customer_report(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORT_DATE,
    vip_spend: int = customers.VIP_SPEND,
) -> DataFrame:
    """Publish a view of age group, segment, recency, totals and average spend per buyer."""
    report = customers.customer_report(Star.read(spark, data_dir), as_of, vip_spend)
    return publish_view(report, "customer_report")


def customer_segments(
    spark: SparkSession, data_dir: str, vip_spend: int = customers.VIP_SPEND
) -> DataFrame:
    """Count VIP, regular and new customers."""
    return customers.segment_counts(Star.read(spark, data_dir), vip_spend)


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention and sales for customer cohorts defined by first purchase month."""
    return customers.cohort_retention(Star.read(spark, data_dir))


def customer_name_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive normalized, substring and pattern-match columns from each customer's name."""
    return customers.name_fields(read_table(spark, data_dir, "dim_customers"))


def product_report(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Publish a view of revenue segment, recency, totals and average prices per product sold."""
    return publish_view(
        products.product_report(Star.read(spark, data_dir), as_of), "product_report"
    )


def product_cost_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count products in each of four cost ranges."""
    return products.cost_segments(read_table(spark, data_dir, "dim_products"))


def age_group_spending(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Publish a view of spending by age group, built on the customer report."""
    star = Star.read(spark, data_dir)
    customer_report_df = customers.customer_report(star, as_of, distinct_counts=False)
    report = age_groups.spending_by_age_group(star.sales, customer_report_df)
    return publish_view(report, "age_group_spending")


def age_group_products(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Publish a view of purchases by age group, built on the customer and product reports."""
    report = age_groups.purchases_from_star(Star.read(spark, data_dir), as_of)
    return publish_view(report, "age_group_products")
