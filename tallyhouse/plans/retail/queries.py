"""Run the retail jobs and reports on a folder containing the ``retail_lines`` table."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.retail import baskets, lines, reports
from tallyhouse.sources.datasets import read_table
from tallyhouse.sources.workspace import new_shared_path


def retail_merge_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the raw shop rows into a new folder, and return the cleaned order lines."""
    raw = read_table(spark, data_dir, "retail_lines")
    return lines.merge_and_clean(raw, new_shared_path(spark, "retail"))


def retail_missing_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw shop rows that have at least one null field."""
    return lines.missing_value_audit(read_table(spark, data_dir, "retail_lines"))


def retail_sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum sales and quantity by calendar month across all years."""
    return reports.sales_by(_read_order_lines(spark, data_dir), "order_month")


def retail_sales_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum sales and quantity by city and state."""
    return reports.sales_by(_read_order_lines(spark, data_dir), "city")


def retail_lines_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order lines by hour of day to identify the best times to advertise."""
    return reports.lines_by_hour(_read_order_lines(spark, data_dir))


def retail_product_volume_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quantity sold and mean price per product."""
    return reports.product_volume_and_price(_read_order_lines(spark, data_dir))


def retail_price_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how each product's quantity per order line varies with its price."""
    return reports.price_response(_read_order_lines(spark, data_dir))


def retail_multi_line_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned lines of orders that have more than one line."""
    return baskets.filter_multi_line_orders(_read_order_lines(spark, data_dir))


def retail_order_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product list of each multi-line order."""
    return baskets.order_baskets(_read_order_lines(spark, data_dir))


def retail_bought_together(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return the product pairs most often bought in the same order (top ten by default)."""
    return baskets.bought_together(_read_order_lines(spark, data_dir), k)


def retail_frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product sets that appear in at least three orders with at least 0.1% support."""
    return baskets.frequent_product_sets(_read_order_lines(spark, data_dir))


def _read_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.parse_lines(read_table(spark, data_dir, "retail_lines"))
