"""Retail sales reports by time, location and price. Lines with a null grouping key are excluded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, regr_intercept, regr_slope

from tallyhouse.functions.numbers import zero_if_tiny
from tallyhouse.operators.aggregates import aggregate_numeric, sum_or_zero
from tallyhouse.operators.parsing import with_parsed


def sales_by(lines: DataFrame, key: str) -> DataFrame:
    """Sum the sales and quantity of cleaned order lines, grouped by ``key``."""
    totals = aggregate_numeric(
        _select_key_and_measures(lines, key, "sales", "quantity"), [key], sum_or_zero
    )
    return totals.toDF(key, "total_sales", "total_quantity")


def lines_by_hour(lines: DataFrame) -> DataFrame:
    """Count order lines by hour of day."""
    order_hours = _select_key_and_measures(lines, "order_hour").dropna()
    return order_hours.groupBy("order_hour").agg(count("*").alias("order_lines"))


def product_volume_and_price(lines: DataFrame) -> DataFrame:
    """Return each product's quantity sold and unweighted mean price across order lines."""
    by_product = lines.dropna(subset=["product"]).groupBy("product")
    return by_product.agg(
        sum_or_zero("quantity").alias("total_quantity"),
        avg("price_each").alias("mean_price"),
    )


def price_response(lines: DataFrame) -> DataFrame:
    """Fit a linear regression of quantity on price for each product sold at multiple prices."""
    fitted = (
        lines.dropna(subset=["product", "quantity", "price_each"])
        .groupBy("product")
        .agg(
            count("*").alias("order_lines"),
            zero_if_tiny(regr_slope("quantity", "price_each")).alias("slope"),
            zero_if_tiny(regr_intercept("quantity", "price_each")).alias("intercept"),
            (F.min("price_each") < F.max("price_each")).alias("price_varies"),
        )
    )
    return fitted.filter("price_varies").drop("price_varies")


def _select_key_and_measures(lines: DataFrame, key: str, *measures: str) -> DataFrame:
    """Select a derived key and measures so that filtering on the key does not recompute it."""
    return with_parsed(lines.select(key, *measures), **{key: col(key)})
