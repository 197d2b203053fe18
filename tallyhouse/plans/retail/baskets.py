"""Market basket analysis of products bought in the same order."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size

from tallyhouse.operators.aggregates import concat_in_order
from tallyhouse.operators.cleaning import find_duplicate_rows
from tallyhouse.operators.itemsets import find_frequent_itemsets
from tallyhouse.operators.pairs import top_pairs


def filter_multi_line_orders(lines: DataFrame) -> DataFrame:
    """Return the cleaned lines of orders that have more than one line."""
    return find_duplicate_rows(lines, ["order_id"])


def order_baskets(lines: DataFrame) -> DataFrame:
    """Return each multi-line order's products as a comma-separated string, in line order."""
    baskets = concat_in_order(
        _basket_lines(lines), ["basket"], "item", "sequence", ",", "items"
    )
    return baskets.filter(col("count") > 1).toDF("order_id", "line_count", "products")


def bought_together(lines: DataFrame, k: int = 10, directed: bool = True) -> DataFrame:
    """Return the ``k`` most frequent product pairs, counting each pair of lines within an order.

    A product can pair with itself. If ``directed``, (A, B) and (B, A) are different pairs.
    """
    pairs = top_pairs(_basket_lines(lines), k, directed)
    return pairs.toDF("position", "first_product", "second_product", "pair_count")


def frequent_product_sets(
    lines: DataFrame, min_baskets: int = 3, min_support: Fraction = Fraction(1, 1000)
) -> DataFrame:
    """Return all itemsets of two or more products that meet ``min_baskets`` and ``min_support``."""
    itemsets = find_frequent_itemsets(_basket_lines(lines), min_baskets, min_support)
    return itemsets.select(
        col("items").alias("products"),
        size("items").alias("set_size"),
        "baskets",
        "support",
    )


def _basket_lines(lines: DataFrame) -> DataFrame:
    order_items = lines.select("order_id", "product", "line_no").dropna()
    return order_items.toDF("basket", "item", "sequence")
