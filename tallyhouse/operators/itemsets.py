"""Frequent itemset mining for market basket analysis."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, lit, size, sort_array, try_divide

from tallyhouse.operators.lookups import keep_matching, materialize_unless_small
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.workspace import materialize


def find_frequent_itemsets(
    lines: DataFrame, min_baskets: int, min_support: Fraction
) -> DataFrame:
    """Return frequent sets of two or more ``items``, with their ``baskets`` count and ``support``.

    Lines must have a non-null ``basket`` and ``item``. Duplicates and infrequent items are dropped
    before each basket is collected into an array, so its size is bounded by the number of frequent
    items. MLlib's parallel FP-growth then mines the itemsets without enumerating combinations.
    """
    basket_items = materialize(lines.select("basket", "item").distinct())
    total_baskets = basket_items.select("basket").distinct().count()
    min_count = max(min_baskets, math.ceil(total_baskets * min_support), 1)
    frequent_items = (
        basket_items.groupBy("item")
        .count()
        .filter(col("count") >= min_count)
        .select("item")
    )
    baskets = materialize(
        keep_matching(basket_items, materialize_unless_small(frequent_items))
        .groupBy("basket")
        .agg(collect_list("item").alias("items"))
        .filter(size("items") > 1)
        .select("items")
    )
    # MLlib's threshold is ceil(support * basket count), so subtracting 0.5 yields exactly min_count.
    support = (min_count - 0.5) / max(baskets.count(), min_count)
    num_partitions = get_shuffle_partitions(lines.sparkSession)
    itemsets = (
        FPGrowth(minSupport=support, numPartitions=num_partitions)
        .fit(baskets)
        .freqItemsets
    )
    return itemsets.filter((size("items") > 1) & (col("freq") >= min_count)).select(
        sort_array("items").alias("items"),
        col("freq").alias("baskets"),
        try_divide("freq", lit(total_baskets)).alias("support"),
    )
