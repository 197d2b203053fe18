"""Count ordered item pairs within baskets without enumerating every pair of lines.

Input lines have the non-null columns ``basket``, ``item`` and ``sequence`` (a unique integer).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    log2,
    pmod,
    sequence,
    shiftright,
)

from tallyhouse.operators.lookups import Lookup, enrich, keep_matching
from tallyhouse.operators.ordering import with_position
from tallyhouse.operators.selection import top_k
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.workspace import materialize

# Pruning is worthwhile once the basket size, averaged over lines, exceeds this.
LARGE_BASKET_SIZE = 64

# Renumbering is worthwhile once sequence gaps add more than this many splits per line on average.
MAX_EXTRA_SPLITS = 2

# A split with more lines than this per side is salted across partitions by the pair's first item.
LINES_PER_SHARE = 256


def top_pairs(lines: DataFrame, k: int, directed: bool = True) -> DataFrame:
    """Return the exact top ``k`` pairs by frequency with their ``position``, breaking ties by item.

    If ``directed`` is false, both orderings count as one pair, with the lower item listed first.
    """
    avg_basket_size, avg_extra_splits = _basket_stats(lines)
    if avg_extra_splits > MAX_EXTRA_SPLITS:
        numbered = with_position(lines, ["basket", "sequence"])
        lines = numbered.select("basket", "item", col("position").alias("sequence"))
    if avg_basket_size > LARGE_BASKET_SIZE:
        lines = enrich(
            lines, Lookup(_candidate_items(lines, k, directed), ["item"], required=True)
        )
    return _count_and_rank(lines, k, directed)


def ordered_pair_counts(lines: DataFrame, either_leads: bool = False) -> DataFrame:
    """Count how often item ``first`` precedes item ``second`` in a basket, as ``pair_count``.

    Each basket is recursively split in half, so any two lines are separated by exactly one split.
    A split only needs the item counts on each side, which support partial aggregation. A very large
    basket is therefore distributed across the cluster, and its cost is proportional to lines times
    distinct items rather than quadratic in lines.

    If ``lines`` has a ``leads`` column, only pairs whose first item is flagged are counted. With
    ``either_leads``, pairs whose second item is flagged are counted too.
    """
    leads = col("leads") if "leads" in lines.columns else lit(True).alias("leads")
    bounds_lookup = Lookup(
        _basket_bounds(lines).filter("span > 0").drop("size"), ["basket"], required=True
    )
    halves = (
        enrich(lines, bounds_lookup)
        .withColumn("level", expr("explode(sequence(0, length(bin(span)) - 1))"))
        .withColumn("half", expr("shiftright(sequence - start, level)"))
    )
    splits = halves.withColumn("cut", shiftright("half", 1))
    side_counts = splits.groupBy("basket", "level", "cut", "item", leads).agg(
        count_if(col("half") % 2 == 0).alias("before"),
        count_if(col("half") % 2 == 1).alias("after"),
    )
    uncapped_factor = ceil(F.pow(2, "level") / LINES_PER_SHARE)
    salt_factor = least(
        uncapped_factor, lit(get_shuffle_partitions(lines.sparkSession))
    ).cast("int")
    before_df = side_counts.filter("before > 0").withColumn(
        "share", pmod(F.hash("item"), salt_factor)
    )
    after_df = side_counts.filter("after > 0").withColumn(
        "share", explode(sequence(lit(0), salt_factor - 1))
    )

    def join_halves(left: DataFrame, right: DataFrame) -> DataFrame:
        join_keys = ["basket", "level", "cut", "share"]
        first_items = left.select(*join_keys, col("item").alias("first"), "before")
        return first_items.join(
            right.select(*join_keys, col("item").alias("second"), "after"), join_keys
        )

    joined = join_halves(before_df.filter("leads"), after_df)
    if either_leads:
        joined = joined.union(
            join_halves(before_df.filter("NOT leads"), after_df.filter("leads"))
        )
    pairs = joined.groupBy("first", "second")
    return pairs.agg(F.sum(col("before") * col("after")).alias("pair_count"))


def _basket_bounds(lines: DataFrame) -> DataFrame:
    start = F.min("sequence")
    return lines.groupBy("basket").agg(
        start.alias("start"),
        (F.max("sequence") - start).alias("span"),
        count("*").alias("size"),
    )


def _basket_stats(lines: DataFrame) -> tuple[float, float]:
    """Return the basket size and the extra splits due to sequence gaps, both averaged over lines."""
    size = col("size").cast("double")
    extra_splits = log2((col("span") + 1) / size)
    weighted_avgs = (
        F.sum(size * metric) / F.sum(size) for metric in (size, extra_splits)
    )
    avg_basket_size, avg_extra_splits = (
        _basket_bounds(lines).agg(*weighted_avgs).first()
    )
    return avg_basket_size or 0.0, avg_extra_splits or 0.0


def _count_and_rank(lines: DataFrame, k: int, directed: bool) -> DataFrame:
    pairs = ordered_pair_counts(lines, either_leads=not directed)
    item_cols = ("first", "second")
    if not directed:
        grouped = pairs.groupBy(
            least(*item_cols).alias("first"), greatest(*item_cols).alias("second")
        )
        pairs = grouped.agg(F.sum("pair_count").alias("pair_count"))
    return top_k(pairs, [desc("pair_count"), *item_cols], k)


def _candidate_items(lines: DataFrame, k: int, directed: bool) -> DataFrame:
    """Return the items that could appear in the top ``k`` pairs, pruning the rest.

    Within a basket, a line pairs with any one item at most as many times as the most frequent item
    occurs. Summing this over an item's lines gives an upper bound on its pair counts. Counting pairs
    among the ``k + 1`` items with the highest bounds gives a lower bound for the top ``k``. An item
    that can at best tie that bound is flagged as ``leads`` only if it could win the tie-break.
    """
    item_counts = materialize(lines.groupBy("basket", "item").count())
    max_counts = item_counts.groupBy("basket").agg(F.max("count").alias("most"))
    upper_bound = F.sum(col("count").cast("decimal(19,0)") * col("most")).alias(
        "ceiling"
    )
    with_max_counts = enrich(item_counts, Lookup(max_counts, ["basket"]))
    item_bounds = materialize(with_max_counts.groupBy("item").agg(upper_bound))
    seed_items = (
        item_bounds.orderBy(desc("ceiling"), "item").limit(k + 1).select("item")
    )
    seed_pairs = _count_and_rank(keep_matching(lines, seed_items), k, directed)
    kth_pair = seed_pairs.filter(col("position") == k).first()
    if kth_pair is None:
        return item_bounds.select("item")
    leads = (col("ceiling") > kth_pair.pair_count) | (col("item") <= kth_pair.first)
    return item_bounds.filter(col("ceiling") >= kth_pair.pair_count).select(
        "item", leads.alias("leads")
    )
