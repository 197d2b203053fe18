"""Exact distinct counts of integer keys using mergeable bitmaps.

A set of keys is stored as rows of a ``word`` index and 64 ``bits``. Rows with the same word merge
with ``bit_or``, so bitmaps support partial aggregation, roll up into coarser groups, and stay
distributed regardless of a group's cardinality. Spark's built-in ``bitmap_construct_agg`` uses 4 KB
per group, which is far too much when most groups have only a few keys.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    shiftright,
    when,
)

from tallyhouse.operators.sizing import aggregate_by_key

# An aggregate function that can merge its own partial results (e.g. ``sum``, ``max``) and its input.
AggregateSpec = tuple[Callable[[Column], Column], Column]


def build_bitmaps(
    df: DataFrame, group_by: Sequence[Column | str], key: str
) -> DataFrame:
    """Encode each group's non-null keys as ``word`` and ``bits``. A null key yields a null word."""
    word, mask = _place(col(key))
    return df.groupBy(*group_by, word.alias("word")).agg(bit_or(mask).alias("bits"))


def merged(bitmaps: DataFrame, group_by: Sequence[Column | str]) -> DataFrame:
    """Roll up the output of ``build_bitmaps`` into coarser groups by taking the set union."""
    return bitmaps.groupBy(*group_by, "word").agg(bit_or("bits").alias("bits"))


def cardinality(bits: Column | str = "bits") -> Column:
    """Return an aggregate that counts the keys in a bitmap. Each word must appear only once."""
    return coalesce(F.sum(bit_count(bits)), lit(0))


def aggregate_with_distinct_counts(
    df: DataFrame,
    group_col: str,
    aggregates: Mapping[str, AggregateSpec],
    label_col: str,
    key: str,
    num_partitions: int | None = None,
    salt_factor: Column | int = 1,
    is_frequent: Column | None = None,
) -> DataFrame:
    """Compute the named aggregates, ``distinct_labels`` and ``distinct_keys`` for each group.

    For two distinct counts, Spark would expand every row into three and shuffle every distinct key.
    This uses two copies: one is grouped by label, and the other carries the aggregates and is
    grouped by the integer key's bitmap word, so up to 64 keys are shuffled as a single row.

    ``num_partitions`` and ``is_frequent`` are forwarded to ``aggregate_by_key``. Each group is
    salted across ``salt_factor`` partitions.
    """
    word, mask = _place(col(key))
    by_word = col("_by_word")
    flagged = df.withColumn("_frequent", lit(is_frequent))
    expanded = flagged.withColumn("_by_word", explode(lit([False, True]))).select(
        group_col,
        "_frequent",
        when(~by_word, col(label_col)).alias(label_col),
        when(by_word, word).alias("word"),
        when(by_word, mask).alias("bits"),
        *(when(by_word, value).alias(name) for name, (_, value) in aggregates.items()),
    )
    partial_aggs = aggregate_by_key(
        expanded.withColumn(
            "_share", pmod(F.hash(label_col, "word"), lit(salt_factor))
        ),
        [group_col, "_share", label_col, "word"],
        {"bits": bit_or}
        | {name: agg_func for name, (agg_func, _) in aggregates.items()},
        num_partitions,
        None if is_frequent is None else col("_frequent"),
        dealt_by=[group_col, "_share"],
    )
    return partial_aggs.groupBy(group_col).agg(
        *(
            agg_func(col(name)).alias(name)
            for name, (agg_func, _) in aggregates.items()
        ),
        count(label_col).alias("distinct_labels"),
        cardinality().alias("distinct_keys"),
    )


def _place(key: Column) -> tuple[Column, Column]:
    """Return a key's word index and bit mask. The signed shift gives negative keys separate words."""
    mask = call_function(
        "shiftleft", lit(1).cast("bigint"), key.bitwiseAND(63).cast("int")
    )
    return shiftright(key, 6), mask
