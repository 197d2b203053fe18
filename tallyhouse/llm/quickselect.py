"""Distributed quickselect: find a DataFrame's k-th smallest key without a global sort."""

import logging
from collections import Counter
from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, pmod, struct, when, xxhash64

log = logging.getLogger(__name__)

SortKey = tuple


def find_kth_smallest(
    keys: DataFrame, k: int, num_pivots: int = 32, seed: int = 0
) -> SortKey:
    """Return the ``k``-th smallest row (1-based), ordered by all columns, which must be non-null.

    Each pass buckets the keys around random pivots, counts each bucket exactly, and narrows the
    search to the bucket containing the target rank. It also samples the next pivots from every
    bucket, so a pass is a single aggregation that returns at most about ``num_pivots**2`` rows and
    retains about ``2 / num_pivots`` of the keys. All duplicates of a key are resolved together.
    """
    if k < 1:
        raise ValueError("k counts from 1")
    low = high = None
    pivots: list[SortKey] = []
    for iteration in count():
        bucket_stats = _census(
            _filter_between(keys, low, high), pivots, num_pivots, [seed, iteration]
        )
        bucket_sizes = Counter()
        for bucket, size, *_ in bucket_stats:
            bucket_sizes[bucket] += size
        log.info("looking for place %d among %d keys", k, bucket_sizes.total())
        for target_bucket in sorted(bucket_sizes):
            if k <= bucket_sizes[target_bucket]:
                break
            k -= bucket_sizes[target_bucket]
        else:
            raise ValueError("there are fewer than k keys")
        pivot_index, at_pivot = divmod(target_bucket, 2)
        if at_pivot:
            return pivots[pivot_index]
        low, high = [low, *pivots, high][pivot_index : pivot_index + 2]
        pivots = sorted(
            tuple(key) for bucket, _, *key in bucket_stats if bucket == target_bucket
        )


def key_literal(keys: DataFrame, key: SortKey) -> Column:
    """Convert ``key`` to a struct literal comparable with a struct of the columns of ``keys``."""
    pairs = zip(key, keys.schema)
    return struct(
        *(lit(value).cast(field.dataType).alias(field.name) for value, field in pairs)
    )


def _filter_between(
    keys: DataFrame, low: SortKey | None, high: SortKey | None
) -> DataFrame:
    """Keep keys strictly between the bounds. The first-column filter allows predicate pushdown."""
    key_struct = struct(*keys.columns)
    first_col = col(keys.columns[0])
    if low is not None:
        keys = keys.filter(
            (first_col >= low[0]) & (key_struct > key_literal(keys, low))
        )
    if high is not None:
        keys = keys.filter(
            (first_col <= high[0]) & (key_struct < key_literal(keys, high))
        )
    return keys


def _census(
    keys: DataFrame, drawn: Sequence[SortKey], lanes: int, seeds: Sequence[int]
) -> list:
    """Collect a ``(bucket, count, *sampled_key)`` row for each of a bucket's ``lanes`` hash groups.

    ``drawn`` holds the sorted pivots. Bucket ``2 * n`` is the key range just below pivot ``n``, and
    bucket ``2 * n + 1`` contains the keys equal to it.
    """
    key_struct = struct(*keys.columns)

    def build_bucket_expr(start: int, end: int) -> Column:
        if start == end:
            return lit(2 * start)
        mid = (start + end) // 2
        pivot = key_literal(keys, drawn[mid])
        expr = when(key_struct < pivot, build_bucket_expr(start, mid))
        return expr.when(key_struct > pivot, build_bucket_expr(mid + 1, end)).otherwise(
            2 * mid + 1
        )

    # Use a hash rather than a random number so that retried tasks sample the same keys.
    key_hash = xxhash64(lit(list(seeds)), key_struct)
    bucket = build_bucket_expr(0, len(drawn)).alias("_cell")
    lane = pmod(key_hash, lit(lanes)).alias("_lane")
    sampled_key = (min_by(name, key_hash) for name in keys.columns)
    return (
        keys.groupBy(bucket, lane)
        .agg(F.count("*"), *sampled_key)
        .drop("_lane")
        .collect()
    )
