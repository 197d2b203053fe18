"""Distributed row numbering and ranking that avoids processing a whole group in one task.

A standard window sorts each window partition in a single task, which fails for a global ordering or
a group holding a third of the rows. These operators split the sort order into blocks. The window
runs within each block, and a second, small window over one row per block computes the offsets.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
    when,
)

from tallyhouse.operators.lookups import enrich, summary_lookup
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.workspace import checkpoint

Order = Sequence[Column | str]

# Distinct integers that differ only in this many low bits are ranked in the same task.
RANK_BLOCK_BITS = 20

_SLICE = "_slice"
_BLOCK = "_block"
_OFFSET = "_before"
_ROW_ID = "_row"


def with_position(
    rows: DataFrame,
    order: Order,
    name: str = "position",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add consecutive row numbers, starting at 1 in each group. ``order`` should have no ties."""
    sort_keys = [*partition_by, *order]
    sorted_df = rows.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    with_ids, offsets = _row_ids_and_offsets(
        sorted_df, spark_partition_id(), partition_by
    )
    # Without groups there is exactly one offset per shuffle partition, so broadcasting is always safe.
    return _apply_block_offsets(
        with_ids, offsets if partition_by else broadcast(offsets), name
    )


def number_in_read_order(
    rows: DataFrame, block_id: Column, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Number each group's rows from 1, ordered by ``block_id`` and then by read order.

    A group's rows within a block must be read contiguously by a single task, as the rows of a file
    split are.
    """
    return _apply_block_offsets(
        *_row_ids_and_offsets(rows, block_id, partition_by), name
    )


def range_partition_id(rows: DataFrame, key: str) -> Column:
    """Map an integer key to a range ID, with one roughly equal-sized range per shuffle partition.

    Boundaries come from a single quantile sketch and are embedded as literals, so the ranges are
    stable across recomputation without materializing the rows. Nulls go in the first range.
    """
    num_partitions = max(get_shuffle_partitions(rows.sparkSession), 2)
    quantiles = ", ".join(f"{n / num_partitions}D" for n in range(1, num_partitions))
    sketch = f"percentile_approx(`{key}`, array({quantiles}), {100 * num_partitions})"
    split_points = sorted(set(rows.selectExpr(sketch).first()[0] or [0]))
    bounds = expr(f"array({', '.join(f'{point}L' for point in split_points)})")

    def advance_binary_search(index: Column, stride: Column) -> Column:
        exceeds_bound = get(bounds, index + stride - 1) < col(key)
        return when(exceeds_bound, index + stride).otherwise(index)

    strides = [2**bit for bit in reversed(range(len(split_points).bit_length()))]
    return aggregate(lit(strides), lit(0), advance_binary_search)


def dense_ranks(
    rows: DataFrame, value_col: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Rank the distinct values of an integer column within each group, descending with nulls last.

    Blocks are derived from the values' high bits, so nothing is sampled or materialized and the
    result can back a view. A block holds at most 2**20 values. Values from n different blocks sum to
    at least about n**2 * 2**19, so values whose sum fits a bigint span only a few million blocks.
    """
    distinct_values = rows.select(*partition_by, value_col).distinct()
    return _running_sums_desc(distinct_values, {name: lit(1)}, value_col, partition_by)


def ranks_from_counts(
    counts: DataFrame, value_col: str, count_col: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Like ``dense_ranks``, but compute ``rank`` and ``dense_rank`` from pre-aggregated row counts."""
    value_counts = counts.groupBy(*partition_by, value_col).agg(
        F.sum(count_col).alias(count_col)
    )
    increments = {"rank": col(count_col), "dense_rank": lit(1)}
    cumulative = _running_sums_desc(value_counts, increments, value_col, partition_by)
    return cumulative.withColumn("rank", col("rank") - col(count_col) + 1).drop(
        count_col
    )


def with_dense_rank(
    rows: DataFrame, value_col: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Add the dense rank of an integer column within each group, descending with nulls last."""
    ranks = dense_ranks(rows, value_col, name, partition_by)
    return enrich(rows, summary_lookup(ranks, [*partition_by, value_col]))


def _row_ids_and_offsets(
    rows: DataFrame, block_id: Column, partition_by: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with consecutive IDs per block, and the offset to add to each block's IDs."""
    id_cols = {
        _BLOCK: _block_key(partition_by, block_id),
        _ROW_ID: monotonically_increasing_id(),
    }
    with_ids = checkpoint(rows.withColumns(id_cols))
    block_stats = with_ids.groupBy(_BLOCK).agg(
        count("*").alias("size"), F.min(_ROW_ID).alias("first")
    )
    preceding_count = coalesce(_sum_of_earlier_blocks("size", partition_by), lit(0))
    return with_ids, block_stats.select(
        _BLOCK, (preceding_count - col("first") + 1).alias(_OFFSET)
    )


def _apply_block_offsets(
    with_ids: DataFrame, offsets: DataFrame, name: str
) -> DataFrame:
    row_number = (col(_ROW_ID) + col(_OFFSET)).alias(name)
    return (
        with_ids.join(offsets, _BLOCK)
        .select(row_number, "*")
        .drop(_BLOCK, _ROW_ID, _OFFSET)
    )


def _running_sums_desc(
    rows: DataFrame,
    increments: Mapping[str, Column],
    value_col: str,
    partition_by: Sequence[str],
) -> DataFrame:
    high_bits = shiftright(col(value_col).cast("bigint"), RANK_BLOCK_BITS)
    block_id = coalesce(-high_bits, lit(2**62))
    return _running_sums(rows, increments, block_id, [desc(value_col)], partition_by)


def _running_sums(
    rows: DataFrame,
    increments: Mapping[str, Column],
    block_id: Column,
    order: Order,
    partition_by: Sequence[str],
) -> DataFrame:
    """Add the named running sums. ``block_id`` must be non-decreasing along ``order``."""
    with_blocks = rows.withColumn(_BLOCK, _block_key(partition_by, block_id))
    block_totals = with_blocks.groupBy(_BLOCK).agg(
        *(F.sum(increments[name]).alias(name) for name in increments)
    )
    offsets = (
        _sum_of_earlier_blocks(name, partition_by).alias(name) for name in increments
    )
    joined = with_blocks.join(
        block_totals.select(_BLOCK, struct(*offsets).alias(_OFFSET)), _BLOCK
    )
    window = Window.partitionBy(_BLOCK).orderBy(*order)
    local_sums = joined.withColumns(
        {name: F.sum(increments[name]).over(window) for name in increments}
    )

    def add_offset(name: str) -> Column:
        offset = col(_OFFSET)[name]
        return coalesce(offset + col(name), offset, name).alias(name)

    return local_sums.select(*rows.columns, *map(add_offset, increments))


def _block_key(partition_by: Sequence[str], block_id: Column) -> Column:
    # Null struct fields compare as equal, so the join preserves null groups and shares a single
    # shuffle with the window.
    return struct(*partition_by, block_id.alias(_SLICE))


def _sum_of_earlier_blocks(value_col: str, partition_by: Sequence[str]) -> Column:
    key = col(_BLOCK)
    window = Window.partitionBy(*(key[name] for name in partition_by)).orderBy(
        key[_SLICE]
    )
    return F.sum(value_col).over(window.rowsBetween(Window.unboundedPreceding, -1))
