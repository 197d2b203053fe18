"""Aggregations and joins that keep partition sizes bounded as tables grow.

Spark sizes input splits, shuffles and broadcasts by compressed bytes, but tasks hold uncompressed
rows, which can be 40 times larger. These operators size partitions by row count instead.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

# With a dozen columns, this many rows take about 100 MB in a hash table or sort buffer.
ROWS_PER_TASK = 500_000


def estimate_num_partitions(*dfs: DataFrame) -> int | None:
    """Estimate a partition count from the total row count, or ``None`` if one task is enough."""
    row_count = reduce(DataFrame.union, (df.select() for df in dfs)).count()
    if row_count <= ROWS_PER_TASK:
        return None
    parallelism = dfs[0].sparkSession.sparkContext.defaultParallelism
    return max(parallelism, math.ceil(row_count / ROWS_PER_TASK))


def prepare_join_side(
    df: DataFrame, keys: Sequence[str], tasks: int | None
) -> DataFrame:
    """Repartition for a sort-merge join, or leave the strategy to Spark if ``tasks`` is unset."""
    return df.repartition(tasks, *keys).hint("merge") if tasks else df


def aggregate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    aggregations: Mapping[str, Callable[[Column], Column]],
    tasks: int | None,
    is_hot_key: Column | None = None,
    dealt_by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate the named columns by a high-cardinality key, where most keys have few rows.

    Spark's partial aggregation would hold nearly a whole input split in a hash table. If ``tasks``
    is set, the rows are repartitioned into that many partitions before they are aggregated.

    Args:
        aggregations: functions that can be reapplied to partial results, such as ``sum`` or ``max``.
        is_hot_key: matches rows with hot keys, which are still pre-aggregated on the map side.
        dealt_by: the subset of ``keys`` to partition by; defaults to all of them.
    """

    def aggregate(input_df: DataFrame) -> DataFrame:
        agg_exprs = (
            agg_fn(col(name)).alias(name) for name, agg_fn in aggregations.items()
        )
        return input_df.groupBy(*keys).agg(*agg_exprs)

    if not tasks:
        return aggregate(df)
    if is_hot_key is not None:
        df = (
            df.filter(~is_hot_key)
            .select(*keys, *aggregations)
            .union(aggregate(df.filter(is_hot_key)))
        )
    return aggregate(
        df.select(*keys, *aggregations).repartition(tasks, *(dealt_by or keys))
    )
