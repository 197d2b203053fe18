"""Ordered row selection: top-k with and without ties, pagination, and deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, dense_rank, desc

from tallyhouse.operators.lookups import enrich, summary_lookup
from tallyhouse.operators.ordering import Order, with_position

# A sort with a limit collects offset + size rows in a single task. Pages that end beyond this
# threshold use a distributed sort instead.
SINGLE_TASK_ROWS = 100_000


def top_k(df: DataFrame, order: Order, k: int) -> DataFrame:
    """Return the first ``k`` rows by ``order``, with a leading int ``position`` column."""
    return page(df, order, 0, k).withColumn("position", col("position").cast("int"))


def page(df: DataFrame, order: Order, offset: int, size: int) -> DataFrame:
    """Skip ``offset`` rows and return the next ``size``, prepending their global ``position``."""
    if offset < 0 or size < 0:
        raise ValueError("offset and size must not be negative")
    end = offset + size
    if end > SINGLE_TASK_ROWS:
        return with_position(df, order).filter(col("position").between(offset + 1, end))
    page_df = df.orderBy(*order).offset(offset).limit(size)
    position = F.row_number().over(Window.orderBy(*order)).cast("bigint") + offset
    return page_df.select(position.alias("position"), "*")


def top_k_with_ties(
    df: DataFrame, value_col: str, k: int, name: str = "rank"
) -> DataFrame:
    """Return the top ``k`` rows by ``value_col``, including ties, with their rank. Nulls rank last.

    Only ``k`` values are ranked and broadcast, so tied rows are not shuffled however many there are.
    """
    top_df = df.select(col(value_col).alias("_level")).orderBy(desc("_level")).limit(k)
    ranks_df = top_df.withColumn(
        name, F.rank().over(Window.orderBy(desc("_level")))
    ).distinct()
    return df.join(broadcast(ranks_df), col(value_col).eqNullSafe(col("_level"))).drop(
        "_level"
    )


def rows_at_max(df: DataFrame, value_col: str) -> DataFrame:
    """Return all rows tied for the maximum non-null value of ``value_col``."""
    return df.filter(col(value_col) == df.agg(F.max(value_col)).scalar())


def top_k_per_group(
    df: DataFrame,
    partition_by: Sequence[str],
    value_col: str,
    k: int,
    name: str = "rank",
) -> DataFrame:
    """Return the rows with the top ``k`` distinct values in each group, with their dense rank.

    Only distinct values are ranked, and Spark limits them to ``k`` per group in each task before
    the window shuffle, so neither large groups nor large numbers of ties cause skew.
    """
    join_keys = [*partition_by, value_col]
    rank = dense_rank().over(Window.partitionBy(*partition_by).orderBy(desc(value_col)))
    ranks_df = (
        df.select(*join_keys).distinct().withColumn(name, rank).filter(col(name) <= k)
    )
    return enrich(df, summary_lookup(ranks_df, join_keys, required=True))


def first_per_key(df: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order``.

    Spark keeps one row per key in each task before the shuffle, so hot keys do not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")
