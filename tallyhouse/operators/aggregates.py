"""Helpers for attaching global aggregates to rows and for multi-step aggregations."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    collect_list,
    count,
    lit,
    shiftright,
    sort_array,
    struct,
)
from pyspark.sql.types import NumericType

# Rows whose sequence numbers differ only in this many low bits are concatenated by one task.
CONCAT_BLOCK_BITS = 16


def with_global_aggregates(df: DataFrame, aggregates_df: DataFrame) -> DataFrame:
    """Add the columns of a single-row aggregate to every row using a scalar subquery."""
    with_totals_df = df.withColumn(
        "_totals", aggregates_df.select(struct("*")).scalar()
    )
    return with_totals_df.select(*df.columns, "_totals.*")


def aggregate_numeric(
    df: DataFrame, keys: Sequence[str], agg_fn: Callable[[str], Column]
) -> DataFrame:
    """Group by ``keys`` and aggregate each non-key numeric column, dropping rows with null keys."""
    numeric_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType) and field.name not in keys
    ]
    non_null_df = df.dropna(subset=list(keys))
    return non_null_df.groupBy(*keys).agg(
        *(agg_fn(name).alias(name) for name in numeric_cols)
    )


def sum_or_zero(column: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return coalesce(F.sum(column), lit(0))


def concat_distinct(
    df: DataFrame, keys: Sequence[str], text_col: str, separator: str, output_col: str
) -> DataFrame:
    """Concatenate each key's distinct non-null strings in code point order.

    Values are deduplicated across the cluster first, so a task holds no more than its output.
    """
    distinct_df = df.select(*keys, text_col).dropna(subset=[text_col]).distinct()
    concatenated = array_join(sort_array(collect_list(text_col)), separator)
    return distinct_df.groupBy(*keys).agg(concatenated.alias(output_col))


def concat_in_order(
    df: DataFrame,
    keys: Sequence[str],
    text_col: str,
    sequence_col: str,
    separator: str,
    output_col: str,
) -> DataFrame:
    """Concatenate and ``count`` each key's non-null strings, ordered by a unique ``sequence_col``.

    Each group is first sorted and concatenated in blocks of bounded size, so the final aggregation
    receives partial results instead of all the group's rows.
    """

    def concat_sorted_by(order_col: str) -> Column:
        sorted_structs = sort_array(collect_list(struct(order_col, text_col)))
        return array_join(sorted_structs[text_col], separator)

    block_id = shiftright(sequence_col, CONCAT_BLOCK_BITS).alias("_stretch")
    blocks_df = (
        df.dropna(subset=[text_col])
        .groupBy(*keys, block_id)
        .agg(count("*").alias("count"), concat_sorted_by(sequence_col).alias(text_col))
    )
    return blocks_df.groupBy(*keys).agg(
        F.sum("count").alias("count"), concat_sorted_by("_stretch").alias(output_col)
    )
