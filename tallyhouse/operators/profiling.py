"""Profile every column of a table in a single scan."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    greatest,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from tallyhouse.functions.text import NOT_AVAILABLE
from tallyhouse.operators.aggregates import sum_or_zero


def column_profile(
    rows: DataFrame, placeholders: Sequence[str] = ("", NOT_AVAILABLE)
) -> DataFrame:
    """Return one row per ``column_name`` with exact counts, min, max and most frequent value.

    Values are compared in their native type and reported as strings. ``placeholders`` are counted in
    string columns and otherwise treated as regular values. Frequency ties resolve to the lowest
    value. An empty table still yields one row per column.

    Values are partially aggregated before the shuffle, so frequent values cause no skew and no
    column is collected into a single partition.
    """
    dtypes = sorted({dtype for _, dtype in rows.dtypes})
    slots = [f"slot_{i}" for i in range(len(dtypes))]

    def build_cell(name: str, column_type: str | None) -> Column:
        """Build a struct of the column name and one slot per type, populating the matching slot."""
        value = col(f"`{name.replace('`', '``')}`")
        slot_values = (
            value if dtype == column_type else lit(None).cast(dtype) for dtype in dtypes
        )
        return struct(
            lit(name).alias("column_name"), *map(Column.alias, slot_values, slots)
        )

    unpivoted = rows.select(
        inline(array(*(build_cell(*column) for column in rows.dtypes)))
    )
    null_cells = inline(array(*(build_cell(name, None) for name in rows.columns)))
    zero_counts = rows.sparkSession.range(0, 1, 1, 1).select(null_cells, lit(0))
    value_counts = unpivoted.groupBy(unpivoted.columns).count().union(zero_counts)

    def coalesce_as_string(slot_values: Sequence[Column]) -> Column:
        return coalesce(*(value.cast("string") for value in slot_values))

    count = col("count")
    is_not_null = greatest(lit(False), *map(isnotnull, slots))
    string_value = (
        col(slots[dtypes.index("string")])
        if "string" in dtypes
        else lit(None).cast("string")
    )
    most_frequent = F.min(when(is_not_null, struct(-count, *slots)))
    return value_counts.groupBy("column_name").agg(
        F.sum(count).alias("row_count"),
        sum_or_zero(when(~is_not_null, count)).alias("null_count"),
        sum_or_zero(when(string_value.isin(list(placeholders)), count)).alias(
            "placeholder_count"
        ),
        count_if(is_not_null).alias("distinct_count"),
        coalesce_as_string([F.min(slot) for slot in slots]).alias("min_value"),
        coalesce_as_string([F.max(slot) for slot in slots]).alias("max_value"),
        coalesce_as_string([most_frequent[slot] for slot in slots]).alias("top_value"),
        F.max(when(is_not_null, count).otherwise(0)).alias("top_count"),
    )
