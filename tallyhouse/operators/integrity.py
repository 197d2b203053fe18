"""Checks for primary and foreign key constraints, which Parquet does not enforce.

Rows are counted per key before any join, so hot keys do not cause skew.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from tallyhouse.functions.text import first_matching_label


def find_key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each invalid key with its row count and ``fault``: a ``null`` part or a ``duplicate``."""
    has_null_key = reduce(or_, (col(key).isNull() for key in keys))
    violation = first_matching_label(
        {"null": has_null_key, "duplicate": col("row_count") > 1}
    )
    key_counts = df.groupBy(*keys).agg(count("*").alias("row_count"))
    return key_counts.withColumn("fault", violation).filter(col("fault").isNotNull())


def find_orphan_keys(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return each non-null child ``key_value`` missing from the parent, with its ``row_count``."""
    key_counts = (
        child_df.dropna(subset=[key]).groupBy(key).agg(count("*").alias("row_count"))
    )
    return key_counts.join(parent_df.select(key), key, "left_anti").withColumnRenamed(
        key, "key_value"
    )
