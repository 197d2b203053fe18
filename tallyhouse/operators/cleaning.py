"""Detect and remove common data quality problems in flat files, and cast columns safely."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, length, lit, raise_error, when

from tallyhouse.operators.lookups import keep_matching


def rows_with_nulls(df: DataFrame, columns: Sequence[str], count_col: str) -> DataFrame:
    """Return the rows with a null in any of ``columns``, adding the null count as ``count_col``."""
    null_count = sum(col(column).isNull().cast("int") for column in columns)
    return df.withColumn(count_col, null_count).filter(col(count_col) > 0)


def drop_repeated_headers(df: DataFrame, column: str, prefix: str) -> DataFrame:
    """Drop embedded header rows, where ``column`` starts with ``prefix``. Nulls are kept."""
    return df.filter(col(column).isNull() | ~col(column).startswith(prefix))


def find_duplicate_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows whose non-null key occurs more than once."""
    duplicate_keys = df.groupBy(*keys).count().filter(col("count") > 1)
    return keep_matching(df, duplicate_keys.select(*keys))


def cast_strict(
    df: DataFrame, types: Mapping[str, str], max_lengths: Mapping[str, int]
) -> DataFrame:
    """Cast columns and enforce maximum string lengths. Any invalid value fails the job."""

    def raise_if_invalid(
        name: str, value: Column, is_invalid: Column, target: str
    ) -> Column:
        message = concat(
            lit(f"{name} does not fit {target}: "), col(name).cast("string")
        )
        return when(is_invalid, raise_error(message)).otherwise(value)

    for name, data_type in types.items():
        value = col(name).try_cast(data_type)
        cast_failed = value.isNull() & col(name).isNotNull()
        df = df.withColumn(name, raise_if_invalid(name, value, cast_failed, data_type))
    for name, limit in max_lengths.items():
        too_long = length(name) > limit
        df = df.withColumn(
            name, raise_if_invalid(name, col(name), too_long, f"{limit} characters")
        )
    return df
