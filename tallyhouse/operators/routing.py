"""Operators for routing rows to multiple outputs and unioning DataFrames."""

from collections.abc import Callable, Iterable, Mapping
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tallyhouse.functions.text import first_matching_label
from tallyhouse.session import run_concurrently


class RejectedInputError(ValueError):
    """Raised when a strict load encounters input that would otherwise be quarantined."""


class ValidationResult(NamedTuple):
    """The accepted and rejected rows of a validation. Rejected rows have a ``reason`` column."""

    accepted: DataFrame
    rejected: DataFrame

    def require_clean(self, description: str) -> None:
        """Raise ``RejectedInputError`` with a sample rejected row if any row was rejected."""
        sample_row = self.rejected.first()
        if sample_row is not None:
            raise RejectedInputError(f"rejected {description}: {sample_row.asDict()}")


def screen(df: DataFrame, reject_conditions: Mapping[str, Column]) -> ValidationResult:
    """Validate rows, using the name of the first matching condition as the rejection reason."""
    reason = first_matching_label(reject_conditions)
    rejected_df = df.withColumn("reason", reason).filter(col("reason").isNotNull())
    return ValidationResult(df.filter(reason.isNull()), rejected_df)


def split_rows(
    df: DataFrame, routes: Mapping[str, Column], default: str
) -> dict[str, DataFrame]:
    """Assign each row to the first matching route, or to ``default`` if none matches."""
    route = first_matching_label(routes, default)
    return {name: df.filter(route == name) for name in [*routes, default]}


def multicast(df: DataFrame, *sinks: Callable[[DataFrame], object]) -> list:
    """Cache ``df``, run all sinks on it concurrently, and return their results."""
    df.persist()
    try:
        return run_concurrently(df.sparkSession, *(partial(sink, df) for sink in sinks))
    finally:
        df.unpersist()


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union named DataFrames, prepending ``label_col`` with the name of each row's source."""
    return union_by_name(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )
