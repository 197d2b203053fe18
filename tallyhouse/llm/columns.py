"""Helpers for adding columns and identifying rows in DataFrames with arbitrary column names."""

from collections.abc import Callable, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnull,
    lit,
    shiftrightunsigned,
    struct,
    transform,
    translate,
    xxhash64,
)

from tallyhouse.operators.lookups import SaltFactor, Lookup, enrich


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase A-Z only. Unlike ``lower``, this avoids building Unicode tables on each executor."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def document_key() -> Column:
    """Build a key that distinguishes documents with duplicate or null ids. Sorts by id, nulls last."""
    id_is_null = isnull("doc_id").alias("unnamed")
    return struct(id_is_null, "doc_id", xxhash64("text").alias("text_hash"))


def columns_except(df: DataFrame, names: Sequence[str]) -> list[Column]:
    """Return all columns whose lowercased name is not in ``names``."""
    escaped_names = (
        name.replace("`", "``") for name in df.columns if name.lower() not in names
    )
    return [col(f"`{name}`") for name in escaped_names]


def with_struct_fields(
    df: DataFrame, struct_col: Column, names: Sequence[str]
) -> DataFrame:
    """Add the fields of an expensive struct expression as columns.

    Uses a generator expression so that Spark does not recompute them for a downstream filter.
    """
    return df.select(
        *columns_except(df, names), inline(array(struct_col)).alias(*names)
    )


def join_lookup(
    df: DataFrame,
    join_key: Column,
    lookup_df: DataFrame,
    copies: SaltFactor | None = None,
) -> DataFrame:
    """Left join a lookup table with one row per ``key``, adding its non-key columns."""
    value_columns = [name for name in lookup_df.columns if name != "key"]
    packed = df.select(
        struct(*columns_except(df, value_columns)).alias("row"), join_key.alias("key")
    )
    return enrich(packed, Lookup(lookup_df, ["key"], copies=copies)).select(
        "row.*", *value_columns
    )


def bounded_sample(df: DataFrame, key: str, size: int, seed: int = 0) -> DataFrame:
    """Sample at most ``size`` rows deterministically, using a hash of ``key``."""
    uniform_hash = shiftrightunsigned(xxhash64(lit(seed), key), 11) / 2.0**53
    # Pre-filter so that each task does not send ``size`` rows to the global limit.
    fraction = (2 * size + 100) / max(df.count(), 1)
    return df.filter(uniform_hash < fraction).orderBy(uniform_hash).limit(size)
