"""Row-level changes for storage formats without ``MERGE``, ``DELETE`` or generated IDs.

Each function computes the rows to write; a table from ``tallyhouse.sources`` then persists them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tallyhouse.operators.key_sets import KeySet
from tallyhouse.operators.lookups import estimated_bytes, fits_broadcast
from tallyhouse.operators.ordering import Order, with_position


def find_new_rows(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the distinct incoming rows not in ``existing``, comparing all incoming columns.

    If the existing table is larger than the incoming batch, only its candidate matches are shuffled.
    """
    projected = existing.select(incoming.columns)
    if fits_broadcast(projected) or estimated_bytes(projected) <= estimated_bytes(
        incoming
    ):
        return incoming.distinct().subtract(projected)
    incoming_set = KeySet.of(incoming)
    return incoming_set.keys.subtract(incoming_set.matching(projected, copies=1))


def delete_where(rows: DataFrame, condition: Column) -> DataFrame:
    """Apply SQL ``DELETE`` semantics: keep the rows where the condition is false or null."""
    return rows.filter(~condition.eqNullSafe(True))


def merge_totals(
    existing: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add the incoming totals to the existing ones, summing every non-key column."""
    sums = [F.sum(name).alias(name) for name in existing.columns if name not in keys]
    return existing.unionByName(incoming).groupBy(*keys).agg(*sums)


def assign_surrogate_keys(
    existing: DataFrame, candidates: DataFrame, key: str, id_column: str, order: Order
) -> DataFrame:
    """Return the candidates with a new ``key``, assigning IDs after the highest existing one.

    IDs are consecutive and follow ``order``. ``candidates`` must have one row per key.
    """
    new_rows = candidates.join(existing.select(key), key, "left_anti")
    max_id = existing.agg(coalesce(F.max(id_column), lit(0))).scalar()
    numbered = with_position(new_rows, order, id_column)
    return numbered.withColumn(id_column, col(id_column) + max_id)
