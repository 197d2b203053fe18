"""Skew-resistant joins.

A lookup table is broadcast only if it fits the session's broadcast threshold. Larger tables use a
shuffle join: rows with a hot key are salted across several partitions, and only the lookup rows
for that key are replicated to each of them.
"""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import DateType, IntegralType, StringType

from tallyhouse.operators.sizing import prepare_join_side, estimate_num_partitions
from tallyhouse.session import get_broadcast_threshold, get_shuffle_partitions
from tallyhouse.sources.workspace import materialize

log = logging.getLogger(__name__)

# Number of partitions to salt a key across: a constant for all keys, or a per-key expression.
SaltFactor = Column | int

# Maximum number of hot keys to salt. No other key can account for more than 1/256 of the rows,
# and adaptive query execution (AQE) handles the remaining skew.
HOT_KEYS_TRACKED = 256

_MATCHED = "_matched"


@dataclass(frozen=True)
class Lookup:
    """A lookup table and its join options. Each key has one row, or a small bounded number.

    Attributes:
        on: join key columns, with the same names on both sides.
        required: drop unmatched rows (inner join) instead of filling with nulls (left join).
        defaults: default values for unmatched rows, by column.
        nulls_match: use null-safe equality, so null keys match as they do in a ``groupBy``.
        copies: salt factor for a shuffle join. Estimated from the data by default.
        tasks: force a shuffle join with this many partitions, regardless of estimated table size.
    """

    table: DataFrame
    on: Sequence[str]
    required: bool = False
    defaults: Mapping[str, object] = field(default_factory=dict)
    nulls_match: bool = False
    copies: SaltFactor | None = None
    tasks: int | None = None

    def if_shuffled(self, tasks: int | None) -> "Lookup":
        """Return this lookup with ``tasks`` shuffle partitions, unless its table can be broadcast."""
        return (
            replace(self, tasks=tasks)
            if tasks and not fits_broadcast(self.table)
            else self
        )


def enrich(rows: DataFrame, *lookups: Lookup) -> DataFrame:
    """Join each lookup table onto ``rows``, which must contain all the join keys.

    When hot key detection is needed, a single scan of the key columns covers all lookups.
    """
    join_plans = [
        (lookup, not lookup.tasks and fits_broadcast(lookup.table))
        for lookup in lookups
    ]
    shuffle_lookups = [
        lookup for lookup, use_broadcast in join_plans if not use_broadcast
    ]
    keys_to_profile = [
        tuple(lookup.on) for lookup in shuffle_lookups if lookup.copies is None
    ]
    salt_factors = dict(zip(keys_to_profile, hot_key_copies(rows, *keys_to_profile)))
    for lookup, use_broadcast in join_plans:
        table = (
            lookup.table.withColumn(_MATCHED, lit(True))
            if lookup.defaults
            else lookup.table
        )
        log.debug(
            "the lookup on %s is %s",
            lookup.on,
            "broadcast" if use_broadcast else "shuffled",
        )
        if use_broadcast:
            table, salt_cols = broadcast(table), []
        else:
            salt_factor = (
                salt_factors[tuple(lookup.on)]
                if lookup.copies is None
                else lookup.copies
            )
            rows, table, salt_cols = _salt_join_sides(rows, table, salt_factor, "_salt")
            join_keys = [*lookup.on, *salt_cols]
            rows, table = (
                prepare_join_side(side, join_keys, lookup.tasks)
                for side in (rows, table)
            )
        joined = _join(rows, table, [*lookup.on, *salt_cols], lookup)
        rows = _fill_defaults(joined, lookup.defaults).drop(*salt_cols, _MATCHED)
    return rows


def summary_lookup(
    summary: DataFrame, on: Sequence[str], required: bool = False
) -> Lookup:
    """Build a null-safe lookup that joins a per-group summary back onto its source rows.

    Detecting hot keys would recompute the rows, so skew is left to AQE, which sees actual shuffle
    sizes and replicates summary rows only for oversized partitions.
    """
    return Lookup(summary, on, required, nulls_match=True, copies=1)


def keep_matching(
    rows: DataFrame, keys: DataFrame, copies: SaltFactor | None = None
) -> DataFrame:
    """Semi join on all columns of ``keys``, whose rows must be distinct."""
    return enrich(rows, Lookup(keys, keys.columns, required=True, copies=copies))


def join_many_to_many(left: DataFrame, right: DataFrame, lookup: Lookup) -> DataFrame:
    """Inner join two tables that may both have duplicate keys, plus a one-row-per-key ``lookup``.

    A key that is hot on either side is salted on that side and replicated on the other.
    """
    tasks = lookup.tasks or estimate_num_partitions(left, right)
    if not tasks and fits_broadcast(left) and fits_broadcast(right):
        left_salt_factor = right_salt_factor = 1
    else:
        [left_salt_factor], [right_salt_factor] = (
            hot_key_copies(side, lookup.on, tasks=tasks) for side in (left, right)
        )
    left = enrich(
        left, replace(lookup, required=True, copies=left_salt_factor, tasks=tasks)
    )
    left, right, left_salt_cols = _salt_join_sides(
        left, right, left_salt_factor, "_left_salt"
    )
    right, left, right_salt_cols = _salt_join_sides(
        right, left, right_salt_factor, "_right_salt"
    )
    salt_cols = left_salt_cols + right_salt_cols
    keys = [*lookup.on, *salt_cols]
    return (
        prepare_join_side(left, keys, tasks)
        .join(prepare_join_side(right, keys, tasks), keys)
        .drop(*salt_cols)
    )


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a stored table is based on its file sizes."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether a table's estimated size is within the broadcast threshold."""
    return estimated_bytes(table) <= get_broadcast_threshold(table.sparkSession)


def materialize_unless_small(table: DataFrame) -> DataFrame:
    """Materialize a derived table unless its estimated size already allows a broadcast.

    Spark estimates an aggregate to be as large as its input. Materializing it reveals whether it can
    actually be broadcast, which avoids shuffling the other side of the join.
    """
    return table if fits_broadcast(table) else materialize(table)


def salt_factor_from_counts(counts: DataFrame, key: str, count_col: str) -> SaltFactor:
    """Compute a salt factor like ``hot_key_copies``, using per-key row counts instead of a scan."""
    key_hash = xxhash64(col(key).try_cast(dict(counts.dtypes)[key]))
    rows_per_salt = counts.agg(F.sum(count_col)).scalar() / (
        2 * get_shuffle_partitions(counts.sparkSession)
    )
    salt_factor = ceil(col(count_col) / greatest(rows_per_salt, lit(1)))
    top_keys = (
        counts.orderBy(desc(count_col))
        .limit(HOT_KEYS_TRACKED)
        .select(key_hash, salt_factor)
    )
    return _salt_factor_by_hash(key_hash, dict(top_keys.collect()))


def hot_key_copies(
    rows: DataFrame, *keys: Sequence[str], tasks: int | None = None
) -> list[SaltFactor]:
    """Estimate a per-key salt factor for each list of key columns.

    Hot keys are detected with a fixed-size frequency sketch, which affects only partitioning, never
    the join result. ``tasks`` is the total partition count and defaults to the session's shuffle
    partitions.
    """
    if not keys:
        return []
    tasks = tasks or get_shuffle_partitions(rows.sparkSession)
    dtypes = dict(rows.dtypes)
    # Cast so that lookup tables with narrower or wider key types produce the same hash.
    hashes = [
        xxhash64(*(col(name).try_cast(dtypes[name]) for name in key)) for key in keys
    ]
    sketches = [
        call_function("approx_top_k", key_hash, lit(HOT_KEYS_TRACKED))
        for key_hash in hashes
    ]
    row_count, *top_keys = rows.agg(F.count("*"), *sketches).first()
    rows_per_salt = max(row_count / (2 * tasks), 1)
    return [
        _salt_factor_by_hash(
            key_hash, {item: math.ceil(count / rows_per_salt) for item, count in counts}
        )
        for key_hash, counts in zip(hashes, top_keys)
    ]


def is_hot_key(*copies: SaltFactor) -> Column | None:
    """Return a predicate for rows where any per-key salt factor exceeds 1.

    Takes the results of ``hot_key_copies`` and returns ``None`` if they contain no hot keys.
    """
    per_key_factors = [factor for factor in copies if isinstance(factor, Column)]
    return greatest(lit(1), *per_key_factors) > 1 if per_key_factors else None


def hot_key_condition(
    rows: DataFrame, keys: Sequence[str], tasks: int | None
) -> Column | None:
    """Return a predicate for keys that would skew a shuffle into ``tasks`` partitions, if any."""
    return is_hot_key(*hot_key_copies(rows, keys, tasks=tasks)) if tasks else None


def _salt_factor_by_hash(key_hash: Column, copies: Mapping[int, int]) -> SaltFactor:
    entries = ", ".join(
        f"{key}L, {factor}" for key, factor in copies.items() if factor > 1
    )
    if not entries:
        return 1
    return coalesce(try_element_at(expr(f"map({entries})"), key_hash), lit(1))


def _salt_join_sides(
    split: DataFrame, replicated: DataFrame, copies: SaltFactor, name: str
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Add a salt column to both sides if needed, and return them with any extra join key."""
    if isinstance(copies, int) and copies == 1:
        return split, replicated, []
    # The salt must be deterministic across task retries, so it avoids random numbers and doubles,
    # whose low-order bits can vary. Including the partition ID spreads out identical rows.
    exact_types = (IntegralType, StringType, DateType)
    hash_cols = [
        column.name
        for column in split.schema
        if isinstance(column.dataType, exact_types)
    ]
    row_salt = pmod(F.hash(spark_partition_id(), *hash_cols), lit(copies))
    all_salts = explode(sequence(lit(0), lit(copies) - 1))
    return (
        split.withColumn(name, row_salt),
        replicated.withColumn(name, all_salts),
        [name],
    )


def _join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], lookup: Lookup
) -> DataFrame:
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    eq_op = "<=>" if lookup.nulls_match else "="
    condition = expr(
        " AND ".join(f"`{key}` {eq_op} `{alias}`" for key, alias in key_aliases.items())
    )
    how = "inner" if lookup.required else "left"
    return rows.join(table.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def _fill_defaults(rows: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    for name, value in defaults.items():
        rows = rows.withColumn(name, when(col(_MATCHED), col(name)).otherwise(value))
    return rows
