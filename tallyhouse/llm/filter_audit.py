"""Audit how document filters overlap and what each one removes under every filter ordering.

Each text is read once and reduced to a bitmask of the filters it fails. Masks are pre-aggregated per
``part`` before the shuffle, so even a part with most of the corpus is reduced to a few dozen rows.
Their packed counters (see ``packed_counters``) are then summed per part and unpacked.

A null text or part is treated as an empty string, and long texts are not truncated. Every row is
counted, including duplicates. Rows with the same id are not flagged as duplicates of each other, and
a null id is neither smaller nor larger than any other. A document is good or toxic if any of its
labels says so. The audit returns only counts, so other document columns are ignored.
"""

from collections.abc import Iterator, Mapping
from hashlib import sha256
from string import ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    collect_list,
    length,
    lit,
    map_from_entries,
    struct,
    when,
)

from tallyhouse.llm.columns import text_or_empty, join_lookup
from tallyhouse.llm.packed_counters import COUNTERS, compute_outcome_totals, steps
from tallyhouse.llm.workers import configure_executors, with_python_columns
from tallyhouse.operators.lookups import materialize_unless_small
from tallyhouse.sources.workspace import materialize

# Seven filters already produce 35,280 steps across all orderings.
MAX_FILTERS = 7

# Characters that are typical of markup and code rather than of prose.
SYMBOLS = b"#$%&*|"

_UPPERCASE_BYTES = ascii_uppercase.encode()
_METRICS_SCHEMA = (
    "n_words INT, n_distinct INT, n_capitals INT, has_symbol BOOLEAN, digest BINARY"
)


def standard_filters(
    min_words: int = 200, min_distinct_percent: int = 50, max_capital_percent: int = 3
) -> dict[str, Column]:
    """Return the failure conditions: too short, repetitive, excess uppercase, symbols, duplicate."""

    def multiply(factor: int, name: str) -> Column:
        return col(name).cast("bigint") * factor

    return {
        "A": col("n_words") < min_words,
        "B": multiply(100, "n_distinct") < multiply(min_distinct_percent, "n_words"),
        "C": multiply(100, "n_capitals") > multiply(max_capital_percent, "n_chars"),
        "D": col("has_symbol"),
        "E": col("doc_id") > col("original_id"),
    }


def compute_document_metrics(docs: DataFrame, part_column: str = "lang") -> DataFrame:
    """Return each document's ``doc_id``, ``part`` and the text metrics used by ``standard_filters``.

    Words are split on ASCII whitespace. ``original_id`` is the smallest id in the whole table with
    the same text, compared by SHA-256, or null if no other id has that text.
    """
    texts = docs.select(
        "doc_id", col(part_column).alias("part"), text_or_empty().alias("text")
    )
    with_counts = with_python_columns(
        texts,
        [col("text").cast("binary")],
        _METRICS_SCHEMA,
        lambda: _compute_text_metrics,
    )
    metrics = materialize(
        with_counts.withColumn("n_chars", length("text")).drop("text")
    )
    id_ranges = metrics.groupBy(col("digest").alias("key")).agg(
        F.min("doc_id").alias("original_id"), F.max("doc_id").alias("last_id")
    )
    originals = materialize_unless_small(
        id_ranges.filter("original_id < last_id").drop("last_id")
    )
    return join_lookup(metrics, col("digest"), originals).drop("digest")


def audit_filters(
    metrics: DataFrame,
    filters: Mapping[str, Column],
    labels: DataFrame,
    separator: str = "",
) -> DataFrame:
    """Return one row per ``part``, ``filter_order`` and 1-based ``step``, with these document counts.

    - ``kept``: remaining after this step; ``removed``: dropped at this step.
    - ``redundant``: failing this filter but already dropped; ``unique_fails``: failing only this one.
    - ``good_lost`` and ``toxic_lost``: removed documents whose ``quality`` or ``toxic`` label is 1.
    - ``shapley``: this filter's removals summed over all orderings; their mean is its Shapley value.

    Args:
        metrics: ``doc_id``, ``part`` and any columns the filters use.
        filters: maps each filter name to its failure condition. A null condition counts as a pass.
        separator: the delimiter between filter names in ``filter_order``.
    """
    if not 1 <= len(filters) <= MAX_FILTERS:
        raise ValueError(f"an audit takes 1 to {MAX_FILTERS} filters")
    names = list(filters)

    def compute_part_totals(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        order_steps = steps(len(names))
        key_columns = {
            "filter_order": pa.array(
                separator.join(names[n] for n in order) for order, _ in order_steps
            ),
            "step": pa.array((step + 1 for _, step in order_steps), pa.int32()),
        }
        step_filters = pa.array(names[order[step]] for order, step in order_steps)
        for batch in batches:
            for part, counts_by_mask in zip(*batch.to_pydict().values()):
                counts = dict(
                    zip(
                        COUNTERS,
                        compute_outcome_totals(dict(counts_by_mask), len(names)).T,
                    )
                )
                parts = pa.repeat(part, len(order_steps))
                yield pa.record_batch(
                    {"part": parts, **key_columns, **counts, "filter": step_filters}
                )

    configure_executors(metrics.sparkSession)
    mask_counts = (
        _build_failure_masks(metrics, list(filters.values()), labels)
        .groupBy("part", "mask")
        .count()
    )
    counts_by_mask = map_from_entries(collect_list(struct("mask", "count"))).alias(
        "documents"
    )
    counter_fields = ", ".join(f"{name} BIGINT" for name in COUNTERS)
    schema = (
        f"part STRING, filter_order STRING, step INT, {counter_fields}, filter STRING"
    )
    return (
        mask_counts.groupBy("part")
        .agg(counts_by_mask)
        .mapInArrow(compute_part_totals, schema)
    )


def _compute_text_metrics(text: bytes) -> tuple[int, int, int, bool, bytes]:
    words = text.split()
    n_capitals = len(text) - len(text.translate(None, _UPPERCASE_BYTES))
    has_symbol = any(symbol in text for symbol in SYMBOLS)
    return len(words), len(set(words)), n_capitals, has_symbol, sha256(text).digest()


def _build_failure_masks(
    metrics: DataFrame, failures: list[Column], labels: DataFrame
) -> DataFrame:
    def to_bitmask(conditions: list[Column], start_bit: int) -> Column:
        return sum(
            when(condition, 1 << n).otherwise(0)
            for n, condition in enumerate(conditions, start_bit)
        )

    label_bits = to_bitmask(
        [col(name).cast("int") == 1 for name in ("quality", "toxic")], len(failures)
    )
    label_masks = labels.groupBy(col("doc_id").alias("key")).agg(
        bit_or(label_bits).alias("marks")
    )
    part = coalesce(col("part").cast("string"), lit("")).alias("part")
    failure_masks = metrics.select(
        "doc_id", part, to_bitmask(failures, 0).alias("failures")
    )
    mask = col("failures") + coalesce("marks", lit(0))
    return join_lookup(failure_masks, col("doc_id"), label_masks).select(
        "part", mask.alias("mask")
    )
