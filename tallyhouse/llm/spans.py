"""Column expressions for finding and replacing text spans.

Offsets are 0-based code point positions with exclusive ends. Spark copies an array on append and
scans a string to take a substring, so both are done in blocks to scale to texts with many spans.
"""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    concat_ws,
    element_at,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    when,
)

from tallyhouse.llm.columns import let

BLOCK_SIZE = 1024


def find_match_spans(text: Column, pattern: str) -> Column:
    """Find all leftmost, non-overlapping matches. ``pattern`` must not match the empty string.

    Each struct holds ``start``, ``end``, ``value`` and the unmatched text ``before`` and ``after``.
    """

    def build_spans(parts: Column) -> Column:
        matches, gaps = parts["values"], parts["gaps"]
        lengths = transform(matches, lambda value, i: length(gaps[i]) + length(value))
        return transform(
            _prefix_scan(lengths, add),
            lambda end, i: struct(
                (end - length(matches[i])).alias("start"),
                end.alias("end"),
                matches[i].alias("value"),
                gaps[i].alias("before"),
                gaps[i + 1].alias("after"),
            ),
        )

    all_matches = regexp_extract_all(text, lit(pattern), 0).alias("values")
    return let(struct(all_matches, split(text, pattern).alias("gaps")), build_spans)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace ``spans`` in ``text``, merging overlaps. Spans must be sorted by ``start``."""

    def apply_replacements(parts: Column) -> Column:
        blocks = parts["blocks"]
        max_ends = parts["reaches"]

        def replace_span(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            gap = _substring_from_blocks(blocks, prev_end, span["start"])
            return when(span["start"] >= prev_end, concat(gap, replacement(span)))

        suffix = substr(text, element_at(max_ends, -1) + 1)
        return concat_ws("", transform(spans, replace_span), suffix)

    text_blocks = regexp_extract_all(text, lit(f"(?s).{{1,{BLOCK_SIZE}}}"), 0).alias(
        "blocks"
    )
    running_max_ends = _prefix_scan(spans["end"], greatest).alias("reaches")
    return when(
        size(spans) > 0, let(struct(text_blocks, running_max_ends), apply_replacements)
    ).otherwise(text)


def _substring_from_blocks(blocks: Column, start: Column, end: Column) -> Column:
    indices = sequence((start / BLOCK_SIZE).cast("int"), (end / BLOCK_SIZE).cast("int"))
    block_text = concat_ws("", transform(indices, lambda i: get(blocks, i)))
    return substr(block_text, start % BLOCK_SIZE + 1, end - start)


def _prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute the inclusive prefix scan of an integer array with ``combine``, starting at zero."""
    empty_array = array().cast("array<int>")

    def last_or_default(totals: Column, default: Column) -> Column:
        return coalesce(try_element_at(totals, lit(-1)), default)

    def scan(values: Column) -> Column:
        def append_block(acc: Column, block_start: Column) -> Column:
            def append_total(block_acc: Column, i: Column) -> Column:
                total = combine(
                    last_or_default(block_acc, last_or_default(acc, lit(0))), values[i]
                )
                return concat(block_acc, array(total))

            indices = sequence(
                block_start, least(block_start + BLOCK_SIZE, size(values)) - 1
            )
            return concat(acc, aggregate(indices, empty_array, append_total))

        block_starts = sequence(lit(0), size(values) - 1, lit(BLOCK_SIZE))
        totals = aggregate(block_starts, empty_array, append_block)
        return when(size(values) > 0, totals).otherwise(empty_array)

    return let(numbers, scan)
