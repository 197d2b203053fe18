"""Outcome counters for every step of every filter order, packed as bit fields of one large integer.

Each document is represented by a bitmask: one bit per filter, set if it fails that filter, followed
by a good bit and a toxic bit. Summing the masks' packed integers adds all their counters at once.
"""

from collections import Counter
from collections.abc import Mapping
from functools import cache
from itertools import permutations

import numpy as np

COUNTERS = (
    "kept",
    "removed",
    "redundant",
    "unique_fails",
    "good_lost",
    "toxic_lost",
    "shapley",
)

# Each field is two 64-bit words. A count must fit in the low word. Since a partition has fewer than
# 2**63 documents, the high word holds any overflow without carrying into the next field.
_WORD, _WORDS_PER_FIELD = np.dtype("<i8"), 2


def steps(filters: int) -> list[tuple[tuple[int, ...], int]]:
    """Return every (filter order, zero-based step) pair for this number of filters, in field order."""
    return [
        (order, step)
        for order in permutations(range(filters))
        for step in range(filters)
    ]


def compute_outcome_totals(
    counts_by_mask: Mapping[int, int], filters: int
) -> np.ndarray:
    """Return one row of ``COUNTERS`` per entry of ``steps``, given the document count for each mask."""
    return unpack_counters(
        sum(packed(mask, filters) * count for mask, count in counts_by_mask.items()),
        filters,
    )


@cache
def packed(mask: int, filters: int) -> int:
    """Pack the counter increments for one document with this mask into a single integer."""
    *fails, is_good, is_toxic = (bool(mask >> bit & 1) for bit in range(filters + 2))
    first_failure_by_order = {
        order: next((filter_id for filter_id in order if fails[filter_id]), None)
        for order in permutations(range(filters))
    }
    first_failure_counts = Counter(first_failure_by_order.values())

    def compute_outcome(order: tuple[int, ...], step: int) -> tuple[int, ...]:
        filter_id = order[step]
        first_failure = first_failure_by_order[order]
        is_kept = first_failure not in order[: step + 1]
        is_removed = filter_id == first_failure
        is_redundant = fails[filter_id] and not is_removed
        is_only_failure = fails[filter_id] and sum(fails) == 1
        return (
            is_kept,
            is_removed,
            is_redundant,
            is_only_failure,
            is_removed and is_good,
            is_removed and is_toxic,
            first_failure_counts[filter_id],
        )

    counts = np.array(
        [compute_outcome(*step) for step in steps(filters)], _WORD
    ).reshape(-1, 1)
    return int.from_bytes(
        np.pad(counts, [(0, 0), (0, _WORDS_PER_FIELD - 1)]).tobytes(), "little"
    )


def unpack_counters(packed_total: int, filters: int) -> np.ndarray:
    """Unpack a sum of ``packed`` integers. Raise ``OverflowError`` if a count does not fit in a long."""
    shape = (len(steps(filters)), len(COUNTERS), _WORDS_PER_FIELD)
    raw_bytes = packed_total.to_bytes(int(np.prod(shape)) * _WORD.itemsize, "little")
    counts, overflow = np.moveaxis(
        np.frombuffer(raw_bytes, _WORD).reshape(shape), -1, 0
    )
    if overflow.any() or (counts < 0).any():
        raise OverflowError("a count of the audit does not fit a long")
    return counts
