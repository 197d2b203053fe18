"""SimHash near-duplicate detection using a similarity join on per-segment popcounts.

Each fingerprint is embedded as a point whose coordinates are the popcounts of its segments.
Flipping a bit changes one coordinate by one, so the Manhattan distance between two points is a
lower bound on the Hamming distance between their fingerprints. A grid range join finds candidate
pairs within the radius, which are then verified by exact Hamming distance.

A single grid would require probing thousands of neighbouring cells per point. Instead, the axes are
split into bands: points within distance ``r`` differ in at most ``r`` bands, so they share a cell
in some grid that ignores ``r`` bands, and no neighbouring cells need to be probed.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, count, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tallyhouse.llm.columns import document_key, text_or_empty
from tallyhouse.llm.workers import configure_executors, with_python_columns
from tallyhouse.operators.graph import connected_components
from tallyhouse.operators.key_sets import KeySet
from tallyhouse.operators.lookups import Lookup, enrich
from tallyhouse.operators.selection import first_per_key
from tallyhouse.sources.workspace import materialize

FINGERPRINT_BITS = 64
HASH_SEED = 42

# Each grid replicates every point. Beyond this limit, it is cheaper to accept larger cells.
MAX_GRIDS = 256


def with_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Add a 64-bit SimHash ``fingerprint``: the strict bitwise majority of XXH64 shingle hashes.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than ``shingle_words``
    words forms a single shingle. Null or blank texts get a fingerprint of zero.
    """
    fingerprint_fn = partial(_compute_fingerprint, shingle_words)
    text = text_or_empty().cast("binary")
    return with_python_columns(
        docs, [text], "fingerprint BIGINT", lambda: fingerprint_fn
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row, including duplicates.

    Documents are connected if their fingerprints are within Hamming distance ``max_distance``.
    ``component_id`` is the smallest ``doc_id`` in the connected component, and is null only if all
    ids in the component are null. Other columns are dropped.
    """
    grouped = _with_canonical_key(docs, shingle_words, max_distance)
    return grouped.select(
        "key.doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep one unmodified row with the smallest id from each near-duplicate group.

    See ``find_near_duplicate_groups`` for the grouping. Texts without duplicates are not shuffled.
    """
    grouped = _with_canonical_key(docs, shingle_words, max_distance)
    key_counts = grouped.groupBy(
        "key", (col("key") == col("first")).alias("stays")
    ).count()
    duplicate_keys = materialize(key_counts.filter("count > 1 OR NOT stays"))
    packed = docs.select(struct("*").alias("row"), document_key().alias("key"))
    unaffected = KeySet.of(duplicate_keys.select("key")).others(packed, copies=1)
    repeated_canonical_keys = duplicate_keys.filter("stays").select("key")
    if repeated_canonical_keys.isEmpty():
        return unaffected.select("row.*")
    deduplicated = first_per_key(
        KeySet.of(repeated_canonical_keys).matching(packed), ["key"], ["key"]
    )
    return unaffected.union(deduplicated).select("row.*")


def find_fingerprint_components(
    fingerprints: DataFrame,
    max_distance: int,
    segment_bits: int = 2,
    block_size: int = 2048,
) -> DataFrame:
    """Map each ``fingerprint`` that has a near duplicate to its ``component`` representative.

    Args:
        segment_bits: segment width. Narrower segments preserve more information: two random points
            collide with probability 2**-45 at two bits, 2**-30 at four and 2**-19 at eight.
        block_size: oversized cells are split into blocks of about this many points, with one tile
            per pair of blocks. This spreads skewed cells across tasks without losing any edges.
    """
    if (
        FINGERPRINT_BITS % segment_bits
        or not 0 <= max_distance < FINGERPRINT_BITS // segment_bits - 1
    ):
        raise ValueError(
            "segments must divide the fingerprint and outnumber the distance by two"
        )
    configure_executors(fingerprints.sparkSession)
    distinct = fingerprints.select("fingerprint").distinct()
    points = materialize(distinct.withColumn("counts", _segment_counts(segment_bits)))
    grid_masks = _choose_grid_masks(
        points.count(), max_distance, segment_bits, block_size / 8
    )
    cells_sql = ", ".join(f"xxhash64({mask}L, counts & {mask}L)" for mask in grid_masks)
    cell_points = points.withColumn("cell", explode(expr(f"array({cells_sql})")))
    edges = _build_tiles(cell_points, block_size).mapInArrow(
        partial(_find_spanning_links, max_distance), "member BIGINT, group BIGINT"
    )
    return connected_components(materialize(edges.distinct())).toDF(
        "fingerprint", "component"
    )


def _compute_fingerprint(shingle_words: int, text: bytes) -> tuple[int]:
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), ">u8"
    )
    votes = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return (int.from_bytes(np.packbits(votes > len(hashes) / 2), "big", signed=True),)


def _with_canonical_key(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and its component's smallest key as ``first``."""
    keyed = docs.select(document_key().alias("key"), "text")
    fingerprints = materialize(with_fingerprints(keyed, shingle_words).drop("text"))
    components = materialize(find_fingerprint_components(fingerprints, max_distance))
    joined = enrich(fingerprints, Lookup(components, ["fingerprint"]))
    labelled = materialize(
        joined.withColumn("component", coalesce("component", "fingerprint"))
    )
    canonical_keys = labelled.groupBy("component").agg(F.min("key").alias("first"))
    return enrich(labelled, Lookup(canonical_keys, ["component"]))


def _segment_counts(segment_bits: int) -> Column:
    """Build the embedding by unary-encoding each segment's popcount within that segment.

    The Manhattan distance between two points then equals the Hamming distance of their encodings.
    """
    unary_exprs = (
        f"(((1L << bit_count((fingerprint >>> {shift}) & {2**segment_bits - 1}L)) - 1) << {shift})"
        for shift in range(0, FINGERPRINT_BITS, segment_bits)
    )
    return expr(" | ".join(unary_exprs))


def _choose_grid_masks(
    num_points: int, radius: int, segment_bits: int, target_cell_size: float
) -> list[int]:
    """Return each grid's axes as a signed bit mask. Larger inputs get more and finer grids."""
    num_axes = FINGERPRINT_BITS // segment_bits
    collision_prob = math.comb(2 * segment_bits, segment_bits) / 4**segment_bits
    for num_bands in count(radius + 2):
        expected_size = num_points * collision_prob ** (
            num_axes * (num_bands - radius) / num_bands
        )
        if (
            expected_size <= target_cell_size
            or num_bands == num_axes
            or math.comb(num_bands + 1, radius) > MAX_GRIDS
        ):
            break
    segment_masks = [
        (2**segment_bits - 1) << shift
        for shift in range(0, FINGERPRINT_BITS, segment_bits)
    ]
    band_masks = [sum(segment_masks[band::num_bands]) for band in range(num_bands)]
    unsigned_masks = [
        sum(subset) for subset in combinations(band_masks, num_bands - radius)
    ]
    return np.array(unsigned_masks, np.uint64).view(np.int64).tolist()


def _build_tiles(cell_points: DataFrame, block_size: int) -> DataFrame:
    """Group ``points`` into bounded-size tiles so that every pair in a cell shares a tile."""
    block_counts = cell_points.groupBy("cell").agg(
        ceil(F.count("*") / block_size).alias("blocks")
    )
    skewed_cells = Lookup(
        materialize(block_counts.filter("blocks > 2")), ["cell"], defaults={"blocks": 2}
    )
    block_id = pmod(xxhash64("fingerprint"), "blocks")
    other_block_id = explode(
        array_remove(sequence(lit(0), col("blocks") - 1), block_id)
    )
    paired = enrich(cell_points, skewed_cells).withColumn("partner", other_block_id)
    tiles = paired.groupBy(
        "cell", least(block_id, "partner"), greatest(block_id, "partner")
    )
    points = collect_list(struct("fingerprint", "counts")).alias("points")
    return tiles.agg(points).filter(size("points") > 1).select("points")


def _find_spanning_links(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield an edge from each matched fingerprint to its union-find root, per batch of tiles.

    Within a tile, a sweep line compares only points whose coordinate sums are within ``radius``.
    """
    for batch in batches:
        tiles = batch["points"]
        fingerprints, counts = (
            field.to_numpy().view(np.uint64) for field in tiles.flatten().flatten()
        )
        tile_ids = np.repeat(np.arange(len(tiles)), tiles.value_lengths().to_numpy())
        sort_keys = 2 * FINGERPRINT_BITS * tile_ids + np.bitwise_count(counts)
        order = np.argsort(sort_keys)
        sort_keys = sort_keys[order]
        fingerprints = fingerprints[order]
        counts = counts[order]
        window_ends = np.searchsorted(sort_keys, sort_keys + radius, side="right")

        members, vertex_ids = np.unique(
            fingerprints.view(np.int64), return_inverse=True
        )
        parents = np.arange(len(members))
        active = np.arange(len(fingerprints))
        for offset in range(1, (window_ends - active).max(initial=0)):
            active = active[active + offset < window_ends[active]]
            candidates = active[
                np.bitwise_count(counts[active] ^ counts[active + offset]) <= radius
            ]
            matches = candidates[
                np.bitwise_count(
                    fingerprints[candidates] ^ fingerprints[candidates + offset]
                )
                <= radius
            ]
            _union_components(
                parents, vertex_ids[matches], vertex_ids[matches + offset]
            )

        roots = _find_roots(parents, np.arange(len(members)))
        has_match = np.bincount(roots)[roots] > 1
        yield pa.record_batch(
            {"member": members[has_match], "group": members[roots[has_match]]}
        )


def _union_components(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find_roots(parents, left)
        right = _find_roots(parents, right)
        roots_differ = left != right
        left = left[roots_differ]
        right = right[roots_differ]
        parents[np.maximum(left, right)] = np.minimum(left, right)


def _find_roots(parents: np.ndarray, vertices: np.ndarray) -> np.ndarray:
    while ((grandparents := parents[parents[vertices]]) != parents[vertices]).any():
        parents[vertices] = grandparents
    return parents[vertices]
