"""Random hyperplane LSH: sign sketches, hash tables and pairwise comparisons within a tile.

A random hyperplane separates two vectors with probability angle / pi (Charikar, 2002). A sketch
stores one sign bit for each of ``NUM_HYPERPLANES`` hyperplanes, and each table hashes on a random
subset of those bits. The sketches alone therefore determine in which tables two vectors collide.
"""

import math
from dataclasses import dataclass
from functools import cached_property, lru_cache
from hashlib import blake2b
from itertools import count

import numpy as np
import pyarrow as pa

NUM_HYPERPLANES = 256

# A bucket's hash code must fit in a signed long.
MAX_HASH_BITS = 62

# Estimated cost of shuffling a sketch, in comparisons against a bucket of the target size.
_BUCKETS_PER_SHUFFLE = 4

# Points in the same ``clique`` are already known to be linked, so tiles skip those pairs.
NO_CLIQUE = -1

CANDIDATES_SCHEMA = pa.schema([("point", pa.int64()), ("hash_table", pa.int32())])
LINKS_SCHEMA = pa.schema(
    [("point", pa.int64()), ("n_links", pa.int64()), ("leader", pa.int64())]
)


@dataclass(frozen=True)
class SignTables:
    """LSH tables for finding pairs with a cosine similarity of at least ``threshold``.

    There are ``tables`` hash tables, each keyed on ``bits`` sketch bits. Pairs whose Hamming
    distance exceeds ``max_distance`` are not considered candidates.
    """

    threshold: float
    bits: int
    tables: int
    max_distance: int
    seed: int = 0

    @classmethod
    def sized_for(
        cls,
        num_points: int,
        threshold: float,
        miss_rate: float,
        bucket_size: int,
        seed: int = 0,
        spread: np.ndarray | None = None,
    ) -> "SignTables":
        """Choose the fewest tables that meet ``miss_rate`` with buckets of about ``bucket_size``.

        ``miss_rate`` is the false negative probability for a pair exactly at the threshold; more
        similar pairs are less likely to be missed.

        Args:
            spread: the points' ``hamming_distance_distribution``. For anisotropic vectors, such as
                most models' embeddings, a bit separates fewer than half of all pairs and buckets
                become oversized. Bits are then added while the savings outweigh the cost of the
                extra tables.
        """
        if not (0 < threshold <= 1 and 0 < miss_rate < 1):
            raise ValueError("the threshold and the miss rate must lie between 0 and 1")
        bits = max(math.ceil(math.log2(max(num_points, 1) / bucket_size)), 4)
        p_flip = math.acos(threshold) / math.pi
        distances = range(NUM_HYPERPLANES + 1)
        distance_pmf = np.array(
            [
                math.comb(NUM_HYPERPLANES, d)
                * p_flip**d
                * (1 - p_flip) ** (NUM_HYPERPLANES - d)
                for d in distances
            ]
        )
        max_distance = next(
            d for d in distances if distance_pmf[d + 1 :].sum() <= 0.01 * miss_rate
        )

        def count_required_tables(bits: int) -> int:
            p_miss = 1 - _collision_probability(bits)
            return next(
                n for n in count(1) if distance_pmf @ p_miss**n <= 0.99 * miss_rate
            )

        def estimate_false_positives(bits: int) -> float:
            """Estimate a point's collisions in one table with points beyond ``max_distance``."""
            return (
                num_points
                * (spread * _collision_probability(bits))[max_distance + 1 :].sum()
            )

        def estimate_cost(bits: int) -> float:
            return count_required_tables(bits) * (
                _BUCKETS_PER_SHUFFLE * bucket_size + estimate_false_positives(bits)
            )

        while (
            spread is not None
            and bits < MAX_HASH_BITS
            and estimate_false_positives(bits) > 2 * bucket_size
        ):
            # The table count grows in steps, so two extra bits may lower the cost when one does not.
            if all(
                estimate_cost(bits + extra_bits) >= estimate_cost(bits)
                for extra_bits in (1, 2, 3)
            ):
                break
            bits += 1
        return cls(threshold, bits, count_required_tables(bits), max_distance, seed)

    @cached_property
    def positions(self) -> np.ndarray:
        """The sketch bit positions that each table hashes on."""
        choose = np.random.default_rng(self.seed).choice
        return np.array(
            [
                choose(NUM_HYPERPLANES, self.bits, replace=False)
                for _ in range(self.tables)
            ]
        )

    def masks(self) -> list[list[int]]:
        """Return each table's sketch bitmask as a list of 64-bit words."""
        return [
            _words(np.isin(np.arange(NUM_HYPERPLANES), bit_positions))
            for bit_positions in self.positions
        ]

    def screen(self, tile: pa.Table) -> pa.Table:
        """Return the points that first collide with a similar sketch in this tile.

        The result follows ``CANDIDATES_SCHEMA``.
        """
        left, right = _split_tile(tile)
        is_similar = _hamming_distances(left, right) <= self.max_distance
        left, right, _ = self._first_meetings(left, right, is_similar)
        return (
            pa.concat_tables([left, right])
            .select(CANDIDATES_SCHEMA.names)
            .cast(CANDIDATES_SCHEMA)
        )

    def verify(self, tile: pa.Table) -> pa.Table:
        """Verify a tile's pairs by exact cosine similarity.

        Returns one ``LINKS_SCHEMA`` row per linked point on each side. A row holds the number of
        vectors linked to the point in this tile, including exact duplicates, and the ``leader``
        of its connected component within the tile.
        """
        left, right = _split_tile(tile)
        width = tile["width"][0].as_py()
        left_vectors, right_vectors = (
            _rescale_vectors(_to_matrix(side["embedding"], width))
            for side in (left, right)
        )
        norm_products = np.outer(
            np.linalg.norm(left_vectors, axis=1), np.linalg.norm(right_vectors, axis=1)
        )
        is_similar = left_vectors @ right_vectors.T / norm_products >= self.threshold
        left, right, adjacency = self._first_meetings(left, right, is_similar)
        points = [side["point"].to_numpy() for side in (left, right)]
        link_counts = [
            adjacency @ right["copies"].to_numpy(),
            left["copies"].to_numpy() @ adjacency,
        ]
        leaders = [points[0][rows] for rows in _find_component_leaders(adjacency)]
        return pa.table(
            [np.concatenate(arrays) for arrays in (points, link_counts, leaders)],
            LINKS_SCHEMA,
        )

    def _first_meetings(
        self, left: pa.Table, right: pa.Table, pair_mask: np.ndarray
    ) -> tuple[pa.Table, pa.Table, np.ndarray]:
        """Drop pairs that share a clique or collide in an earlier table, to avoid double counting."""
        if left is right:
            pair_mask = np.triu(pair_mask, 1)
        left, right, pair_mask = _filter_to_paired_points(left, right, pair_mask)
        if pair_mask.size:
            left_keys, right_keys = (
                side["clique"].to_numpy() for side in (left, right)
            )
            pair_mask &= (left_keys[:, None] != right_keys) | (right_keys == NO_CLIQUE)
            table_index = left["hash_table"][0].as_py()
            for left_keys, right_keys in zip(
                self._codes(left, table_index), self._codes(right, table_index)
            ):
                pair_mask &= left_keys[:, None] != right_keys
        return _filter_to_paired_points(left, right, pair_mask)

    def _codes(self, side: pa.Table, num_tables: int) -> np.ndarray:
        signs = np.unpackbits(
            _to_sketch_matrix(side).view(np.uint8), axis=1, bitorder="little"
        )
        return (
            signs[:, self.positions[:num_tables]] @ (1 << np.arange(self.bits))
        ).T.copy()


def sketch(
    vector: list[float | None] | None, seed: int
) -> tuple[bytes | None, list[int] | None]:
    """Return a vector's exact-match digest and sign sketch.

    Both are ``None`` if the vector is null, empty, all zeros, or has null or non-finite values.
    """
    values = np.array(vector or [], np.float64)
    if not (np.isfinite(values).all() and values.any()):
        return None, None
    signs = _generate_normals(len(values), seed) @ _rescale_vectors(values) > 0
    return blake2b(values.tobytes(), digest_size=16).digest(), _words(signs)


def hamming_distance_distribution(sample: pa.Table) -> np.ndarray:
    """Return the fraction of sketch pairs at each Hamming distance from 0 to ``NUM_HYPERPLANES``."""
    distances = _hamming_distances(sample, sample)[np.triu_indices(len(sample), 1)]
    return np.bincount(distances, minlength=NUM_HYPERPLANES + 1) / max(
        len(distances), 1
    )


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors to unit length."""
    scaled = _rescale_vectors(vectors)
    return scaled / np.linalg.norm(scaled, axis=-1, keepdims=True)


@lru_cache(maxsize=8)
def _generate_normals(width: int, seed: int) -> np.ndarray:
    return np.random.default_rng([seed, width]).standard_normal(
        (NUM_HYPERPLANES, width)
    )


def _collision_probability(bits: int) -> np.ndarray:
    """Return the probability that two sketches match on ``bits`` random bits, by Hamming distance."""
    num_subsets = math.comb(NUM_HYPERPLANES, bits)
    return np.array(
        [
            math.comb(NUM_HYPERPLANES - d, bits) / num_subsets
            for d in range(NUM_HYPERPLANES + 1)
        ]
    )


def _hamming_distances(left: pa.Table, right: pa.Table) -> np.ndarray:
    distances = np.zeros((len(left), len(right)), np.int16)
    for left_words, right_words in zip(
        _to_sketch_matrix(left).T, _to_sketch_matrix(right).T
    ):
        distances += np.bitwise_count(left_words[:, None] ^ right_words)
    return distances


def _words(bits: np.ndarray) -> list[int]:
    return np.packbits(bits, bitorder="little").view("<i8").tolist()


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and rescale so that squaring cannot overflow.

    The scale factor is a power of two, so cosine similarities are unchanged.
    """
    doubles = vectors.astype(np.float64, copy=False)
    return np.ldexp(doubles, -np.frexp(np.abs(doubles).max(axis=-1, keepdims=True))[1])


def _to_matrix(list_column: pa.ChunkedArray, width: int) -> np.ndarray:
    return list_column.combine_chunks().flatten().to_numpy().reshape(-1, width)


def _to_sketch_matrix(table: pa.Table) -> np.ndarray:
    return _to_matrix(table["sketch"], NUM_HYPERPLANES // 64).view("<u8")


def _split_tile(tile: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Return the two blocks that a tile compares, or the same object twice for a self-comparison."""
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    in_low = tile["block"].to_numpy() == low
    return (tile, tile) if low == high else (tile.filter(in_low), tile.filter(~in_low))


def _filter_to_paired_points(
    left: pa.Table, right: pa.Table, pair_mask: np.ndarray
) -> tuple[pa.Table, pa.Table, np.ndarray]:
    row_mask = pair_mask.any(axis=1)
    column_mask = pair_mask.any(axis=0)
    return (
        left.filter(row_mask),
        right.filter(column_mask),
        pair_mask[row_mask].compress(column_mask, axis=1),
    )


def _find_component_leaders(adjacency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label each row and column with the lowest row index in its connected component."""
    row_leaders, column_leaders = (np.full(size, -1) for size in adjacency.shape)
    for root in range(len(adjacency)):
        frontier = [root] if row_leaders[root] < 0 else []
        while len(frontier):
            row_leaders[frontier] = root
            new_columns = np.flatnonzero(
                adjacency[frontier].any(axis=0) & (column_leaders < 0)
            )
            column_leaders[new_columns] = root
            frontier = np.flatnonzero(
                adjacency[:, new_columns].any(axis=1) & (row_leaders < 0)
            )
    return row_leaders, column_leaders
