"""Test embedding deduplication against all-pairs cosine similarity. All vectors are synthetic."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm.embedding_dedup import (
    drop_embedding_duplicates,
    find_embedding_duplicates,
)
from tallyhouse.llm.hyperplanes import (
    NO_CLIQUE,
    SignTables,
    hamming_distance_distribution,
    sketch,
)
from tallyhouse.llm.queries import embedding_components
from tests.llm.corpus import read_sample_rows, frame_with_clashing_columns
from tests.support import assert_rows_equal, make_df, measured, collect_rows

SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"
COLUMNS = ["vec_id", "n_links", "component_id", "kept"]


def brute_force_dedup(rows, threshold=0.95):
    ids, vectors = map(np.array, zip(*rows))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= threshold
    component_ids = ids
    while (
        (propagated_ids := np.where(adjacency, component_ids, ids.max()).min(axis=1))
        != component_ids
    ).any():
        component_ids = propagated_ids
    columns = (ids, adjacency.sum(axis=1) - 1, component_ids, ids == component_ids)
    return list(zip(*(column.tolist() for column in columns)))


def rotate_to_cosine(vectors, cosine, rng):
    """For each input vector, return a random unit vector with exactly the given cosine similarity to it."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal -= unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def make_correlated_vectors(count, cosine, rng):
    """Generate vectors with approximately the given pairwise cosine similarity."""
    return rotate_to_cosine(np.ones((count, 64)), math.sqrt(cosine), rng)


def test_query_matches_brute_force(spark, sample_dir):
    result_df = embedding_components(spark, sample_dir)
    assert result_df.dtypes == list(
        zip(COLUMNS, ["bigint", "bigint", "bigint", "boolean"])
    )
    assert_rows_equal(
        result_df,
        brute_force_dedup(
            read_sample_rows(sample_dir, "embeddings", "vec_id", "embedding")
        ),
    )


def test_skewed_clusters_chains_and_borderline_pairs_across_tiles(spark, at_scale):
    rng = np.random.default_rng(1)
    base_vectors = rng.standard_normal((200, 32))
    chain = [rng.standard_normal((1, 32))]
    for _ in range(40):
        chain.append(rotate_to_cosine(chain[-1], 0.96, rng))
    cluster = rotate_to_cosine(np.repeat(base_vectors[:1], 300, axis=0), 0.974, rng)
    duplicates = np.repeat(cluster[:2], 150, axis=0)
    borderline = [
        rotate_to_cosine(base_vectors[1:50], 0.9501, rng),
        rotate_to_cosine(base_vectors[50:99], 0.9499, rng),
    ]
    vectors = np.concatenate(
        [
            base_vectors,
            7 * base_vectors[100:110],
            *chain,
            cluster,
            duplicates,
            *borderline,
        ]
    )
    rows = list(zip((rng.permutation(len(vectors)) - 50).tolist(), vectors.tolist()))
    result_df = find_embedding_duplicates(
        make_df(spark, rows, SCHEMA), miss_rate=1e-7, block_points=64
    )
    assert_rows_equal(result_df.select(COLUMNS), brute_force_dedup(rows))


def test_cliques_and_nearby_vectors_match_brute_force(spark):
    rng = np.random.default_rng(4)
    centre = rng.standard_normal((1, 24))
    centres = np.repeat([*centre, *rotate_to_cosine(centre, 0.955, rng)], 200, axis=0)
    perturbed = [
        rotate_to_cosine(centres[::step], cosine, rng)
        for step, cosine in [(1, 0.995), (4, 0.9874)]
    ]
    vectors = np.concatenate(
        [*perturbed, perturbed[0][:50], rotate_to_cosine(centres[::8], 0.96, rng)]
    )
    rows = list(enumerate(vectors[::-1].tolist()))
    vectors_df = make_df(spark, [*rows, (-1, [1.0])], SCHEMA)
    result_df = find_embedding_duplicates(vectors_df, miss_rate=1e-7, block_points=64)
    assert_rows_equal(
        result_df.select(COLUMNS), [*brute_force_dedup(rows), (-1, 0, -1, True)]
    )


def test_shuffle_size_is_linear_for_large_dense_cluster(spark):
    vectors = rotate_to_cosine(
        np.ones((6000, 16)), 0.999, np.random.default_rng(5)
    ).tolist()
    with measured(spark) as metrics:
        result_df = find_embedding_duplicates(
            make_df(spark, enumerate(vectors), SCHEMA), block_points=50
        )
        assert_rows_equal(
            result_df.groupBy("n_links", "component_id").count(), [(5999, 0, 6000)]
        )
    # Tiling this cluster would shuffle each vector 120 times for a single hash table.
    assert metrics["shuffled"] < 20 * len(vectors)


def test_recall_at_threshold_meets_target_with_many_hash_bits(spark):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((1500, 64))
    rows = list(
        enumerate(
            np.concatenate([vectors, rotate_to_cosine(vectors, 0.950001, rng)]).tolist()
        )
    )
    result_df = find_embedding_duplicates(
        make_df(spark, rows, SCHEMA), miss_rate=0.02, bucket_points=16
    )
    expected = {
        vec_id: (n_links, component_id)
        for vec_id, n_links, component_id, _ in brute_force_dedup(rows)
    }
    linked_rows = collect_rows(result_df.filter("n_links > 0").select(COLUMNS))
    assert all(
        expected[vec_id] == (n_links, component_id)
        for vec_id, n_links, component_id, _ in linked_rows
    )
    assert len(linked_rows) >= 0.96 * len(rows)


def test_correlated_vectors_match_brute_force(spark):
    rng = np.random.default_rng(6)
    vectors = make_correlated_vectors(1000, 0.5, rng)
    rows = list(
        enumerate(
            np.concatenate(
                [vectors, rotate_to_cosine(vectors[:200], 0.97, rng)]
            ).tolist()
        )
    )
    result_df = find_embedding_duplicates(
        make_df(spark, rows, SCHEMA), bucket_points=16
    )
    assert_rows_equal(result_df.select(COLUMNS), brute_force_dedup(rows))


def test_edge_case_rows_and_clashing_columns(spark):
    invalid_vectors = [None, [], [0, -0.0], [1, None], [1, math.nan], [1, math.inf]]
    rows = list(enumerate(invalid_vectors * 2, start=20))
    expected = [(vec_id, 0, vec_id, True) for vec_id, _ in rows]
    rows += [
        (5, [1, 0]),
        (5, [1, 0]),
        (None, [2, 0]),
        (6, [1e300, 1e298]),
        (7, [1e-310, 0]),
    ]
    expected += [
        (5, 4, 5, True),
        *((vec_id, 4, 5, False) for vec_id in (5, None, 6, 7)),
    ]
    rows += [
        (1, [1, 0, 0]),
        (2, [-1, 0]),
        (5, [0, 1]),
        (None, [0, -1]),
        (3, [0.5] * 20_000),
    ]
    expected += [(vec_id, 0, vec_id, True) for vec_id in (1, 2, 5, None, 3)]
    result_df = find_embedding_duplicates(
        frame_with_clashing_columns(spark, rows, SCHEMA).withColumnRenamed(
            "host", "kept"
        )
    )
    assert_rows_equal(result_df.select(COLUMNS), expected)
    assert_rows_equal(
        result_df.select("row", "first", "`a.b`").distinct(), [("extra",) * 3]
    )


def test_empty_table(spark):
    assert_rows_equal(
        find_embedding_duplicates(make_df(spark, [], SCHEMA)).select(COLUMNS), []
    )


def test_similarity_threshold_is_inclusive(spark):
    rows = [(1, [1.0, 0.0]), (2, [3.0, 4.0]), (3, [3.0, -4.000001])]
    deduplicated_df = drop_embedding_duplicates(make_df(spark, rows, SCHEMA), 0.6)
    assert_rows_equal(deduplicated_df, [(*rows[0], 1), (*rows[2], 0)])


def test_output_size_is_linear_for_tile_of_near_duplicates():
    vectors = rotate_to_cosine(
        np.ones((500, 16)), 0.999, np.random.default_rng(3)
    ).tolist()
    tile_coordinates = dict.fromkeys(["hash_table", "block", "low", "high"], 0)
    common_fields = {"width": 16, "copies": 1, "clique": NO_CLIQUE, **tile_coordinates}
    tile = [
        {
            "point": point_id,
            "embedding": vector,
            "sketch": sketch(vector, 0)[1],
            **common_fields,
        }
        for point_id, vector in enumerate(vectors)
    ]
    links = SignTables.sized_for(500, 0.95, 1e-4, 512).verify(
        pa.Table.from_pylist(tile)
    )
    assert len(links) < 2 * 500 and set(links["leader"].to_pylist()) == {0}
    assert sum(links["n_links"].to_pylist()) == 500 * 499


def test_bucket_size_stays_bounded_as_table_grows():
    for n_points in (10**5, 10**8, 10**11):
        assert (
            256
            <= n_points / 2 ** SignTables.sized_for(n_points, 0.95, 1e-4, 512).bits
            <= 512
        )
    with pytest.raises(ValueError):
        SignTables.sized_for(10, 1.5, 1e-4, 512)


@pytest.mark.parametrize("cosine", [0, 0.5])
def test_only_correlated_vectors_get_more_hash_bits_to_reduce_comparisons(cosine):
    vectors = make_correlated_vectors(4000, cosine, np.random.default_rng(7)).tolist()
    sketches = [sketch(vector, 0)[1] for vector in vectors]
    distribution = hamming_distance_distribution(pa.table({"sketch": sketches[:500]}))
    baseline, fitted = (
        SignTables.sized_for(4000, 0.95, 1e-4, 6, spread=spread)
        for spread in (None, distribution)
    )

    def count_comparisons(tables):
        bucket_sizes = (
            Counter(map(tuple, np.bitwise_and(sketches, mask)))
            for mask in tables.masks()
        )
        return sum(
            math.comb(size, 2) for sizes in bucket_sizes for size in sizes.values()
        )

    if cosine:
        assert fitted.bits > baseline.bits and count_comparisons(
            fitted
        ) < 0.7 * count_comparisons(baseline)
    else:
        assert fitted == baseline
