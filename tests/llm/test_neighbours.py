"""Test the vector index against a brute-force nearest-neighbour search."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import list_scoring, list_tree, neighbours
from tallyhouse.llm.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    inner_products_to_distances,
    shelves,
    l2_normalize,
)
from tallyhouse.llm.list_scoring import compute_top_k_scores
from tallyhouse.llm.neighbours import (
    build_index,
    calibrate_ratio,
    find_exact_neighbours,
    find_nearest_neighbours,
)
from tallyhouse.llm.queries import embedding_neighbours
from tests.llm.corpus import read_sample_rows, frame_with_clashing_columns
from tests.support import assert_rows_equal, make_df, collect_rows

VECTOR_SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>"


def brute_force_neighbours(rows, query_ids, k):
    ids = np.array([row[0] for row in rows])
    matrix = np.array([row[1] for row in rows], float)
    result = []
    for query_id in query_ids:
        scores = (matrix * matrix[ids == query_id][0]).sum(axis=1)
        top_indices = [i for i in np.lexsort((ids, -scores)) if ids[i] != query_id][:k]
        result += [
            (query_id, rank, int(ids[i]), float(scores[i]))
            for rank, i in enumerate(top_indices, 1)
        ]
    return result


def assert_recall(result_df, rows, k):
    actual = collect_rows(result_df)
    expected = brute_force_neighbours(
        rows, [vec_id for vec_id, _ in rows if vec_id % 20 == 0], k
    )
    assert sorted(row[:2] for row in actual) == sorted(row[:2] for row in expected)
    vectors = dict(rows)
    assert all(
        score == pytest.approx(np.dot(vectors[query_id], vectors[vec_id]), 1e-12)
        for query_id, _, vec_id, score in actual
    )
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.9 * len(expected)


def make_clustered_vectors(count, dim=16):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(30, dim))
    return centres[rng.zipf(1.5, count) % 30] + 0.3 * rng.normal(size=(count, dim))


def test_centroids_are_balanced_and_graph_search_respects_distance_ratio():
    points = l2_normalize(make_clustered_vectors(8000))
    graph = CentroidGraph.over(fit_balanced_centroids(points, 200))
    assert np.bincount(np.argmax(points @ graph.centroids.T, axis=1)).max() < 2.5 * 40
    for point in points[:100]:
        distances = inner_products_to_distances(graph.centroids @ point)
        expected = [
            list_id
            for list_id in np.argsort(distances)
            if distances[list_id] <= 1.3 * distances.min()
        ]
        assert graph.search(point, 1.3, lambda list_ids: True) == expected
        assert len(graph.search(point, 1.0, lambda list_ids: len(list_ids) >= 50)) == 50
    replica_counts = (graph.closure(points[:500], 4, 1.2) >= 0).sum(axis=1)
    assert min(replica_counts) == 1 < max(replica_counts) <= 4


def test_boundary_point_assignments_match_brute_force():
    points = l2_normalize(make_clustered_vectors(1500))
    graph = CentroidGraph.over(fit_balanced_centroids(points, 40))
    for point, list_ids in zip(
        points, graph.closure(points, 4, 1.3).tolist(), strict=True
    ):
        distances = np.linalg.norm(graph.centroids - point, axis=1)
        selected_ids = []
        for list_id in np.argsort(distances)[:16]:
            distances_to_selected = np.linalg.norm(
                graph.centroids[selected_ids] - graph.centroids[list_id], axis=1
            )
            if distances[list_id] <= 1.3 * distances.min() and all(
                distances_to_selected >= distances[list_id]
            ):
                selected_ids.append(list_id)
        assert list_ids == (selected_ids + [-1] * 4)[:4]


def test_shard_exceeds_capacity_only_for_single_oversized_list():
    list_sizes = np.array([5000, 0, *range(98)])
    shard_ids = shelves(l2_normalize(make_clustered_vectors(100)), list_sizes, 400)
    shard_sizes = np.bincount(shard_ids, list_sizes)
    assert (
        shard_sizes[shard_ids[0]] == 5000
        and shard_sizes[shard_ids[1:]].max() <= 400
        and len(set(shard_ids)) < 30
    )


def test_tile_scores_only_shared_lists_and_deduplicates_replicas(monkeypatch):
    monkeypatch.setattr(list_scoring, "_PRODUCTS", 1000)
    rng = np.random.default_rng(0)

    def make_vector_table(count):
        list_ids = [rng.choice(12, 3, replace=False) for _ in range(count)]
        vectors = list(rng.integers(-2, 3, (count, 4)).astype(float))
        return pa.table(
            {"vec_id": rng.permutation(count), "embedding": vectors, "lists": list_ids}
        )

    queries = make_vector_table(30)
    postings = make_vector_table(200)
    expected = []
    for query in queries.to_pylist():
        candidates = (
            row
            for row in postings.to_pylist()
            if set(row["lists"]) & set(query["lists"])
        )
        ranked = sorted(
            (-np.dot(query["embedding"], row["embedding"]), row["vec_id"])
            for row in candidates
        )
        expected += [
            (query["vec_id"], vec_id, -neg_score) for neg_score, vec_id in ranked[:5]
        ]
    assert [
        tuple(row.values())
        for row in compute_top_k_scores(queries, postings, 4, 5).to_pylist()
    ] == expected
    assert not compute_top_k_scores(
        queries, postings[:0], 4, 5
    ) and not compute_top_k_scores(queries[:0], postings, 4, 5)


def test_recall_with_varying_norms_heavily_duplicated_vector_and_split_lists(
    spark, at_scale, monkeypatch
):
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 16)
    monkeypatch.setattr(neighbours, "PAGE_VECTORS", 50)
    points = make_clustered_vectors(3000) * np.random.default_rng(1).lognormal(
        0, 0.5, (3000, 1)
    )
    points[::3] = 3 * points[0]
    rows = list(enumerate(points.astype("f4").tolist()))
    vectors_df = frame_with_clashing_columns(spark, rows, VECTOR_SCHEMA)
    index = build_index(vectors_df, list_vectors=64, sample_rows=1000)
    assert index.postings.select("vec_id").distinct().count() == 2001
    assert_recall(
        find_nearest_neighbours(index, vectors_df.filter("vec_id % 20 = 0"), 10),
        rows,
        10,
    )


def get_list_assignments(index):
    postings = collect_rows(index.postings.select("vec_id", "shelf", "lists"))
    return [
        (vec_id, (shard_id, list_id))
        for vec_id, shard_id, list_ids in postings
        for list_id in list_ids
    ]


def test_multilevel_splitting_of_oversized_lists_maintains_recall(
    spark, at_scale, monkeypatch
):
    monkeypatch.setattr(list_tree, "FANOUT", 10)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 100)
    rows = list(enumerate(make_clustered_vectors(3000, 8).astype("f4").tolist()))
    vectors_df = frame_with_clashing_columns(spark, rows, VECTOR_SCHEMA)
    index = build_index(vectors_df, list_vectors=24, max_lists=2, replicas=3)
    replica_counts, list_sizes = map(Counter, zip(*get_list_assignments(index)))
    assert len(index.levels) >= 2 and max(list_sizes.values()) <= 2 * 24 * 3
    assert len(replica_counts) == 3000 and 1 < max(replica_counts.values()) <= 3
    assert_recall(
        find_nearest_neighbours(index, vectors_df.filter("vec_id % 20 = 0"), 10),
        rows,
        10,
    )


def test_candidates_per_query_stay_bounded_when_table_grows_tenfold(spark):
    def count_candidates_per_query(n_vectors):
        rows = list(
            enumerate(
                l2_normalize(make_clustered_vectors(n_vectors, 4)).astype("f4").tolist()
            )
        )
        vectors_df = make_df(spark, rows, VECTOR_SCHEMA)
        index = build_index(vectors_df, 32, max_lists=8)
        queries_df = vectors_df.filter("vec_id < 100")
        probes_df = neighbours._build_probes(
            index, queries_df, 10, calibrate_ratio(index, queries_df, 10)
        )
        list_sizes = Counter(list_key for _, list_key in get_list_assignments(index))
        probe_rows = collect_rows(probes_df.select("shelf", "lists"))
        return (
            sum(
                list_sizes[shard_id, list_id]
                for shard_id, list_ids in probe_rows
                for list_id in list_ids
            )
            / 100
        )

    assert count_candidates_per_query(30_000) < 1.5 * count_candidates_per_query(3000)


def test_retains_unsplittable_lists_and_returns_all_rows_when_k_exceeds_table_size(
    spark,
):
    near_zero_vectors = [[n * 2.0**-100, 2.0**-100] for n in range(30)]
    rows = list(
        enumerate(
            make_clustered_vectors(40, 2).astype("f4").tolist() + near_zero_vectors
        )
    )
    vectors_df = frame_with_clashing_columns(spark, rows + rows[:3], VECTOR_SCHEMA)
    index = build_index(vectors_df, list_vectors=4, max_lists=2, replicas=1)
    assert (
        max(Counter(list_key for _, list_key in get_list_assignments(index)).values())
        >= 30
    )
    result_df = find_nearest_neighbours(
        index, vectors_df.filter("vec_id < 5"), 100, ratio=1
    )
    assert_rows_equal(result_df, brute_force_neighbours(rows, range(5), 100))


def test_exact_search_compares_every_query_block_with_every_vector_page(
    spark, at_scale, monkeypatch
):
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 4)
    monkeypatch.setattr(neighbours, "PAGE_VECTORS", 30)
    rows = list(enumerate(make_clustered_vectors(200).astype("f4").tolist()))
    vectors_df = frame_with_clashing_columns(spark, rows, VECTOR_SCHEMA)
    result_df = find_exact_neighbours(
        build_index(vectors_df), vectors_df.filter("vec_id < 12"), 5
    )
    assert_rows_equal(result_df, brute_force_neighbours(rows, range(12), 5))


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [
        (0, [1, 0]),
        (5, [1, 0]),
        (3, [1, 0]),
        (4, [1, 7]),
        (-2, [-1, 0]),
        (6, [2, 0]),
    ]
    input_rows = valid_rows[:-1] + [(6, [2]), (5, [1, 0]), (None, [1, 1])]
    invalid_vectors = [None, [], [0, -0.0], [1, None], [1, math.nan], [-math.inf, 1]]
    vectors_df = frame_with_clashing_columns(
        spark, input_rows + list(enumerate(invalid_vectors, 10)), VECTOR_SCHEMA
    )
    index = build_index(vectors_df, list_vectors=1)
    ids = [row[0] for row in valid_rows]
    assert_rows_equal(
        find_nearest_neighbours(index, vectors_df, 20, ratio=1),
        brute_force_neighbours(valid_rows, ids, 20),
    )
    assert_rows_equal(
        find_exact_neighbours(index, vectors_df, 2),
        brute_force_neighbours(valid_rows, ids, 2),
    )


def test_empty_table_returns_no_neighbours(spark):
    vectors_df = frame_with_clashing_columns(spark, [], VECTOR_SCHEMA)
    assert (
        collect_rows(find_nearest_neighbours(build_index(vectors_df), vectors_df, 3))
        == []
    )


def test_query_meets_recall_target(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "embeddings", "vec_id", "embedding")
    assert_recall(embedding_neighbours(spark, sample_dir), rows, 20)
