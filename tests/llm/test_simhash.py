"""Tests for SimHash fingerprints and connected components against a brute-force reference."""

import random
from collections import defaultdict

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tallyhouse.llm.queries import simhash_components
from tallyhouse.llm.simhash import (
    drop_near_duplicates,
    find_fingerprint_components,
    find_near_duplicate_groups,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, read_sample_rows
from tests.support import assert_rows_equal, make_df, collect_rows


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingle_starts = range(max(len(words) - 3, 1)) if words else ()
    hashes = [xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in shingle_starts]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0"
        + "".join("01"[2 * column.count("1") > len(hashes)] for column in bit_columns),
        2,
    )


def brute_force_components(fingerprints, max_distance):
    unvisited, components = set(fingerprints), []
    while unvisited:
        component = [unvisited.pop()]
        for member in component:
            neighbors = {
                other
                for other in unvisited
                if (member ^ other).bit_count() <= max_distance
            }
            unvisited -= neighbors
            component += neighbors
        components.append(frozenset(component))
    return components


def brute_force_groups(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    for component in brute_force_components([value for _, value in fingerprints], 4):
        members = [
            (doc_id, value) for doc_id, value in fingerprints if value in component
        ]
        group_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        yield from ((*member, group_id) for member in members)


def to_signed_int64(value):
    return int(np.uint64(value).view(np.int64))


@pytest.mark.parametrize(
    "distance, segment_bits, tile_points", [(4, 2, 16), (2, 8, 2048)]
)
def test_range_join_finds_all_connected_components(
    spark, at_scale, distance, segment_bits, tile_points
):
    rng, values = random.Random(0), [0, 2**64 - 1, 2**63]

    def flip_random_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    values += [flip_random_bits(12345, rng.randint(0, 6)) for _ in range(200)]
    for _ in range(150):
        values.append(rng.getrandbits(64))
        for _ in range(3):
            values.append(
                flip_random_bits(
                    values[-1], rng.choice([distance, distance, distance + 1])
                )
            )
    fingerprints = make_df(
        spark, [(to_signed_int64(value),) for value in values], "fingerprint BIGINT"
    )
    components = defaultdict(set)
    for value, label in collect_rows(
        find_fingerprint_components(fingerprints, distance, segment_bits, tile_points)
    ):
        components[label].add(value % 2**64)
    expected = {
        group for group in brute_force_components(values, distance) if len(group) > 1
    }
    assert set(map(frozenset, components.values())) == expected


def test_groups_and_deduplicates_edge_case_documents(spark):
    rows = EDGE_CASE_TEXTS + [
        (20, prose(1, 40_000) + " more"),
        (21, "A\tTWIN\n"),
        (None, "one"),
    ]
    docs = documents(spark, rows)
    expected = list(brute_force_groups(rows))
    assert {(20, -8), (21, 6), (None, 4), (3, 1)} <= {row[::2] for row in expected}
    assert_rows_equal(
        find_near_duplicate_groups(docs),
        [(n, to_signed_int64(v), group_id) for n, v, group_id in expected],
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_rows_equal(
        deduplicated.select("doc_id", "key"),
        {(group_id, "extra") for _, _, group_id in expected},
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(drop_near_duplicates(documents(spark, []))) == []


def test_query_matches_brute_force(spark, sample_dir):
    groups = brute_force_groups(
        read_sample_rows(sample_dir, "documents", "doc_id", "text")
    )
    expected = [
        (doc_id, f"{value:016x}", group_id) for doc_id, value, group_id in groups
    ]
    assert_rows_equal(simhash_components(spark, sample_dir), expected)
