"""Tests for shard assignment using hierarchical weighted rendezvous hashing."""

import math
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit
from xxhash import xxh64_intdigest

from tallyhouse.llm.queries import document_shards
from tallyhouse.llm.sharding import (
    Shard,
    assign_shards,
    even_tree,
    compute_placement,
    assign_slots,
    write_shards,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, read_sample_rows
from tests.support import get_physical_plan, collect_rows

NUM_KEYS = 20_000


def compute_shard_assignments(spark, *trees):
    columns = (
        compute_placement(col("id"), tree)["shard"].alias(f"t{n}")
        for n, tree in enumerate(trees)
    )
    return collect_rows(spark.range(NUM_KEYS).select(*columns))


def assert_contiguous_slots(shards_and_slots):
    slots_by_shard = defaultdict(list)
    for shard, slot in shards_and_slots:
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_placement_matches_reference_tree_traversal(spark):
    tree = {
        "north": {"a": [Shard(0, 2.0), Shard(1)], "b": [Shard(2, 0.5)]},
        "south": {"c": [Shard(3), Shard(4, 3.0), Shard(5)]},
    }
    weights = {
        (region, rack, str(shard.number)): shard.weight
        for region in tree
        for rack in tree[region]
        for shard in tree[region][rack]
    }

    def compute_rendezvous_score(key, path):
        seed = xxh64_intdigest(key.to_bytes(8, "little"), 42)
        uniform = ((xxh64_intdigest("/" + "/".join(path), seed) >> 12) + 0.5) / 2**52
        return -math.log(uniform) / sum(
            weights[leaf] for leaf in weights if leaf[: len(path)] == path
        )

    def select_shard(key, path=()):
        children = {
            leaf[: len(path) + 1] for leaf in weights if leaf[: len(path)] == path
        }
        best_child = min(
            children, key=lambda child: compute_rendezvous_score(key, child)
        )
        return (
            int(best_child[-1])
            if best_child in weights
            else select_shard(key, best_child)
        )

    assert compute_shard_assignments(spark, tree) == [
        (select_shard(key),) for key in range(NUM_KEYS)
    ]


def test_adding_shard_rebalances_keys_only_to_new_shard(spark):
    shard_counts = [1, 2, 4, 5, 15, 16, 16, 17, 40, 41]
    assignments = compute_shard_assignments(spark, *map(even_tree, shard_counts))
    for i in range(0, len(shard_counts), 2):
        move_targets = [row[i + 1] for row in assignments if row[i] != row[i + 1]]
        assert set(move_targets) == {shard_counts[i]}
        sizes = Counter(row[i + 1] for row in assignments)
        assert sorted(sizes) == list(range(shard_counts[i + 1]))
        assert all(
            size == pytest.approx(NUM_KEYS / len(sizes), rel=0.2)
            for size in sizes.values()
        )


def test_shard_sizes_follow_weights_and_rebalancing_is_localized(spark):
    def build_tree(weight_0, weight_1, serving=True):
        east = {
            "a": [Shard(0, weight_0), Shard(1, weight_1)],
            "b": [Shard(2, 2, serving)],
        }
        return {"east": east, "west": {"c": [Shard(3), Shard(4, 3)]}}

    assignments = compute_shard_assignments(
        spark,
        build_tree(1, 3),
        build_tree(3, 1),
        build_tree(5, 3),
        build_tree(1, 3, serving=False),
    )
    sizes = Counter(row[0] for row in assignments)
    assert [sizes[n] / NUM_KEYS for n in range(5)] == pytest.approx(
        [0.1, 0.3, 0.2, 0.1, 0.3], abs=0.02
    )
    swap_moves, upweight_moves, drain_moves = (
        {(r[0], r[n]) for r in assignments if r[0] != r[n]} for n in (1, 2, 3)
    )
    assert swap_moves == {(1, 0)}
    assert {target for _, target in upweight_moves} <= {0, 1, 2}
    assert {source for source, _ in drain_moves} == {2}


def test_writes_edge_case_rows_to_shards_with_contiguous_slots(
    spark, tmp_path, at_scale
):
    docs = documents(spark, EDGE_CASE_TEXTS + [(10, "hot")] * 30)
    write_shards(docs, even_tree(3), str(tmp_path / "shards"))
    stored = spark.read.parquet(str(tmp_path / "shards"))
    rows = collect_rows(stored.select("doc_id", "shard", "slot", "_row", "`a.b`"))
    assert len(rows) == len(EDGE_CASE_TEXTS) + 30
    assert len({row[:2] for row in rows}) == len({row[0] for row in rows})
    assert {row[3:] for row in rows} == {("extra", "extra")}
    assert_contiguous_slots(row[1:3] for row in rows)


def test_adds_placement_columns_to_empty_input(spark):
    result = assign_slots(
        assign_shards(documents(spark, []), even_tree(2)), col("doc_id")
    )
    assert collect_rows(result.select("region", "rack", "shard", "slot")) == []


@pytest.mark.parametrize(
    "rack", [[], [Shard(0, 0)], [Shard(0), Shard(0)], [Shard(0, 1, False)]]
)
def test_rejects_invalid_trees(spark, rack):
    with pytest.raises(ValueError):
        compute_placement(lit(1), {"region": {"rack": rack}})


def test_query_computes_size_checksum_and_shard_without_python_udfs(spark, sample_dir):
    result = document_shards(spark, sample_dir)
    rows = collect_rows(result)
    texts = {
        doc_id: text.encode()
        for doc_id, text in read_sample_rows(sample_dir, "documents", "doc_id", "text")
    }
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "key")
        for doc_id, text in sorted(texts.items())
    ]
    assert sorted(row[:4] for row in rows) == expected
    assert_contiguous_slots(row[4:6] for row in rows)
    assert all(row[4] < 40 and row[6] in (row[4], 40) for row in rows)
    assert "Python" not in get_physical_plan(result)
