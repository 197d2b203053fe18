"""Test that key sets and bitmaps match Python set semantics and shuffle little data."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from tallyhouse.operators.bitmaps import (
    build_bitmaps,
    cardinality,
    merged,
    aggregate_with_distinct_counts,
)
from tallyhouse.operators.changes import find_new_rows
from tallyhouse.operators.key_sets import KeySet
from tests.support import assert_rows_equal, make_df, measured, collect_rows

BOUNDARY_KEYS = [None, 0, 1, -1, 63, 64, -63, -64, -65, 2**32, 2**63 - 1, -(2**63)]


@pytest.mark.parametrize("words", [1, 2**20], ids=["full filter", "roomy filter"])
def test_bloom_filter_size_does_not_affect_results(spark, at_scale, words):
    choice = random.Random(1).choice
    rows = [(choice(BOUNDARY_KEYS), choice([None, "", "a"]), n) for n in range(300)] + [
        (1, "a", 0)
    ] * 300
    keys = [
        (None, None),
        (1, "a"),
        (1, "a"),
        (-64, ""),
        (0, None),
        *((n, "b") for n in range(99)),
    ]
    key_set = KeySet.of(make_df(spark, keys, "id INT, kind STRING"), words)
    df = make_df(spark, rows, "id BIGINT, kind STRING, n INT")
    assert key_set.bloom.count() <= words
    assert_rows_equal(key_set.matching(df), [row for row in rows if row[:2] in keys])
    assert_rows_equal(key_set.others(df), [row for row in rows if row[:2] not in keys])


def test_empty_key_set_matches_no_rows(spark, at_scale):
    empty_key_set = KeySet.of(spark.range(0))
    assert empty_key_set.matching(spark.range(5)).count() == 0
    assert empty_key_set.others(spark.range(5)).count() == 5


def test_find_new_rows_avoids_shuffling_existing_rows(spark, at_scale):
    with measured(spark) as metrics:
        new_df = find_new_rows(spark.range(500_000), spark.range(499_000, 500_002))
        assert_rows_equal(new_df, [(500_000,), (500_001,)])
    assert metrics["shuffled"] < 10_000


def test_bitmaps_count_and_merge_boundary_keys(spark):
    rows = [(day, key) for day in (1, 2) for key in BOUNDARY_KEYS[day * 2 :]] * 2 + [
        (3, None)
    ]
    daily_bitmaps_df = build_bitmaps(
        make_df(spark, rows, "day INT, key BIGINT"), ["day"], "key"
    )
    assert_rows_equal(
        daily_bitmaps_df.groupBy("day").agg(cardinality()), [(1, 10), (2, 8), (3, 0)]
    )
    assert_rows_equal(merged(daily_bitmaps_df, []).agg(cardinality()), [(10,)])


def test_aggregate_with_distinct_counts_matches_builtin_aggregates(spark):
    choice = random.Random(2).choice
    column_values = [[None, 1, 2], [None, "", "a"], BOUNDARY_KEYS, [None, 3]]
    rows = [tuple(map(choice, column_values)) for _ in range(60)]
    df = make_df(
        spark,
        [*rows, (9, None, None, None)],
        "team INT, label STRING, key BIGINT, n INT",
    )
    aggregations = {"sum": (F.sum, col("n")), "low": (F.min, col("key"))}
    builtin_aggs = [
        F.sum("n"),
        F.min("key"),
        count_distinct("label"),
        count_distinct("key"),
    ]
    result_df = aggregate_with_distinct_counts(df, "team", aggregations, "label", "key")
    assert_rows_equal(result_df, collect_rows(df.groupBy("team").agg(*builtin_aggs)))
