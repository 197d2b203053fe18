"""Test that lookups match a plain join under both broadcast and shuffle strategies."""

import random

import pytest
from pyspark.sql.functions import spark_partition_id

from tallyhouse.operators.lookups import (
    Lookup,
    enrich,
    join_many_to_many,
    keep_matching,
    summary_lookup,
)
from tests.support import (
    assert_rows_equal,
    make_df,
    get_physical_plan,
    collect_rows,
    settings,
)

NAMES = {key: f"name {key}" for key in range(0, 2000, 2)}


def skewed_keys(hot_key):
    """Generate keys where a third equal the hot key and some of the rest are unmatched or null."""
    choice = random.Random(1).choice
    return [
        hot_key if n % 3 == 0 else choice([None, *range(2000)]) for n in range(6000)
    ]


@pytest.fixture
def names(spark):
    return make_df(spark, NAMES.items(), "key INT, name STRING")


@pytest.fixture(params=["broadcast", "shuffled"])
def either_strategy(request):
    if request.param == "shuffled":
        request.getfixturevalue("at_scale")


@pytest.mark.parametrize("required", [False, True])
@pytest.mark.parametrize("hot", [4, 5, None])
def test_lookup_matches_plain_join(spark, either_strategy, names, hot, required):
    keys = skewed_keys(hot)
    enriched_df = enrich(
        make_df(spark, zip(keys), "key BIGINT"), Lookup(names, ["key"], required)
    )
    assert_rows_equal(
        enriched_df,
        [(key, NAMES.get(key)) for key in keys if key in NAMES or not required],
    )


@pytest.mark.parametrize("hot", [4, None])
def test_hot_key_is_distributed_across_partitions(spark, at_scale, names, hot):
    df = make_df(spark, zip(skewed_keys(hot)), "key BIGINT").repartition(32)
    enriched_df = enrich(df, Lookup(names, ["key"]))
    assert "Broadcast" not in get_physical_plan(enriched_df)
    partition_counts_df = enriched_df.groupBy(spark_partition_id()).count()
    assert max(count for _, count in collect_rows(partition_counts_df)) < 6000 / 3


def test_only_small_tables_are_broadcast(spark, names):
    df = make_df(spark, [(2,)], "key BIGINT")
    large_df = spark.range(10**12).toDF("key")
    assert "BroadcastHashJoin" in get_physical_plan(enrich(df, Lookup(names, ["key"])))
    assert "Broadcast" not in get_physical_plan(enrich(df, Lookup(large_df, ["key"])))


def test_defaults_apply_only_to_unmatched_keys(spark, either_strategy):
    rates_df = make_df(spark, [("EUR", 1.1), ("GBP", None)], "code STRING, rate DOUBLE")
    df = make_df(spark, zip(["EUR", "GBP", "JPY", None]), "code STRING")
    enriched_df = enrich(df, Lookup(rates_df, ["code"], defaults={"rate": 1.0}))
    assert_rows_equal(
        enriched_df, [("EUR", 1.1), ("GBP", None), ("JPY", 1.0), (None, 1.0)]
    )


def test_summary_lookup_is_null_safe(spark, either_strategy):
    df = make_df(spark, zip(["a", None, None]), "key STRING")
    enriched_df = enrich(df, summary_lookup(df.groupBy("key").count(), ["key"]))
    assert_rows_equal(enriched_df, [("a", 1), (None, 2), (None, 2)])


def test_keep_matching_preserves_duplicates(spark, either_strategy, names):
    df = make_df(spark, zip([2, 2, 3, None]), "key INT")
    assert_rows_equal(keep_matching(df, names.select("key")), [(2,), (2,)])


def test_many_to_many_join_handles_skew_on_one_or_both_sides(
    spark, either_strategy, names
):
    left_df = make_df(
        spark, enumerate([2] * 90 + [4] * 40 + [6, 7, None]), "a INT, key INT"
    )
    right_df = make_df(
        spark, enumerate([6] * 90 + [4] * 40 + [2, 7, None]), "b INT, key INT"
    )
    expected_df = left_df.join(names, "key").join(right_df, "key")
    assert_rows_equal(
        join_many_to_many(left_df, right_df, Lookup(names, ["key"])),
        collect_rows(expected_df),
    )
