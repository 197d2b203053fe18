"""Test distributed row numbering, sums and ranking against Spark's single-partition windows."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dense_rank, desc, row_number

from tallyhouse.operators import selection
from tallyhouse.operators.ordering import (
    range_partition_id,
    ranks_from_counts,
    with_dense_rank,
    with_position,
)
from tests.support import assert_rows_equal, make_df, collect_rows

pytestmark = pytest.mark.usefixtures("at_scale")

GROUPINGS = pytest.mark.parametrize("groups", [[], ["team"]], ids=["global", "grouped"])


@pytest.fixture
def scores(spark):
    """Return scores skewed towards one team, with ties, nulls and widely varying magnitudes."""
    rng = random.Random(2)
    teams = ["big"] * 6 + ["small", "", None]
    values = [None, 0, -1, *(rng.randint(-(2**bits), 2**bits) for bits in range(50))]
    rows = [
        (n, rng.choice(teams), rng.choice(values)) for n in rng.sample(range(9000), 900)
    ]
    null_score_rows = [(-n, "unscored", None) for n in range(1, 300)]
    return make_df(
        spark, rows + null_score_rows, "id BIGINT, team STRING, score BIGINT"
    )


@GROUPINGS
def test_position_matches_row_number(scores, groups):
    order_by = [desc("score"), "id"]
    expected_df = scores.select(
        row_number().over(Window.partitionBy(*groups).orderBy(*order_by)), "*"
    )
    assert_rows_equal(
        with_position(scores, order_by, partition_by=groups), collect_rows(expected_df)
    )


@GROUPINGS
def test_dense_rank(scores, groups):
    rank = dense_rank().over(Window.partitionBy(*groups).orderBy(desc("score")))
    assert_rows_equal(
        with_dense_rank(scores, "score", "rank", groups),
        collect_rows(scores.select("*", rank)),
    )


@GROUPINGS
def test_ranks_from_counts(scores, groups):
    window = Window.partitionBy(*groups).orderBy(desc("score"))
    expected_df = scores.select(
        *groups, "score", F.rank().over(window), dense_rank().over(window)
    )
    ranks_df = ranks_from_counts(
        scores.groupBy("team", "score").count(), "score", "count", groups
    )
    assert_rows_equal(ranks_df, collect_rows(expected_df.distinct()))


def test_range_partitions_are_ordered_and_balanced_for_nonuniform_keys(spark):
    keys_df = spark.range(-4000, 4000).selectExpr("id * id * id * id * id AS key")
    partition_ids = [
        n
        for _, n in sorted(
            collect_rows(keys_df.select("key", range_partition_id(keys_df, "key")))
        )
    ]
    assert partition_ids == sorted(partition_ids)
    assert all(
        950 < partition_ids.count(partition_id) < 1050 for partition_id in range(8)
    )


@pytest.mark.parametrize("k", [1, 40, 5000])
def test_top_k_with_ties(scores, k):
    ranked_df = scores.withColumn("rank", F.rank().over(Window.orderBy(desc("score"))))
    expected = collect_rows(ranked_df.filter(col("rank") <= k))
    assert_rows_equal(selection.top_k_with_ties(scores, "score", k), expected)


def test_top_k_per_group(scores):
    rank = dense_rank().over(Window.partitionBy("team").orderBy(desc("score")))
    expected_df = scores.withColumn("rank", rank).filter("rank <= 3")
    assert_rows_equal(
        selection.top_k_per_group(scores, ["team"], "score", 3),
        collect_rows(expected_df),
    )


def test_rows_at_max_ignores_nulls(spark):
    df = make_df(spark, [(1, 5), (2, 5), (3, None), (4, 1)], "id INT, score INT")
    assert_rows_equal(selection.rows_at_max(df, "score"), [(1, 5), (2, 5)])
    assert_rows_equal(selection.rows_at_max(df.filter("id = 3"), "score"), [])


def test_pagination_returns_each_row_once_across_small_and_large_offsets(
    scores, monkeypatch
):
    monkeypatch.setattr(selection, "SINGLE_TASK_ROWS", 1000)
    pages = [
        selection.page(scores, ["id"], offset, 500) for offset in range(0, 2000, 500)
    ]
    sorted_rows = sorted(collect_rows(scores))
    assert sorted(row for page in pages for row in collect_rows(page)) == [
        (position, *row) for position, row in enumerate(sorted_rows, start=1)
    ]


def test_pagination_rejects_negative_offset(scores):
    with pytest.raises(ValueError):
        selection.page(scores, ["id"], -1, 5)
