"""Tests for pair counts and frequent itemsets against a brute-force reference."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import pytest

from tallyhouse.operators.itemsets import find_frequent_itemsets
from tallyhouse.operators.pairs import ordered_pair_counts, top_pairs
from tests.support import assert_rows_equal, make_df

LINE_SCHEMA = "basket INT, item STRING, sequence BIGINT"


def random_lines(seed, num_lines, num_baskets, num_items, crowded_share=0.0):
    """Generate interleaved basket lines with skewed item frequencies and non-contiguous sequence numbers."""
    rng = random.Random(seed)
    item_ids = rng.choices(
        range(num_items), [1 / (n + 1) for n in range(num_items)], k=num_lines
    )
    sequences = sorted(rng.sample(range(-(10**6), 10**12), num_lines))
    return [
        (
            0 if rng.random() < crowded_share else rng.randrange(num_baskets),
            f"item {item_id}",
            sequence,
        )
        for item_id, sequence in zip(item_ids, sequences)
    ]


def group_items_by_basket(lines):
    baskets = defaultdict(list)
    for basket, item, _ in lines:
        baskets[basket].append(item)
    return list(baskets.values())


def brute_force_pair_counts(lines):
    counts = Counter(
        pair
        for items in group_items_by_basket(lines)
        for pair in combinations(items, 2)
    )
    return sorted(
        ((*pair, count) for pair, count in counts.items()), key=lambda p: (-p[2], p)
    )


def test_pair_counts(spark, at_scale):
    lines = random_lines(1, 900, 200, 12, crowded_share=1 / 3)
    assert_rows_equal(
        ordered_pair_counts(make_df(spark, lines, LINE_SCHEMA)),
        brute_force_pair_counts(lines),
    )


@pytest.mark.parametrize(
    "lines",
    [
        random_lines(2, 600, 200, 30),
        random_lines(3, 1500, 300, 60, crowded_share=1 / 3),
        [(0, f"item {n * 7 % 200}", n) for n in range(200)],
        [(0, "only", n) for n in range(200)],
    ],
    ids=[
        "small baskets",
        "one crowded basket",
        "all pairs tie",
        "fewer pairs than asked for",
    ],
)
def test_top_pairs(spark, lines):
    expected = [
        (rank, *pair)
        for rank, pair in enumerate(brute_force_pair_counts(lines)[:10], start=1)
    ]
    assert_rows_equal(top_pairs(make_df(spark, lines, LINE_SCHEMA), 10), expected)


def test_top_pairs_undirected(spark):
    lines = random_lines(3, 1500, 300, 60, crowded_share=1 / 3)
    undirected_counts = brute_force_pair_counts(sorted(lines))[:10]
    expected = [(rank, *pair) for rank, pair in enumerate(undirected_counts, start=1)]
    assert_rows_equal(
        top_pairs(make_df(spark, lines, LINE_SCHEMA), 10, directed=False), expected
    )


def test_counts_pairs_in_large_basket_without_materializing_them(spark):
    lines_per_item = 50_000
    item_expr = "if(id % 2 = 0, 'a', 'b') AS item"
    lines = spark.range(2 * lines_per_item).selectExpr(
        "0 AS basket", item_expr, "id AS sequence"
    )
    self_pair_count = lines_per_item * (lines_per_item - 1) // 2
    assert_rows_equal(
        top_pairs(lines, 3),
        [
            (1, "a", "b", self_pair_count + lines_per_item),
            (2, "a", "a", self_pair_count),
            (3, "b", "a", self_pair_count),
        ],
    )


@pytest.mark.parametrize(
    "min_baskets, min_support", [(3, Fraction(0)), (1, Fraction(1, 20))]
)
def test_frequent_itemsets(spark, at_scale, min_baskets, min_support):
    lines = random_lines(4, 900, 200, 9, crowded_share=0.1)
    baskets = [sorted(set(items)) for items in group_items_by_basket(lines)]
    counts = Counter(
        itemset
        for items in baskets
        for size in range(2, 10)
        for itemset in combinations(items, size)
    )
    expected = [
        (list(itemset), count, count / len(baskets))
        for itemset, count in counts.items()
        if count >= max(min_baskets, min_support * len(baskets))
    ]
    assert_rows_equal(
        find_frequent_itemsets(
            make_df(spark, lines, LINE_SCHEMA), min_baskets, min_support
        ),
        expected,
    )


def test_frequent_itemsets_with_basket_containing_all_items(spark):
    items = [f"item {n:04}" for n in range(3000)]
    full_basket = [(-1, item, 0) for item in items]
    singletons = [
        (2 * n + copy, item, 0) for n, item in enumerate(items) for copy in range(2)
    ]
    pairs = [(basket, item, 0) for basket in (-2, -3) for item in (items[5], items[-1])]
    result = find_frequent_itemsets(
        make_df(spark, full_basket + singletons + pairs, LINE_SCHEMA), 3, Fraction(0)
    )
    assert_rows_equal(result.drop("support"), [([items[5], items[-1]], 3)])


@pytest.mark.parametrize("directed", [True, False])
def test_top_pairs_prunes_ties_by_item_in_large_basket(spark, directed):
    lines = spark.range(20_000).selectExpr(
        "0 AS basket", "id AS item", "id AS sequence"
    )
    assert_rows_equal(
        top_pairs(lines, 10, directed), [(n, 0, n, 1) for n in range(1, 11)]
    )
