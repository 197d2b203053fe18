"""Test connected components and shortest paths against a plain Python reference."""

import random
from collections import defaultdict

import pytest

from tallyhouse.operators import graph
from tallyhouse.operators.graph import connected_components, shortest_path_lengths
from tests.brute_force import components, shortest_distances
from tests.support import (
    assert_rows_equal,
    make_df,
    measured,
    get_physical_plan,
    collect_rows,
)

MEMBERSHIP_SCHEMA = "group BIGINT, member BIGINT"


def random_memberships():
    rng = random.Random(5)
    return sorted({(rng.randrange(300), rng.randrange(400)) for _ in range(420)})


def chain(length):
    return [(n, n + step) for n in range(length) for step in (0, 1)]


def skewed_memberships():
    """Build a huge group, a high-degree member, a group linking them and an isolated member."""
    large_group = [(0, n) for n in range(1, 3000)]
    star = [(n, member) for n in range(1, 1500) for member in (-1, 3000 + n)]
    return [*large_group, *star, (-1, 1), (-1, 3001), (-2, -2)]


@pytest.mark.parametrize(
    "memberships",
    [random_memberships(), chain(600), []],
    ids=["random", "chain", "none"],
)
def test_connected_components(spark, memberships):
    assert_components(spark, memberships)


def test_connected_components_on_skewed_graph(spark, at_scale):
    assert_components(spark, skewed_memberships())


def assert_components(spark, memberships):
    labelled_rows = collect_rows(
        connected_components(make_df(spark, memberships, MEMBERSHIP_SCHEMA))
    )
    members_by_component = defaultdict(list)
    for member, component in labelled_rows:
        members_by_component[component].append(member)
    assert sorted(map(sorted, members_by_component.values())) == sorted(
        map(sorted, components(memberships))
    )


def test_shortest_paths_on_chain(spark):
    start_df = make_df(spark, [(3,)], "member BIGINT")
    distances_df = shortest_path_lengths(
        make_df(spark, chain(25), MEMBERSHIP_SCHEMA), start_df
    )
    assert_rows_equal(distances_df, shortest_distances(chain(25), 3).items())


def test_shortest_paths_on_skewed_graph(spark, at_scale):
    start_df = make_df(spark, [(2,)], "member BIGINT")
    assert_rows_equal(
        shortest_path_lengths(
            make_df(spark, skewed_memberships(), MEMBERSHIP_SCHEMA), start_df
        ),
        shortest_distances(skewed_memberships(), 2).items(),
    )


def test_later_iterations_scan_only_unvisited_memberships(spark, monkeypatch):
    memberships = [*((-1, -n) for n in range(1000)), *chain(6)]
    keep_matching = graph.keep_matching
    scanned_dfs = []
    monkeypatch.setattr(
        graph,
        "keep_matching",
        lambda *args: scanned_dfs.append(args[0]) or keep_matching(*args),
    )
    start_df = make_df(spark, [(-5,)], "member BIGINT")
    distances_df = shortest_path_lengths(
        make_df(spark, memberships, MEMBERSHIP_SCHEMA), start_df
    )
    assert_rows_equal(distances_df, shortest_distances(memberships, -5).items())
    assert max(df.count() for df in scanned_dfs[3:]) < len(chain(6))
    assert get_physical_plan(distances_df).count("FileScan") == 1


def test_deep_search_avoids_reshuffling_memberships_every_iteration(spark, at_scale):
    memberships = [*chain(7), *((-n, -n) for n in range(1, 20_000))]
    with measured(spark) as metrics:
        distances_df = shortest_path_lengths(
            make_df(spark, memberships, MEMBERSHIP_SCHEMA),
            spark.range(1).toDF("member"),
        )
    assert_rows_equal(distances_df, shortest_distances(memberships, 0).items())
    assert metrics["shuffled"] < 4.5 * len(memberships)
