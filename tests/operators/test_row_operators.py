"""Test the cleaning, routing, aggregation, change and integrity operators."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import avg, col, md5

from tallyhouse.operators import (
    aggregates,
    changes,
    cleaning,
    integrity,
    parsing,
    routing,
)
from tests.support import assert_rows_equal, make_df, get_physical_plan, collect_rows


def test_parsed_column_is_not_recomputed_by_filters(spark):
    parsed_df = parsing.with_parsed(
        spark.range(5), digest=md5(col("id").cast("string"))
    )
    assert (
        get_physical_plan(parsed_df.filter("digest > '1' AND digest < 'e'")).count(
            "md5("
        )
        == 1
    )


@pytest.mark.parametrize(
    "rows, shuffled", [(10, False), (10**6, True), (10**13, False)]
)
def test_repartitions_only_when_input_would_leave_cores_idle(spark, rows, shuffled):
    plan = get_physical_plan(parsing.repartition_if_small(spark.range(rows), "id"))
    assert ("Exchange" in plan) == shuffled


def test_drop_repeated_headers_preserves_nulls(spark):
    df = make_df(spark, zip(["Order Date", "order", None]), "day STRING")
    assert_rows_equal(
        cleaning.drop_repeated_headers(df, "day", "Or"), [("order",), (None,)]
    )


def test_find_duplicate_rows_ignores_null_keys(spark):
    df = make_df(spark, zip([1, 1, 2, None, None]), "key INT")
    assert_rows_equal(cleaning.find_duplicate_rows(df, ["key"]), [(1,), (1,)])


def test_cast_strict_reports_invalid_value(spark):
    def cast_rows(*rows):
        df = make_df(spark, rows, "id STRING, code STRING")
        return collect_rows(cleaning.cast_strict(df, {"id": "int"}, {"code": 3}))

    assert cast_rows(("7", "EUR"), (None, None)) == [(7, "EUR"), (None, None)]
    with pytest.raises(PySparkException, match="id does not fit int: seven"):
        cast_rows(("seven", "EUR"))
    with pytest.raises(PySparkException, match="code does not fit 3 characters: EURO"):
        cast_rows(("7", "EURO"))


def test_split_rows_routes_each_row_to_exactly_one_output(spark):
    value = col("value")
    df = make_df(spark, zip([1, 50, 500, None]), "value INT")
    routes = routing.split_rows(
        df, {"small": value < 10, "medium": value < 100}, "rest"
    )
    assert {name: collect_rows(route_df) for name, route_df in routes.items()} == {
        "small": [(1,)],
        "medium": [(50,)],
        "rest": [(500,), (None,)],
    }


def test_multicast_propagates_sink_failure_and_unpersists_input(spark):
    df, counts = spark.range(10), []
    with pytest.raises(ZeroDivisionError):
        routing.multicast(
            df, lambda sink_df: 1 / 0, lambda sink_df: counts.append(sink_df.count())
        )
    assert counts == [10] and not df.is_cached


def test_union_with_label_fills_missing_columns_with_nulls(spark):
    dfs_by_label = {
        "x": make_df(spark, [(1,)], "a INT"),
        "y": make_df(spark, [("t", 2)], "b STRING, a INT"),
    }
    assert_rows_equal(
        routing.union_with_label(dfs_by_label, "source"),
        [("x", 1, None), ("y", 2, "t")],
    )


def test_numeric_columns_are_aggregated_and_null_keys_dropped(spark):
    rows = [(1, "x", 1, 1.0), (1, "y", 3, None), (None, "z", 9, 9.0)]
    df = make_df(spark, rows, "key INT, note STRING, a INT, b DOUBLE")
    assert_rows_equal(aggregates.aggregate_numeric(df, ["key"], avg), [(1, 2.0, 1.0)])


def test_strings_are_concatenated_in_order_across_sequence_ranges(spark):
    rows = [
        (1, "d", 2**40),
        (1, "", 70_000),
        (1, "b", 1),
        (1, None, 2),
        (1, "z", -5),
        (2, "e", 3),
    ]
    df = make_df(spark, rows, "key INT, text STRING, sequence BIGINT")
    ordered_df = aggregates.concat_in_order(
        df, ["key"], "text", "sequence", ",", "texts"
    )
    assert_rows_equal(ordered_df, [(1, 4, "z,b,,d"), (2, 1, "e")])
    distinct_df = aggregates.concat_distinct(
        df.union(df), ["key"], "text", "|", "texts"
    )
    assert_rows_equal(distinct_df, [(1, "|b|d|z"), (2, "e")])


def test_find_new_rows_deduplicates_incoming_rows(spark):
    existing_df = make_df(spark, [(1, None)], "a INT, b INT")
    incoming_df = make_df(spark, [(1, None), (1, 2), (1, 2)], "a INT, b INT")
    assert_rows_equal(changes.find_new_rows(existing_df, incoming_df), [(1, 2)])


def test_find_new_rows_uses_broadcast_join_for_small_batch(spark):
    new_df = changes.find_new_rows(
        spark.range(3_000_000), make_df(spark, zip([5, -1]), "id BIGINT")
    )
    assert "BroadcastHashJoin" in get_physical_plan(new_df)
    assert_rows_equal(new_df, [(-1,)])


def test_delete_keeps_rows_where_condition_is_null(spark):
    df = make_df(spark, zip([59, 60, None]), "age INT")
    assert_rows_equal(changes.delete_where(df, col("age") >= 60), [(59,), (None,)])


def test_surrogate_keys_continue_from_max_existing_id(spark):
    existing_df = make_df(spark, [(1, "a"), (7, "b")], "id BIGINT, name STRING")
    incoming_df = make_df(
        spark, [("z", 1), ("a", 2), ("c", 3)], "name STRING, seen INT"
    )
    assert_rows_equal(
        changes.assign_surrogate_keys(existing_df, incoming_df, "name", "id", ["seen"]),
        [(8, "z", 1), (9, "c", 3)],
    )


def test_detects_duplicate_null_and_orphan_keys(spark):
    df = make_df(spark, zip([1, 2, 2, 3, None]), "key INT")
    assert_rows_equal(
        integrity.find_key_violations(df, ["key"]),
        [(2, 2, "duplicate"), (None, 1, "null")],
    )
    assert_rows_equal(
        integrity.find_orphan_keys(df, df.filter("key = 1"), "key"), [(2, 2), (3, 1)]
    )
