"""Check that keyed upserts and deletes are incremental, idempotent and crash-safe."""

import random
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tallyhouse.plans.finance.corrections import (
    ChangeReport,
    apply_change,
    compact_table,
    create_tracked_table,
)
from tallyhouse.sources.filesystem import Location
from tallyhouse.sources.keyed import KeyedTable
from tallyhouse.sources.tables import ParquetTable
from tests.support import (
    SimulatedCrash,
    assert_rows_equal,
    make_df,
    measured,
    get_parquet_mtimes,
    stopping_at,
    write_parquet,
)

SCHEMA = "id BIGINT, version INT"


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(
        ParquetTable(spark, str(tmp_path / "the 100% table"), SCHEMA), "id"
    )


def upsert(table, rows, change_id):
    return table.upsert(make_df(table.base.spark, rows, SCHEMA), change_id)


def test_sparse_changes_write_only_changed_rows(spark, table):
    table.base.replace(spark.range(0, 200_000, 1, 32).withColumn("version", lit(0)))
    mtimes = get_parquet_mtimes(table.base.path)
    with measured(spark) as metrics:
        assert upsert(table, [(1333 * n, 1) for n in range(150)], 1) == 150
        assert table.delete(col("id") % 4000 == 1, 2) == 50
    assert metrics["written"] == 200 and get_parquet_mtimes(table.base.path) == mtimes
    assert_rows_equal(table.read().groupBy("version").count(), [(0, 199_800), (1, 150)])


def test_read_shuffles_only_changed_rows(spark, table, at_scale):
    table.base.replace(spark.range(100_000))
    for change_id in (1, 2):
        upsert(table, [(n * 500 + change_id, 1) for n in range(150)], change_id)
    with measured(spark) as metrics:
        assert_rows_equal(
            table.read().agg(count("*"), F.sum("version")), [(100_000, 300)]
        )
    assert metrics["shuffled"] < 3000


def test_upsert_does_not_read_base_table(spark, table):
    table.base.replace(spark.range(5))
    # Deliberately corrupt the base files so that any read of the table fails.
    for file in Path(table.base.path).glob("*.parquet"):
        file.write_bytes(b"unreadable")
    assert upsert(replace(table, sequence="version"), [(1, 1)], 1) == 1


@pytest.mark.parametrize("fold_share", [0, 10**6], ids=["folding", "merging"])
def test_random_changes_and_replays_match_reference_dict(table, fold_share):
    table, rng, expected = (
        replace(table, max_deltas=2, fold_share=fold_share),
        random.Random(4),
        {},
    )
    for change_id in range(7):
        if change_id % 3 == 2:
            table.delete(col("version") > 0, change_id)
            expected = {
                key: version for key, version in expected.items() if not version
            }
        else:
            batch = {
                key: rng.choice([None, 0, 1])
                for key in rng.sample([None, *range(-2, 6)], 5)
            }
            assert upsert(table, [*batch.items()] * 2, change_id) == len(batch)
            expected |= batch
        assert upsert(table, [(99, 99)], rng.randint(0, change_id)) is None
        assert_rows_equal(table.read(), expected.items())
        assert len(table._pending()) <= 2


def test_keeps_highest_sequence_before_and_after_compaction(spark, table, at_scale):
    table = replace(table, sequence="version")
    table.base.replace(
        make_df(spark, [(1, 5), (2, 5), (3, None), (4, 5), (None, 5)], SCHEMA)
    )
    upsert(table, [(1, 4), (2, 7), (2, 6), (3, 0), (4, None), (None, 1), (5, 2)], "a")
    upsert(table, [(2, 6), (5, 1)], "b")
    expected = [(1, 5), (2, 7), (3, 0), (4, 5), (None, 5), (5, 2)]
    assert_rows_equal(table.read(), expected)
    table.compact()
    assert_rows_equal(spark.read.parquet(table.base.path), expected)
    with pytest.raises(ValueError, match="no deletes"):
        table.delete(lit(True), "c")


def test_upsert_keeps_latest_full_row_and_is_idempotent(spark, tmp_path):
    schema = "key INT, value STRING, version INT"
    table = KeyedTable(
        ParquetTable(spark, str(tmp_path / "table"), schema), "key", "version"
    )
    table.replace(make_df(spark, [(1, "old", 1), (2, "newer", 9)], schema))
    updates_df = make_df(spark, [(1, None, 5), (2, "stale", 4), (3, "new", 6)], schema)
    for change_id in range(2):
        table.upsert(updates_df, change_id)
        assert_rows_equal(table.read(), [(1, None, 5), (2, "newer", 9), (3, "new", 6)])


def test_interrupted_or_invalid_upsert_leaves_table_unchanged(table):
    upsert(table, [(1, 1)], 1)
    with stopping_at(Location, "touch"), pytest.raises(SimulatedCrash):
        upsert(table, [(1, 2), (2, 2)], 2)
    with pytest.raises(ValueError, match="different rows with id 1"):
        upsert(table, [(1, 3), (1, 4)], 3)
    with pytest.raises(ValueError, match="change id"):
        upsert(table, [], "../elsewhere")
    assert_rows_equal(table.read(), [(1, 1)])
    assert upsert(table, [(1, 2), (2, 2)], 2) == 2
    assert_rows_equal(table.read(), [(1, 2), (2, 2)])


def test_compaction_recovers_from_crash_at_each_step(spark, table, tiny_splits):
    table.base.replace(spark.range(0, 9, 1, 3))
    upsert(table, [(0, 1), (3, 1), (20, 1)], 1)
    table.delete(col("id").isin(1, 20), 2)
    expected = [(0, 1), (3, 1), *((key, None) for key in (2, 4, 5, 6, 7, 8))]
    last_file = max(get_parquet_mtimes(table.base.path).items())
    crash_points = [
        ("touch", 1),
        ("move_to", 2),
        ("move_to", 3),
        ("touch", 2),
        ("touch", 2),
        ("touch", 6),
    ]
    for step, call in crash_points:
        with stopping_at(Location, step, call), pytest.raises(SimulatedCrash):
            table.compact()
        assert_rows_equal(table.read(), expected)
    table.compact()
    assert_rows_equal(spark.read.parquet(table.base.path), expected)
    assert last_file in get_parquet_mtimes(table.base.path).items()
    assert table.has_change(1) and not table._pending()


def test_replaying_corrections_is_idempotent(spark, tmp_path):
    path = str(tmp_path / "payments")
    batch_path = str(tmp_path / "batch")
    table = create_tracked_table(
        make_df(spark, [(1, 5), (2, 5), (3, 0), (4, None)], SCHEMA), path, "id"
    )
    write_parquet(batch_path, [(2, None), (5, 5), (6, 0)], SCHEMA)
    expected = [
        (1, 5, "loaded"),
        (2, None, "updated"),
        (4, None, "loaded"),
        (5, 5, "inserted"),
    ]
    for upserted, deleted in [(3, 2), (None, None)]:
        assert apply_change(spark, path, "id", 1, batch_path) == ChangeReport(
            1, upserted
        )
        assert (
            apply_change(spark, path, "id", 2, delete_where="version = 0").rows
            == deleted
        )
        assert_rows_equal(table.read(), expected)
        compact_table(spark, path, "id")
    write_parquet(batch_path, [(1,)], "id BIGINT")
    with pytest.raises(ValueError, match="lacks version"):
        apply_change(spark, path, "id", 3, batch_path)


def test_upsert_can_move_row_to_another_partition(spark, tmp_path):
    path = str(tmp_path / "payments")
    batch_path = str(tmp_path / "batch")
    make_df(spark, [(1, 1), (2, 1), (3, 2)], SCHEMA).write.parquet(
        path, partitionBy="version"
    )
    write_parquet(batch_path, [(1, 2), (3, 7)], SCHEMA)
    apply_change(spark, path, "id", 1, batch_path)
    compact_table(spark, path, "id")
    assert_rows_equal(spark.read.parquet(path), [(1, 2), (2, 1), (3, 7)])
