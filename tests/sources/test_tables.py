"""Tests that table writes reach the same final state regardless of where a job crashes."""

import os
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tallyhouse.plans.finance.sync import (
    SyncReport,
    sync_by_high_water_mark,
    sync_table,
)
from tallyhouse.sources.filesystem import Location
from tallyhouse.sources.jdbc import JdbcTable
from tallyhouse.sources.locations import open_table
from tallyhouse.sources.tables import ParquetTable, read_max_from_footers
from tests.support import (
    SimulatedCrash,
    assert_rows_equal,
    make_df,
    measured,
    get_parquet_mtimes,
    get_physical_plan,
    settings,
    stopping_at,
)

SCHEMA = "id BIGINT, day INT"
OLD_ROWS = [(1, 1), (2, 2), (3, None)]
NEW_ROWS = [(n, n % 3 + 1) for n in range(10, 40)]


@pytest.fixture
def folder_table(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path / "table"), SCHEMA, partition_by="day")
    table.replace(make_df(spark, OLD_ROWS, SCHEMA))
    return table


@pytest.fixture
def database_table(spark, database):
    table = JdbcTable(spark, database, "items", key="id", connections=3)
    table.replace(make_df(spark, OLD_ROWS, SCHEMA))
    return table


@pytest.fixture(params=["folder_table", "database_table"])
def table(request):
    return request.getfixturevalue(request.param)


def test_replace_overwrites_existing_rows(spark, table):
    table.replace(make_df(spark, NEW_ROWS, SCHEMA))
    assert_rows_equal(table.read(), NEW_ROWS)


def test_append_null_fills_missing_columns_and_is_idempotent_per_change_id(
    spark, table
):
    for change_id in ("a", "a", "b"):
        table.append(make_df(spark, [(7,)], "id INT"), change_id)
    assert_rows_equal(table.read(), [*OLD_ROWS, (7, None), (7, None)])


@pytest.mark.parametrize(
    "step, call", [("touch", 1), ("move_to", 1), ("move_to", 3), ("touch", 2)]
)
def test_append_resumes_after_crash_without_duplicates(spark, folder_table, step, call):
    with stopping_at(Location, step, call), pytest.raises(SimulatedCrash):
        folder_table.append(make_df(spark, NEW_ROWS, SCHEMA), "batch")
    folder_table.append(make_df(spark, NEW_ROWS, SCHEMA), "batch")
    assert_rows_equal(folder_table.read(), OLD_ROWS + NEW_ROWS)


def test_rewrite_recovers_from_crash_that_leaves_table_empty(spark, folder_table):
    with stopping_at(ParquetTable, "_publish"), pytest.raises(SimulatedCrash):
        folder_table.rewrite(lambda df: df.filter("id > 1"))
    make_df(spark, [], SCHEMA).write.parquet(folder_table.path, mode="overwrite")
    folder_table.recover()
    assert_rows_equal(folder_table.read(), OLD_ROWS[1:])


def test_replace_discards_interrupted_rewrite(spark, folder_table):
    with stopping_at(ParquetTable, "_publish"), pytest.raises(SimulatedCrash):
        folder_table.rewrite(lambda df: df.filter("id > 1"))
    folder_table.replace(make_df(spark, NEW_ROWS, SCHEMA))
    folder_table.recover()
    assert_rows_equal(folder_table.read(), NEW_ROWS)


@pytest.mark.parametrize("call", [1, 2])
def test_partition_rewrite_is_applied_once_after_crash(spark, folder_table, call):
    partition_filter = folder_table.partitions_of(
        make_df(spark, [(0, 1), (0, None)], SCHEMA)
    )
    unaffected_files = os.listdir(f"{folder_table.path}/day=2")

    def offset_ids(df):
        return df.filter(partition_filter).withColumn("id", col("id") + 100)

    with stopping_at(Location, "touch", call), pytest.raises(SimulatedCrash):
        folder_table.rewrite_partitions(offset_ids, "batch")
    folder_table.rewrite_partitions(offset_ids, "batch")
    assert_rows_equal(folder_table.read(), [(101, 1), (2, 2), (103, None)])
    assert os.listdir(f"{folder_table.path}/day=2") == unaffected_files


def test_jdbc_write_rejects_rows_staged_twice(spark, database_table, monkeypatch):
    original_save = JdbcTable._save

    def save_with_task_retry(self, df, name, mode, **options):
        original_save(self, df.union(df), name, mode, **options)

    monkeypatch.setattr(JdbcTable, "_save", save_with_task_retry)
    for write in (database_table.append, database_table.replace):
        with pytest.raises(RuntimeError, match="staged twice"):
            write(make_df(spark, NEW_ROWS, SCHEMA))
    assert_rows_equal(database_table.read(), OLD_ROWS)


def test_jdbc_replace_rejects_unknown_columns(spark, database_table):
    with pytest.raises(ValueError, match="lacks the columns note"):
        database_table.replace(make_df(spark, [(1, "x")], "id BIGINT, note STRING"))
    assert_rows_equal(database_table.read(), OLD_ROWS)


def test_jdbc_write_preserves_timestamp_ntz_values(spark, database):
    timestamp_df = make_df(spark, [(datetime(2024, 3, 1, 12),)], "moment TIMESTAMP_NTZ")
    table = JdbcTable(spark, database, "moments")
    table.replace(timestamp_df)
    table.append(timestamp_df)
    assert_rows_equal(table.read(), [(datetime(2024, 3, 1, 12),)] * 2)


def test_jdbc_query_is_read_in_parallel(spark, database_table):
    database_table.append(make_df(spark, NEW_ROWS, SCHEMA))
    location = f'{database_table.url}#(SELECT * FROM items WHERE "day" = 2) second_day'
    df = open_table(spark, location, SCHEMA, key="id").read()
    assert df.rdd.getNumPartitions() > 1
    assert_rows_equal(df, [row for row in OLD_ROWS + NEW_ROWS if row[1] == 2])


def test_high_water_mark_filter_is_pushed_down(table):
    assert (
        "GreaterThan"
        in get_physical_plan(table.rows_above("id", 1)).partition("PushedFilters")[2]
    )


def test_sync_copies_only_rows_above_high_water_mark(spark, database, table):
    source = JdbcTable(spark, database, "source")
    source.replace(make_df(spark, [(0, 9), (3, 9), *NEW_ROWS], SCHEMA))
    assert sync_by_high_water_mark(source, table, "id") == SyncReport(3, len(NEW_ROWS))
    assert sync_by_high_water_mark(source, table, "id") == SyncReport(39, 0)
    assert_rows_equal(table.read(), OLD_ROWS + NEW_ROWS)


def test_initial_sync_resumes_after_crash_without_data_loss(spark, tmp_path):
    source = str(tmp_path / "source")
    target = str(tmp_path / "target")
    make_df(spark, NEW_ROWS, SCHEMA).repartition(4).write.parquet(source)
    with stopping_at(Location, "move_to", 2), pytest.raises(SimulatedCrash):
        sync_table(spark, source, target, "id", SCHEMA)
    sync_table(spark, source, target, "id", SCHEMA)
    assert_rows_equal(spark.read.parquet(target), NEW_ROWS)


def test_delete_rewrites_only_matching_files_even_after_crash(spark, folder_table):
    initial_mtimes = get_parquet_mtimes(folder_table.path)
    folder_table.append(make_df(spark, [(4, 1)], SCHEMA))
    mtimes = get_parquet_mtimes(folder_table.path)
    assert folder_table.delete(col("id") > 9) == 0
    assert get_parquet_mtimes(folder_table.path) == mtimes
    with stopping_at(ParquetTable, "_publish"), pytest.raises(SimulatedCrash):
        ParquetTable.existing(spark, folder_table.path).delete(col("id") > 2)
    assert_rows_equal(
        ParquetTable.existing(spark, folder_table.path).read(), OLD_ROWS[:2]
    )
    unchanged = dict(mtimes.items() & get_parquet_mtimes(folder_table.path).items())
    assert unchanged.keys() == {
        f for f in initial_mtimes if f.parent.name in ("day=1", "day=2")
    }


def test_replace_returns_row_count_without_extra_job(spark, tmp_path, table):
    assert table.replace(make_df(spark, NEW_ROWS, SCHEMA)) == len(NEW_ROWS)
    assert table.replace(make_df(spark, [], SCHEMA)) == 0
    with measured(spark) as metrics:
        assert (
            ParquetTable(spark, str(tmp_path / "plain"), SCHEMA).replace(
                spark.range(77)
            )
            == 77
        )
    assert metrics["jobs"] == 1


def test_high_water_mark_is_read_from_parquet_footers(spark, tmp_path):
    path = str(tmp_path / "ids")
    spark.range(0, 100_000, 1, 20).write.parquet(path)
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        assert "PushedAggregation: [MAX(id)]" in get_physical_plan(
            read_max_from_footers(spark, path, "id")
        )
    with measured(spark) as metrics:
        assert ParquetTable(spark, path, "id BIGINT").highest("id") == 99_999
    assert metrics["read"] <= 100_000 / 20 + 20
    assert spark.conf.get("spark.sql.parquet.aggregatePushdown") == "false"


@pytest.mark.parametrize(
    "columns, statistics",
    [
        ({"id": [8], "other": [1]}, False),
        ({"other": [99], "id": [8]}, True),
        ({"other": [-9], "id": [8]}, True),
        ({"id": [8, None], "other": [1, 1]}, True),
    ],
    ids=["no statistics", "too high", "too low", "a row group of nulls"],
)
def test_high_water_mark_handles_unusable_footer_statistics(
    spark, tmp_path, columns, statistics
):
    pq.write_table(pa.table({"id": [5], "other": [1]}), tmp_path / "a.parquet")
    pq.write_table(
        pa.table(columns), tmp_path / "b.parquet", 1, write_statistics=statistics
    )
    assert (
        ParquetTable(spark, str(tmp_path), "id BIGINT, other BIGINT").highest("id") == 8
    )
