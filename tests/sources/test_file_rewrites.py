"""Check that deletes rewrite only affected files, write each retained row once, and are crash-safe."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr, lit

from tallyhouse.operators.key_sets import KeySet
from tallyhouse.sources.filesystem import Location
from tallyhouse.sources.tables import ParquetTable
from tests.support import (
    SimulatedCrash,
    assert_rows_equal,
    measured,
    get_parquet_mtimes,
    collect_rows,
    settings,
    stopping_at,
)


@pytest.fixture
def table(spark, tmp_path):
    """Create a table of ten files, each with 10,000 consecutive ids."""
    table = ParquetTable(spark, str(tmp_path / "a 100% table+é"), "id BIGINT")
    table.replace(spark.range(0, 100_000, 1, 10))
    return table


def test_delete_writes_retained_rows_of_affected_files_once(spark, table):
    before = get_parquet_mtimes(table.path)
    with measured(spark) as metrics:
        assert table.delete(expr("id IN (7, 55555) OR id >= 90000")) == 10_002
    after = get_parquet_mtimes(table.path)
    assert metrics["written"] == 2 * 9_999 and metrics["shuffled"] <= 3
    assert len(after) == 9 and len(after.items() & before.items()) == 7
    retired_files = get_parquet_mtimes(f"{table.path}.changes/retired")
    assert {file.name for file in retired_files} == {
        file.name for file in before.keys() - after.keys()
    }
    assert_rows_equal(
        spark.read.parquet(table.path), zip(set(range(90_000)) - {7, 55_555})
    )


def test_delete_keys_without_broadcast_shuffles_only_candidate_rows(
    spark, table, at_scale
):
    keys = KeySet.of(spark.range(0, 100_000, 500))
    with measured(spark) as metrics:
        assert table.delete_keys(keys) == 200
    assert metrics["written"] == 99_800 and metrics["shuffled"] < 1000
    assert_rows_equal(table.read(), [(n,) for n in range(100_000) if n % 500])


@pytest.mark.parametrize(
    "step, call", [("touch", 1), ("move_to", 2), ("move_to", 4), ("touch", 2)]
)
def test_multi_split_file_rewrite_loses_no_rows_on_crash(spark, tmp_path, step, call):
    table_dir = tmp_path / "table"
    expected = [(n,) for n in range(4000) if n % 7]
    table_dir.mkdir()
    pq.write_table(
        pa.table({"id": range(4000)}),
        table_dir / "all of it.parquet",
        row_group_size=500,
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "5000"}):
        with stopping_at(Location, step, call), pytest.raises(SimulatedCrash):
            ParquetTable.existing(spark, str(table_dir)).delete(col("id") % 7 == 0)
    assert set(expected) <= set(collect_rows(spark.read.parquet(str(table_dir))))
    assert ParquetTable(spark, str(table_dir), "id BIGINT").read().count() in (
        4000,
        len(expected),
    )
    ParquetTable.existing(spark, str(table_dir)).delete(col("id") % 7 == 0)
    assert_rows_equal(spark.read.parquet(str(table_dir)), expected)


def test_deleting_all_rows_preserves_schema(spark, table):
    assert table.delete(lit(True)) == 100_000
    assert_rows_equal(spark.read.parquet(table.path).select("id"), [])
