"""Check that jobs given only a table path see the table's uncompacted deltas."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.functions import col

from tallyhouse.plans.finance.corrections import apply_change, compact_table
from tallyhouse.plans.finance.queries import rate_request_dates
from tallyhouse.plans.finance.sync import SyncReport, sync_table
from tallyhouse.plans.staff.upkeep import PurgeReport, purge_retired_staff
from tallyhouse.plans.warehouse.queries import warehouse_describe
from tallyhouse.plans.warehouse.silver import cleanse_sales_lines
from tallyhouse.sources.datasets import SCHEMAS, table_path
from tallyhouse.sources.filesystem import Location
from tallyhouse.sources.keyed import KeyedTable
from tallyhouse.sources.locations import open_table
from tallyhouse.sources.pending import read_current_rows
from tallyhouse.sources.tables import ParquetTable
from tallyhouse.streaming.sources import stream_parquet
from tests.support import (
    SimulatedCrash,
    assert_rows_equal,
    make_df,
    get_parquet_mtimes,
    stopping_at,
    write_parquet,
)

NARROW_SCHEMA = "id BIGINT, age INT"
SCHEMA = f"{NARROW_SCHEMA}, note STRING"


@pytest.fixture
def table(spark, tmp_path):
    path = str(tmp_path / "people")
    write_parquet(
        f"{path}/all.parquet", [(1, 30, "a"), (2, 65, "b"), (3, 40, "c")], SCHEMA
    )
    return KeyedTable(ParquetTable(spark, path, SCHEMA), "id")


def write_table_folders(data_dir, rows_by_table):
    """Write every input table as a directory, since single-file tables do not support changes."""
    for name in SCHEMAS:
        write_parquet(
            f"{table_path(data_dir, name)}/all.parquet",
            rows_by_table.get(name, []),
            name,
        )
    return str(data_dir)


def upsert(table, rows, change_id=1):
    return table.upsert(make_df(table.base.spark, rows, SCHEMA), change_id)


def test_purge_uses_corrected_ages(spark, table):
    upsert(table, [(1, 60, "older"), (2, 56, "younger"), (4, 70, "new")])
    assert purge_retired_staff(spark, table.base.path) == PurgeReport(2)
    assert_rows_equal(table.read(), [(2, 56, "younger"), (3, 40, "c")])


def test_sync_copies_corrected_rows_without_modifying_source(spark, table, tmp_path):
    mtimes = get_parquet_mtimes(table.base.path)
    target_path = str(tmp_path / "copy")
    upsert(table, [(1, 31, None), (4, 20, None)])
    table.delete(col("id") == 2, 2)
    assert sync_table(
        spark, table.base.path, target_path, "id", NARROW_SCHEMA
    ) == SyncReport(None, 3)
    assert_rows_equal(spark.read.parquet(target_path), [(1, 31), (3, 40), (4, 20)])
    assert get_parquet_mtimes(table.base.path) == mtimes


def test_sync_high_watermark_includes_pending_inserts_without_compacting(
    spark, table, tmp_path
):
    mtimes = get_parquet_mtimes(table.base.path)
    source_path = str(tmp_path / "source")
    write_parquet(f"{source_path}/all.parquet", [(4, 1), (5, 1), (6, 1)], NARROW_SCHEMA)
    upsert(table, [(1, 31, "corrected"), (5, 50, "inserted")])
    assert sync_table(
        spark, source_path, table.base.path, "id", NARROW_SCHEMA
    ) == SyncReport(5, 1)
    assert_rows_equal(
        table.read().filter("id > 3"), [(5, 50, "inserted"), (6, 1, None)]
    )
    assert mtimes.items() < get_parquet_mtimes(table.base.path).items()


def test_earlier_delete_does_not_hide_appended_row(spark, table):
    table.delete(col("id") == 3, 1)
    opened_table = open_table(spark, table.base.path, NARROW_SCHEMA)
    assert opened_table.highest("id") == 2
    for _ in range(2):
        opened_table.append(make_df(spark, [(3, 41)], NARROW_SCHEMA), "again")
    assert_rows_equal(table.read(), [(1, 30, "a"), (2, 65, "b"), (3, 41, None)])


def test_full_load_supersedes_deltas(spark, table):
    upsert(table, [(1, 31, None)])
    assert (
        open_table(spark, table.base.path, NARROW_SCHEMA).replace(
            make_df(spark, [(1, 9)], NARROW_SCHEMA)
        )
        == 1
    )
    assert_rows_equal(table.read(), [(1, 9, None)])


def test_merging_deltas_requires_original_key_and_sequence(spark, table):
    path = table.base.path
    upsert(replace(table, sequence="age"), [(1, 29, "stale"), (3, 41, "later")])
    with pytest.raises(ValueError, match="key id and the sequence age"):
        table.read()
    with pytest.raises(ValueError, match="key id and the sequence age"):
        apply_change(spark, path, "note", 2, batch=path)
    compact_table(spark, path)
    assert_rows_equal(
        spark.read.parquet(path), [(1, 30, "a"), (2, 65, "b"), (3, 41, "later")]
    )


def test_purge_preserves_column_missing_from_some_files(spark, table):
    write_parquet(f"{table.base.path}/added.parquet", [(4, 20)], NARROW_SCHEMA)
    assert purge_retired_staff(spark, table.base.path) == PurgeReport(1)
    assert_rows_equal(table.read(), [(1, 30, "a"), (3, 40, "c"), (4, 20, None)])


def test_named_query_reads_corrected_rows(spark, tmp_path):
    def make_transactions(*id_day_pairs):
        return [
            {"transaction_id": n, "transaction_date": date(2024, 1, d)}
            for n, d in id_day_pairs
        ]

    name = "financial_transactions"
    batch_path = str(tmp_path / "batch")
    data_dir = write_table_folders(
        tmp_path / "tables", {name: make_transactions((1, 1), (2, 2), (3, 3))}
    )
    write_parquet(batch_path, make_transactions((2, 20), (4, 4)), name)
    path = table_path(data_dir, name)
    apply_change(spark, path, "transaction_id", 1, batch_path)
    apply_change(spark, path, "transaction_id", 2, delete_where="transaction_id = 1")
    assert_rows_equal(
        rate_request_dates(spark, data_dir),
        [(f"2024-01-{day:02}",) for day in (3, 4, 20)],
    )


def test_cleansing_uses_corrected_customers(spark, tmp_path):
    lines = [
        ("SO1", 1, customer_key, date(2024, 1, 1), None, None, 6, 2, 3)
        for customer_key in (1, 2)
    ]
    tables = {
        "fact_sales": lines,
        "dim_customers": [{"customer_key": 1}, {"customer_key": 2}],
        "dim_products": [{"product_key": 1}],
    }
    data_dir = write_table_folders(tmp_path / "tables", tables)
    paths = [table_path(data_dir, name) for name in tables]
    apply_change(spark, paths[1], "customer_key", 1, delete_where="customer_key = 2")
    result_df = cleanse_sales_lines(
        spark, *paths, str(tmp_path / "clean"), str(tmp_path / "faulty")
    )
    assert_rows_equal(
        result_df.select("customer_key", "reason"), [(1, None), (2, "unknown_customer")]
    )


def test_read_returns_no_duplicates_during_partially_published_delete(spark, table):
    with stopping_at(Location, "move_to", 2), pytest.raises(SimulatedCrash):
        table.base.delete(col("id") == 2)
    assert spark.read.parquet(table.base.path).count() == 5
    assert_rows_equal(
        read_current_rows(spark, table.base.path).select("id"), [(1,), (2,), (3,)]
    )


def test_direct_file_readers_reject_uncompacted_table(spark, table, tmp_path):
    upsert(table, [(1, 31, None)])
    with pytest.raises(ValueError, match="run compact-table first"):
        stream_parquet(spark, table.base.path, SCHEMA)
    compact_table(spark, table.base.path)
    assert stream_parquet(spark, table.base.path, SCHEMA).isStreaming

    data_dir = write_table_folders(
        tmp_path / "tables", {"dim_products": [{"product_key": 1}]}
    )
    apply_change(
        spark,
        table_path(data_dir, "dim_products"),
        "product_key",
        1,
        delete_where="true",
    )
    with pytest.raises(ValueError, match="run compact-table first"):
        warehouse_describe(spark, data_dir)
