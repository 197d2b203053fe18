"""Incrementally load new source rows into a warehouse table using a high-water mark."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from tallyhouse.sources.locations import open_table
from tallyhouse.sources.tables import Table


@dataclass(frozen=True)
class SyncReport:
    """The target's high-water mark before a sync (``None`` if empty) and the appended row count."""

    mark: int | None
    new_rows: int


def sync_by_high_water_mark(source: Table, target: Table, key: str) -> SyncReport:
    """Append the source rows whose ``key`` exceeds the target's maximum.

    Updates, deletes and missing rows below the high-water mark are not synced. The append is
    atomic, since a partial write could advance the mark past rows that were never written.
    """
    high_water_mark = target.highest(key)
    new_rows = source.rows_above(key, high_water_mark)
    if new_rows.isEmpty():
        return SyncReport(high_water_mark, 0)
    target.append(new_rows)
    return SyncReport(high_water_mark, target.rows_above(key, high_water_mark).count())


def sync_table(
    spark: SparkSession,
    source: str,
    target: str,
    key: str = "transaction_id",
    schema: str = "financial_transactions",
) -> SyncReport:
    """Append the source rows whose ID exceeds the target table's maximum ID.

    Args:
        source: a Parquet folder, or ``<jdbc url>#<table or (query) alias>``.
        target: a Parquet folder, which need not exist yet, or ``<jdbc url>#<table>``.
        key: the monotonically increasing integer ID column.
        schema: the schema of Parquet folders, as DDL or as the name of an input table.
    """
    tables = (open_table(spark, location, schema, key) for location in (source, target))
    return sync_by_high_water_mark(*tables, key)
