"""Apply a change feed of numbered upserts and deletes to a large stored table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tallyhouse.operators.key_sets import KeySet
from tallyhouse.operators.lookups import Lookup, enrich
from tallyhouse.plans.finance.journal import Journal
from tallyhouse.sources.keyed import KeyedTable
from tallyhouse.sources.pending import open_compacted_table
from tallyhouse.sources.tables import ParquetTable
from tallyhouse.sources.workspace import materialized

# Optional audit column that holds each row's last change type: "loaded", "inserted" or "updated".
LAST_CHANGE = "last_change"


@dataclass(frozen=True)
class ChangeReport:
    """The number of rows a change wrote or deleted; ``None`` if it was already applied."""

    change_no: int
    rows: int | None


def create_tracked_table(df: DataFrame, path: str, key: str) -> KeyedTable:
    """Write rows with a unique ``key`` to a new table that tracks each row's last change type."""
    loaded = df.withColumn(LAST_CHANGE, lit("loaded"))
    loaded.write.parquet(path)
    return KeyedTable(
        ParquetTable(df.sparkSession, path, loaded.schema.toNullable().toDDL()), key
    )


def apply_batch(table: KeyedTable, batch: DataFrame, change_no: int) -> ChangeReport:
    """Upsert a batch: overwrite the rows with a matching key and insert the rest."""
    if table.has_change(change_no):
        return ChangeReport(change_no, None)
    columns = table.base.read().columns
    if missing := set(columns) - {LAST_CHANGE, *batch.columns}:
        raise ValueError(
            f"a batch holds whole rows, but this lacks {', '.join(sorted(missing))}"
        )
    if LAST_CHANGE not in columns:
        return _upsert(table, batch, change_no)

    matched_keys = KeySet.of(batch.select(table.key)).matching(
        table.read().select(table.key), copies=1
    )
    with materialized(matched_keys.withColumn(LAST_CHANGE, lit("updated"))) as updated:
        change_type_lookup = Lookup(
            updated, [table.key], defaults={LAST_CHANGE: "inserted"}, nulls_match=True
        )
        return _upsert(
            table, enrich(batch.drop(LAST_CHANGE), change_type_lookup), change_no
        )


def apply_change(
    spark: SparkSession,
    table: str,
    key: str,
    change_no: int,
    batch: str | None = None,
    delete_where: str | None = None,
) -> ChangeReport:
    """Apply one numbered upsert or delete to a table without rewriting it.

    Change numbers that were already applied are skipped, so a feed can be replayed from any point.

    Args:
        table: a Parquet folder with one row per ``key``. Reports and batch jobs see the change
            immediately; plain Parquet readers see it after ``compact-table``.
        batch: a Parquet folder of complete rows to upsert.
        delete_where: a SQL predicate, such as "amount = 0". Rows for which it is null are kept.
    """
    if (batch is None) == (delete_where is None):
        raise ValueError("a change is either a batch or a delete condition")
    target = KeyedTable(ParquetTable.existing(spark, table), key)
    if batch is None:
        condition = expr(delete_where)
        Journal(target).record_delete(condition, change_no)
        return ChangeReport(change_no, target.delete(condition, change_no))
    return apply_batch(target, spark.read.parquet(batch), change_no)


def compact_table(
    spark: SparkSession, table: str, key: str | None = None, sequence: str | None = None
) -> None:
    """Compact a table's pending changes into its base files, so that any Parquet reader sees them.

    Args:
        key: the key column. By default, the key and sequence of the pending changes are used.
        sequence: the column that orders rows with the same ``key``, if one was used.
    """
    if key is None:
        open_compacted_table(spark, table)
    else:
        KeyedTable(ParquetTable.existing(spark, table), key, sequence).compact()


def _upsert(table: KeyedTable, df: DataFrame, change_no: int) -> ChangeReport:
    Journal(table).record_batch(df, change_no)
    return ChangeReport(change_no, table.upsert(df, change_no))
