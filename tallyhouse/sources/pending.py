"""Access to Parquet tables with pending deltas, for jobs that do not know the table's key.

Report, load, sync and purge jobs receive only a path. If the table has pending deltas, its base
files are stale: they still contain superseded and deleted rows, and are missing inserted ones.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.sources.keyed import KeyedTable
from tallyhouse.sources.tables import ParquetTable, Table, conform_to_schema


@dataclass(frozen=True)
class MergeOnReadTable:
    """A ``Table`` adapter for a keyed table that conforms reads to ``schema``."""

    keyed: KeyedTable
    schema: str

    def read(self) -> DataFrame:
        """Read the table with pending deltas applied."""
        return conform_to_schema(self.keyed.read(), self.schema)

    def replace(self, df: DataFrame) -> int:
        """Overwrite the table, discard pending deltas and return the new row count."""
        return self.keyed.replace(df)

    def append(self, df: DataFrame, change_id: str | None = None) -> None:
        """Append rows with new keys, compacting first only if a delta would override one."""
        if self.keyed.overrides_any(conform_to_schema(df, self.keyed.base.schema)):
            self.keyed.compact()
        self.keyed.base.append(df, change_id)

    def highest(self, key: str) -> int | None:
        """Return the maximum of an integer column. Reads few rows unless a delta lowered it."""
        df = self.read()
        base_max = self.keyed.base.highest(key)
        current_max = df.filter(col(key) >= base_max).agg(F.max(key)).first()[0]
        return df.agg(F.max(key)).first()[0] if current_max is None else current_max

    def rows_above(self, key: str, watermark: int | None) -> DataFrame:
        """Return the rows whose ``key`` exceeds ``watermark``, or all rows if it is ``None``."""
        return (
            self.read()
            if watermark is None
            else self.read().filter(col(key) > watermark)
        )


def open_current_table(spark: SparkSession, path: str, schema: str) -> Table:
    """Open the table at ``path``, including any pending deltas, without writing anything."""
    keyed_table = KeyedTable.with_deltas(spark, path)
    return (
        MergeOnReadTable(keyed_table, schema)
        if keyed_table
        else ParquetTable(spark, path, schema)
    )


def read_current_rows(
    spark: SparkSession, path: str, schema: str | None = None
) -> DataFrame:
    """Read a Parquet path with all changes applied, inferring the schema if none is given."""
    base_df = (spark.read.schema(schema) if schema else spark.read).parquet(path)
    if not ParquetTable(spark, path, schema="").changes("").exists():
        return base_df
    return open_current_table(spark, path, schema or base_df.schema.toDDL()).read()


def require_compacted(spark: SparkSession, path: str) -> None:
    """Raise if the table has pending deltas. For readers that can use only the base files."""
    if KeyedTable.with_deltas(spark, path):
        raise ValueError(
            f"{path} has changes that its files do not show; run compact-table first"
        )


def open_compacted_table(spark: SparkSession, path: str) -> ParquetTable:
    """Compact any pending deltas and open the base table, for jobs that rewrite its files."""
    if keyed_table := KeyedTable.with_deltas(spark, path):
        keyed_table.compact()
    return ParquetTable.existing(spark, path)
