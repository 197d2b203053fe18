"""Parquet tables that can be updated safely even if a job is interrupted at any point."""

import logging
import uuid
from collections.abc import Callable
from contextlib import suppress
from dataclasses import dataclass, replace
from functools import partial
from typing import Protocol

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from tallyhouse.operators.changes import delete_where
from tallyhouse.operators.key_sets import KeySet
from tallyhouse.session import clone_session
from tallyhouse.sources.file_rewrites import (
    SOURCE_FILE,
    publish_files,
    stage_files,
    with_source_file,
    exclude_uncommitted_files,
)
from tallyhouse.sources.filesystem import Location

log = logging.getLogger(__name__)

Transform = Callable[[DataFrame], DataFrame]

# Write modes for publishing staged rows. The last two are Spark's partition overwrite modes.
_APPEND = "append"
_SOME_FILES = "files"
_ALL_ROWS = "static"
_SOME_PARTITIONS = "dynamic"
_COMPLETE = "_COMPLETE"

# Metadata stored with a staged change: the partition column and the partitions to truncate.
_PARTITION_COLUMN = "_partition_column"
_EMPTIED = "_emptied"

# These settings let Spark compute ``max`` from Parquet footer statistics.
_AGGREGATE_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


class Table(Protocol):
    """The interface that jobs use for both Parquet and database tables."""

    def read(self) -> DataFrame:
        """Return the current rows."""

    def replace(self, df: DataFrame) -> int:
        """Overwrite the table with ``df`` and return the number of rows written."""

    def append(self, df: DataFrame, change_id: str | None = None) -> None:
        """Append all rows or none. This is a no-op if ``change_id`` was already applied."""

    def highest(self, key: str) -> int | None:
        """Return the maximum of an integer column, or ``None`` if the table is empty."""

    def rows_above(self, key: str, watermark: int | None) -> DataFrame:
        """Return the rows whose ``key`` exceeds ``watermark``, or all rows if it is ``None``."""


def conform_to_schema(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Select, order and cast columns to match the schema, filling missing columns with null."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    input_columns = {name.lower() for name in df.columns}
    casts = []
    for field in fields:
        value = f"`{field.name}`" if field.name.lower() in input_columns else "NULL"
        casts.append(
            f"CAST({value} AS {field.dataType.simpleString()}) AS `{field.name}`"
        )
    return df.selectExpr(*casts)


def write_and_count(df: DataFrame, write: Callable[[DataFrame], object]) -> int:
    """Call ``write``, which must store the rows as is, and count them without an extra job."""
    observation = Observation()
    write(df.observe(observation, count("*").alias("rows")))
    return observation.get["rows"]


def read_max_from_footers(spark: SparkSession, path: str, column: str) -> DataFrame:
    """Return a single row with the column's maximum according to Parquet footer statistics."""
    return (
        clone_session(spark, _AGGREGATE_PUSHDOWN_SETTINGS)
        .read.parquet(path)
        .agg(F.max(column))
    )


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet folder with the data and schema of ``df``, and read it back."""
    log.info("replacing %s", path)
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


@dataclass(frozen=True)
class ParquetTable:
    """A plain Parquet folder with a declared schema and one writer at a time.

    Spark cannot overwrite a folder that it is reading, and its commits are not atomic. A change
    that depends on the table is therefore fully staged in ``<path>.changes`` before the table is
    modified. If the job stops after staging, the next change first completes the interrupted one.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_by: str | None = None

    @classmethod
    def existing(cls, spark: SparkSession, path: str) -> "ParquetTable":
        """Open a table with the merged schema of its files. At most one partition column is allowed."""
        folder = Location(spark, path)
        cls(spark, path, schema="").recover()
        partition = next(filter(_is_partition, folder.names()), None)
        if partition and any(map(_is_partition, (folder / partition).names())):
            raise ValueError(f"{path} is partitioned by several columns")
        column = partition and partition.partition("=")[0]
        # Without schema merging, a rewrite would drop columns that only some files contain.
        return cls(
            spark,
            path,
            spark.read.parquet(path, mergeSchema=True).schema.toDDL(),
            column,
        )

    def create_if_missing(self) -> "ParquetTable":
        """Create the table's folder if it is missing, so that a new table reads as empty."""
        Location(self.spark, self.path).make_folder()
        return self

    def read(self) -> DataFrame:
        """Return the current rows, with the partition column last."""
        df = self.spark.read.schema(self.schema).parquet(self.path)
        for name in self._unfinished():
            if name.startswith(_SOME_FILES):
                staging_dir = self.changes("staged") / name
                df = exclude_uncommitted_files(
                    df, staging_dir, Location(self.spark, self.path)
                )
        return df

    def replace(self, df: DataFrame) -> int:
        """Overwrite the table and return the row count. ``df`` must not derive from this table."""
        self.recover()
        log.info("replacing %s", self.path)
        output_df = self._arranged(conform_to_schema(df, self.schema))
        return write_and_count(
            output_df,
            lambda observed_df: self._write(observed_df, self.path, _ALL_ROWS),
        )

    def append(self, df: DataFrame, change_id: str | None = None) -> None:
        """Append all rows or none. This is a no-op if ``change_id`` was already applied."""
        self.extend(lambda existing_df: df, change_id)

    def extend(self, transform: Transform, change_id: str | None = None) -> None:
        """Append the result of applying ``transform`` to the existing rows."""
        self._apply(_APPEND, transform, change_id)

    def rewrite(self, transform: Transform, change_id: str | None = None) -> None:
        """Overwrite the table with the result of applying ``transform`` to the existing rows."""
        self._apply(_ALL_ROWS, transform, change_id)

    def rewrite_partitions(
        self,
        transform: Transform,
        change_id: str | None = None,
        emptied: DataFrame | None = None,
    ) -> None:
        """Overwrite only the partitions for which ``transform`` returns rows.

        ``emptied`` lists partitions to truncate if ``transform`` returns no rows for them.
        """
        self._apply(_SOME_PARTITIONS, transform, change_id, emptied)

    def delete(self, condition: Column) -> int:
        """Delete the rows that match the condition and return the number deleted.

        Only affected files are rewritten, without a shuffle, and each retained row is written once.
        The original files are archived in ``<path>.changes/retired``.
        """
        select_retained = partial(delete_where, condition=condition)
        return self._delete(lambda df: df.filter(condition), select_retained)

    def delete_keys(self, keys: KeySet) -> int:
        """Like ``delete``, but for the rows that match any of the keys."""
        return self._delete(keys.matching, keys.others)

    def partitions_of(self, df: DataFrame) -> Column:
        """Return a partition pruning predicate for the partitions present in ``df``.

        This collects one value per partition, which is smaller than the scan's own file listing.
        """
        values = [
            value for (value,) in df.select(self.partition_by).distinct().collect()
        ]
        column = col(self.partition_by)
        predicate = column.isin([value for value in values if value is not None])
        return predicate | column.isNull() if None in values else predicate

    def highest(self, key: str) -> int | None:
        """Recover any interrupted change, then return the maximum of an integer column.

        Footer statistics give a candidate, verified by a scan that skips all lower row groups. A
        full column scan is needed only if a file lacks statistics or has a different column order.
        """
        self.recover()
        df, verified_max = self.read(), None
        with suppress(Py4JJavaError, PySparkException):
            footer_max = read_max_from_footers(self.spark, self.path, key).first()[0]
            verified_max = df.filter(col(key) >= footer_max).agg(F.max(key)).first()[0]
        return df.agg(F.max(key)).first()[0] if verified_max is None else verified_max

    def rows_above(self, key: str, watermark: int | None) -> DataFrame:
        """Return the rows whose ``key`` exceeds ``watermark``, using predicate pushdown."""
        return (
            self.read()
            if watermark is None
            else self.read().filter(col(key) > watermark)
        )

    def recover(self) -> None:
        """Create the table if it is missing, and publish changes staged by an interrupted job."""
        self.create_if_missing()
        for name in self._unfinished():
            log.warning("finishing the interrupted change %s of %s", name, self.path)
            self._publish(name)

    def change_ids(self) -> list[str]:
        """Recover any interrupted change, then return the IDs of all applied changes."""
        self.recover()
        return [name.partition("-")[2] for name in self.changes("applied").names()]

    def changes(self, subfolder: str) -> Location:
        """Return the location of a subfolder of ``<path>.changes``."""
        return Location(self.spark, f"{self.path.rstrip('/')}.changes/{subfolder}")

    def _unfinished(self) -> list[str]:
        staging_root = self.changes("staged")
        fully_staged = (
            name
            for name in staging_root.names()
            if (staging_root / name / _COMPLETE).exists()
        )
        return [name for name in fully_staged if not self._receipt(name).exists()]

    def _delete(self, select_deleted: Transform, select_retained: Transform) -> int:
        self.recover()
        existing_df = with_source_file(self.read())
        # This collects one row per affected file, which is smaller than the scan's own file listing.
        deletes_by_file = dict(
            select_deleted(existing_df).groupBy(SOURCE_FILE).count().collect()
        )
        if deletes_by_file:
            name = f"{_SOME_FILES}-{uuid.uuid4().hex}"
            log.info("rewriting %d files of %s", len(deletes_by_file), self.path)
            staging_dir = self.changes("staged") / name
            table_dir = Location(self.spark, self.path)
            data_columns = [
                c
                for c in StructType.fromDDL(self.schema).names
                if c != self.partition_by
            ]
            df = select_retained(
                existing_df.filter(col(SOURCE_FILE).isin(list(deletes_by_file)))
            )
            stage_files(
                df.select(*(f"`{c}`" for c in data_columns), SOURCE_FILE),
                deletes_by_file,
                table_dir,
                staging_dir,
            )
            self._complete(name)
        return sum(deletes_by_file.values())

    def _apply(
        self,
        mode: str,
        transform: Transform,
        change_id: str | None,
        emptied: DataFrame | None = None,
    ) -> None:
        self.recover()
        name = f"{mode}-{change_id or uuid.uuid4().hex}"
        if self._receipt(name).exists():
            log.info("%s already has the change %s", self.path, name)
            return
        log.info("applying the change %s to %s", name, self.path)
        staging_dir = self.changes("staged") / name
        df = conform_to_schema(transform(self.read()), self.schema)
        if mode == _APPEND:
            self._write(self._arranged(df), str(staging_dir), _ALL_ROWS)
        else:
            df.write.parquet(str(staging_dir), mode="overwrite")
        if self.partition_by:
            (staging_dir / _PARTITION_COLUMN / self.partition_by).make_folder()
        if emptied is not None:
            staged_partitions = self.spark.read.parquet(str(staging_dir)).select(
                self.partition_by
            )
            empty_partitions = (
                emptied.select(self.partition_by)
                .subtract(staged_partitions)
                .withColumn("rows", lit(0))
            )
            empty_partitions.write.parquet(
                str(staging_dir / _EMPTIED), partitionBy=self.partition_by
            )
        self._complete(name)

    def _complete(self, name: str) -> None:
        """Mark a change staged by this run as complete, publish it and remove its staging folder."""
        staging_dir = self.changes("staged") / name
        (staging_dir / _COMPLETE).touch()
        self._publish(name)
        staging_dir.remove()

    def _publish(self, name: str) -> None:
        mode = name.partition("-")[0]
        staging_dir = self.changes("staged") / name
        if mode == _APPEND:
            _move_files(staging_dir, Location(self.spark, self.path))
        elif mode == _SOME_FILES:
            publish_files(
                staging_dir,
                Location(self.spark, self.path),
                self.changes("retired") / name,
            )
        else:
            df = self.spark.read.parquet(str(staging_dir))
            column = next(
                iter((staging_dir / _PARTITION_COLUMN).names()), self.partition_by
            )
            table = replace(self, partition_by=column)
            table._write(table._arranged(df), self.path, mode)
            for partition in (staging_dir / _EMPTIED).names():
                df.drop(column).limit(0).write.parquet(
                    f"{self.path}/{partition}", "overwrite"
                )
        self._receipt(name).touch()

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Rebalance so that small partitions get one file and large ones are split across tasks."""
        return df.hint("rebalance", self.partition_by) if self.partition_by else df

    def _write(self, df: DataFrame, path: str, overwrite_mode: str) -> None:
        writer = df.write.option("partitionOverwriteMode", overwrite_mode)
        writer.parquet(path, mode="overwrite", partitionBy=self.partition_by)

    def _receipt(self, name: str) -> Location:
        return self.changes("applied") / name


def _move_files(source: Location, target: Location) -> None:
    """Move data files and partition folders to ``target``, relying on Spark's unique file names."""
    for name in source.names():
        destination = target / name
        if not destination.exists():
            (source / name).move_to(destination)
        elif _is_partition(name):
            _move_files(source / name, destination)


def _is_partition(name: str) -> bool:
    return "=" in name
