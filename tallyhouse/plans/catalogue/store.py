"""Catalogue storage: a shows table, four name dimensions and four bridge tables.

Shows and names are written before their bridge rows and deleted after them, so an interrupted
insert or delete leaves no orphaned bridge rows. Every job is safe to rerun.
"""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhouse.functions.text import name_key
from tallyhouse.operators.changes import assign_surrogate_keys, find_new_rows
from tallyhouse.operators.key_sets import KeySet
from tallyhouse.operators.lookups import Lookup, enrich
from tallyhouse.plans.catalogue.model import Catalogue
from tallyhouse.plans.catalogue.records import (
    first_mentions,
    latest_shows,
    explode_mentions,
    validate_records,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.keyed import KeyedTable
from tallyhouse.sources.lines import read_csv_records
from tallyhouse.sources.tables import ParquetTable
from tallyhouse.sources.workspace import materialized

SHOWS_SCHEMA = """
    show_id STRING, type STRING, title STRING, date_added_day STRING, date_added_year INT,
    release_year INT, rating STRING, duration INT, seasons INT, description STRING,
    record_no BIGINT"""
REJECTS_SCHEMA = "record_no BIGINT, reason STRING, field_count INT, raw_record STRING"

DIMENSION_TABLES = {
    "director": "directors",
    "cast_member": "cast_members",
    "country": "countries",
    "genre": "genres",
}


@dataclass(frozen=True)
class CatalogueStore:
    """The nine tables and the quarantine under one folder. A missing table is created on first use.

    ``date_formats`` lists the date formats accepted in addition to ``yyyy-M-d``. With
    ``ignore_accents``, names that differ only in their accents share an id.
    """

    spark: SparkSession
    folder: str
    date_formats: Sequence[str] = ()
    ignore_accents: bool = False

    @property
    def shows(self) -> KeyedTable:
        """The shows table: one row per show, with its source record number."""
        return KeyedTable(
            self._table("shows", SHOWS_SCHEMA), "show_id", sequence="record_no"
        )

    @property
    def quarantine(self) -> ParquetTable:
        """The table of records rejected since the last full load."""
        return self._table("rejected_records", REJECTS_SCHEMA)

    def names(self, dimension: str) -> ParquetTable:
        """Return a dimension table. A name's id and first-seen spelling never change."""
        schema = f"{dimension}_id BIGINT, {dimension}_name STRING, first_load INT"
        return self._table(DIMENSION_TABLES[dimension], schema)

    def links(self, dimension: str) -> ParquetTable:
        """Return the bridge table between the shows and a dimension."""
        schema = f"show_id STRING, {dimension}_id BIGINT"
        return self._table(f"show_{DIMENSION_TABLES[dimension]}", schema)

    def read(self) -> Catalogue:
        """Read the stored tables as a ``Catalogue`` for reporting."""

        def read_names(dimension: str) -> DataFrame:
            return (
                self.names(dimension)
                .read()
                .drop("first_load")
                .toDF("entity_id", "entity_name")
            )

        def read_links(dimension: str) -> DataFrame:
            return self.links(dimension).read().toDF("show_id", "entity_id")

        return Catalogue(self.shows.read(), read_names, read_links)

    def load(self, records: DataFrame, load_no: int = 1) -> None:
        """Overwrite the shows and bridge tables from a full export, and append its new names."""
        accepted, rejected = validate_records(records, store=True)
        run_concurrently(
            self.spark,
            lambda: self.quarantine.replace(rejected),
            lambda: self.shows.replace(latest_shows(accepted, self.date_formats)),
            lambda: self.add_names(accepted, load_no),
        )
        self._each_dimension(
            lambda dim: self.links(dim).replace(self._links_of(accepted, dim))
        )

    def add(self, records: DataFrame, load_no: int = 1) -> None:
        """Load incrementally: upsert the latest record per show and append new bridge rows.

        Existing data is not rewritten: shows are written as a delta, and the rest is appended.
        """
        accepted, rejected = validate_records(records, store=True)
        run_concurrently(
            self.spark,
            lambda: _append_new_rows(self.quarantine, rejected),
            lambda: self.shows.upsert(
                latest_shows(accepted, self.date_formats), uuid.uuid4().hex
            ),
            lambda: self.add_names(accepted, load_no),
        )
        self._each_dimension(
            lambda dim: _append_new_rows(self.links(dim), self._links_of(accepted, dim))
        )

    def add_names(self, accepted: DataFrame, load_no: int) -> None:
        """Append new names to each dimension, with surrogate keys in order of first mention."""

        def build_new_names(dimension: str, existing: DataFrame) -> DataFrame:
            mentions = first_mentions(
                explode_mentions(accepted, dimension, self.ignore_accents)
            )
            known_ids = self._ids(existing, dimension)
            order_by = ["record_no", "list_position"]
            new_names = assign_surrogate_keys(
                known_ids, mentions, "name_key", f"{dimension}_id", order_by
            )
            return new_names.withColumns(
                {f"{dimension}_name": col("entity_name"), "first_load": lit(load_no)}
            )

        self._each_dimension(
            lambda dim: self.names(dim).extend(partial(build_new_names, dim))
        )

    def delete_shows(self, condition: Column) -> None:
        """Delete the shows matching ``condition`` and their bridge rows. Dimension rows are kept.

        Only the files that contain a deleted row are rewritten.
        """
        self.shows.compact()
        with materialized(
            self.shows.read().filter(condition).select("show_id")
        ) as show_ids:
            if not show_ids.isEmpty():
                keys_to_delete = KeySet.of(show_ids)
                self._each_dimension(
                    lambda dim: self.links(dim).delete_keys(keys_to_delete)
                )
                self.shows.base.delete(condition)

    def _links_of(self, accepted: DataFrame, dimension: str) -> DataFrame:
        ids = self._ids(self.names(dimension).read(), dimension)
        id_column = f"{dimension}_id"
        if self.ignore_accents:
            # An earlier accent-sensitive load may have assigned several ids to the same name.
            ids = ids.groupBy("name_key").agg(F.min(id_column).alias(id_column))
        mentions = explode_mentions(accepted, dimension, self.ignore_accents).select(
            "show_id", "name_key"
        )
        return enrich(mentions, Lookup(ids, ["name_key"])).drop("name_key").distinct()

    def _ids(self, names: DataFrame, dimension: str) -> DataFrame:
        key = name_key(f"{dimension}_name", self.ignore_accents)
        return names.select(f"{dimension}_id", key.alias("name_key"))

    def _each_dimension(self, step: Callable[[str], None]) -> None:
        run_concurrently(
            self.spark, *(partial(step, dimension) for dimension in DIMENSION_TABLES)
        )

    def _table(self, name: str, schema: str) -> ParquetTable:
        return ParquetTable(self.spark, f"{self.folder}/{name}", schema)


def _append_new_rows(table: ParquetTable, df: DataFrame) -> None:
    with materialized(df) as incoming:
        table.extend(lambda existing: find_new_rows(existing, incoming))


def load_catalogue(
    spark: SparkSession,
    source: str,
    target: str,
    load_no: int = 1,
    encoding: str = "ISO-8859-1",
    date_formats: Sequence[str] = (),
    ignore_accents: bool = False,
) -> DataFrame:
    """Load a flat title export into the normalized catalogue, and return its shows.

    Args:
        source: a CSV file, with or without a header, or a folder of its part files.
        target: the catalogue's folder. Missing tables are created; existing names keep their ids.
        load_no: the load number recorded with the names that this load adds.
        date_formats: Spark date patterns to accept besides yyyy-M-d, such as "MMMM d, yyyy".
        ignore_accents: assign the same id to names that differ only in their accents.
    """
    store = CatalogueStore(spark, target, date_formats, ignore_accents)
    store.load(read_csv_records(spark, source, encoding), load_no)
    return store.shows.read().drop("record_no")


def delete_old_shows(spark: SparkSession, target: str, added_before: int) -> DataFrame:
    """Delete the shows added before a year and their bridge rows, and return the remaining shows.

    Args:
        target: the catalogue's folder.
        added_before: the first year to keep. Shows without a date are kept.
    """
    store = CatalogueStore(spark, target)
    store.delete_shows(col("date_added_year") < added_before)
    return store.shows.read().drop("record_no")


def check_catalogue(spark: SparkSession, target: str) -> DataFrame:
    """Return the stored catalogue's key violations. The result is empty for a valid catalogue.

    Args:
        target: the catalogue's folder.
    """
    return CatalogueStore(spark, target).read().key_violations()
