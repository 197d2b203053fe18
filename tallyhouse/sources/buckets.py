"""Catalog tables bucketed and sorted by a key, so that joins on that key avoid a shuffle.

Each bucket is read by a single task, and a hot key's bucket may hold a third of the table. Hot keys
are therefore filtered out of the bucketed join, which is cheap because the row groups are sorted.
Their rows are read from the same files using regular input splits and broadcast-joined with the few
matching lookup rows.
"""

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, call_function, col, lit, pmod

from tallyhouse.operators.lookups import (
    HOT_KEYS_TRACKED,
    Lookup,
    enrich,
    fits_broadcast,
)
from tallyhouse.sources.workspace import new_scratch_location


class BucketSpec(NamedTuple):
    """Bucketing layout: rows are hashed by ``key`` into ``number`` buckets, each sorted by ``key``."""

    key: str
    number: int

    @property
    def clause(self) -> str:
        """The bucketing clause for ``CREATE TABLE``."""
        return f"CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {self.number} BUCKETS"

    def arrange(self, df: DataFrame) -> DataFrame:
        """Rebalance by bucket ID for writing: a small bucket goes to one task, a large one to several."""
        bucket_id = pmod(F.hash(self.key), lit(self.number))
        return (
            df.withColumn("_bucket", bucket_id)
            .hint("rebalance", "_bucket")
            .drop("_bucket")
        )


def get_table_metadata(spark: SparkSession, table: str) -> dict:
    """Return a table's catalog metadata, such as its ``type`` and ``location``."""
    return json.loads(spark.sql(f"DESCRIBE EXTENDED {table} AS JSON").collect()[0][0])


def get_bucket_spec(metadata: dict) -> BucketSpec | None:
    """Return the bucket spec from ``get_table_metadata`` output, or ``None`` unless bucketed by one key."""
    bucket_cols = metadata.get("bucket_columns", [])
    return (
        BucketSpec(bucket_cols[0], int(metadata["num_buckets"]))
        if len(bucket_cols) == 1
        else None
    )


@dataclass(frozen=True)
class BucketedRows:
    """A bucketed scan (``by_bucket``) and a regular file scan (``by_split``) of the same table files."""

    by_bucket: DataFrame
    by_split: DataFrame
    buckets: BucketSpec

    @classmethod
    def of(cls, spark: SparkSession, table: str) -> "BucketedRows | None":
        """Read a catalog table, or return ``None`` if it is not bucketed by a single key."""
        metadata = get_table_metadata(spark, table)
        if not (bucket_spec := get_bucket_spec(metadata)):
            return None
        # The session may have cached an earlier load's location, and both scans must read the same files.
        spark.catalog.refreshTable(table)
        df = spark.table(table)
        return cls(
            df, spark.read.schema(df.schema).parquet(metadata["location"]), bucket_spec
        )

    @classmethod
    def stored(cls, df: DataFrame, bucket_spec: BucketSpec) -> "BucketedRows":
        """Materialize a DataFrame as bucketed files for repeated joins, kept until the process exits.

        Bucketing requires a catalog table, but the DataFrame stays bucketed after the table is dropped.
        """
        spark, table, (key, num_buckets) = (
            df.sparkSession,
            f"scratch_{uuid.uuid4().hex}",
            bucket_spec,
        )
        writer = bucket_spec.arrange(df).write.bucketBy(num_buckets, key).sortBy(key)
        writer.saveAsTable(
            table, format="parquet", path=str(new_scratch_location(spark))
        )
        try:
            return cls.of(spark, table)
        finally:
            spark.sql(f"DROP TABLE {table}")

    def narrowed(self, transform: Callable[[DataFrame], DataFrame]) -> "BucketedRows":
        """Apply a filter, or a projection that keeps the bucket key, to both scans."""
        return replace(
            self, by_bucket=transform(self.by_bucket), by_split=transform(self.by_split)
        )

    def enrich(self, lookup: Lookup) -> DataFrame:
        """Join a lookup like ``lookups.enrich``, without shuffling these rows if joined on the bucket key.

        The lookup table also avoids a shuffle if it has the same bucket spec.
        """
        if list(lookup.on) != [self.buckets.key] or fits_broadcast(lookup.table):
            return enrich(self.by_split, lookup)
        bucket_lookup = replace(lookup, copies=1, tasks=None)
        hot_keys = self._hot_keys
        if not hot_keys:
            return enrich(self.by_bucket, bucket_lookup)
        key = col(self.buckets.key)
        non_null_hot_keys = [value for value in hot_keys if value is not None]
        # Use individual comparisons so Parquet can check them against row group min/max statistics.
        is_cold = reduce(
            and_, (key != value for value in non_null_hot_keys), key.isNotNull()
        )
        is_hot = key.isNull() | key.isin(non_null_hot_keys)
        broadcast_lookup = replace(
            bucket_lookup, table=broadcast(lookup.table.filter(is_hot))
        )
        cold_joined = enrich(self.by_bucket.filter(is_cold), bucket_lookup)
        return cold_joined.union(enrich(self.by_split.filter(is_hot), broadcast_lookup))

    @cached_property
    def _hot_keys(self) -> list:
        """Up to ``HOT_KEYS_TRACKED`` keys whose estimated row count exceeds the average bucket size."""
        sketch = call_function(
            "approx_top_k", col(self.buckets.key), lit(HOT_KEYS_TRACKED)
        )
        total_rows, top_keys = self.by_split.agg(F.count("*"), sketch).first()
        return [
            value
            for value, count in top_keys
            if count * self.buckets.number > total_rows
        ]
