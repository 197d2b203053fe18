"""Helpers to run expensive text parsing once per row and in parallel across all cores."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct

from tallyhouse.operators.lookups import estimated_bytes

# Amount of compressed text that justifies a separate task.
MIN_BYTES_PER_TASK = 256 * 1024

# At this size per core, an input has enough splits to use the whole cluster without repartitioning.
BYTES_PER_CORE = 16 * 1024 * 1024


def with_parsed(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, ensuring that they are evaluated only once per row.

    Predicate pushdown inlines a column's expression into the filter, repeating the parse for every
    reference. Spark cannot push the filter through a generator, so this explodes a one-element array.
    """
    parsed = df.withColumns(columns)
    passthrough_cols = [name for name in df.columns if name not in columns]
    return parsed.select(*passthrough_cols, inline(array(struct(*columns))))


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small table of long strings by a unique key; return other tables unchanged.

    A scan cannot split a Parquet row group, so a few small files would use only a few cores.
    """
    size_bytes = estimated_bytes(df)
    cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(cores, math.ceil(size_bytes / MIN_BYTES_PER_TASK))
    if (
        num_partitions < 2
        or size_bytes >= cores * BYTES_PER_CORE
        or 2 * len(df.inputFiles()) > num_partitions
    ):
        return df
    return df.repartition(num_partitions, key)
