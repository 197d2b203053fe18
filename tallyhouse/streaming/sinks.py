"""Streaming sinks that restart without losing or duplicating rows.

These jobs must not drop late data, which rules out watermarks, and without a watermark Spark's
state store grows without bound. The target table holds the state instead: each micro-batch is merged
into the affected partitions or stored as a delta, under a change ID that makes replays idempotent.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyhouse.operators.changes import merge_totals, find_new_rows
from tallyhouse.sources.tables import ParquetTable, Table
from tallyhouse.sources.workspace import materialized


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint and trigger settings for a streaming query.

    Attributes:
        folder: the stream's checkpoint location, on shared storage.
        every: a trigger interval such as ``"30 seconds"``. If unset, the query processes all
            available data and then stops, which suits scheduled runs.
    """

    folder: str
    every: str | None = None

    def writer(self, df: DataFrame) -> DataStreamWriter:
        """Return a stream writer for ``df`` with this checkpoint location and trigger."""
        writer = df.writeStream.option("checkpointLocation", self.folder)
        if self.every:
            return writer.trigger(processingTime=self.every)
        return writer.trigger(availableNow=True)


def write_partitioned_stream(
    df: DataFrame, partition_by: str, path: str, config: StreamConfig
) -> StreamingQuery:
    """Append to Parquet partitioned by ``partition_by``, with one atomic commit per micro-batch.

    Read the output from the root ``path``, whose commit log hides uncommitted files.
    """
    return config.writer(df).partitionBy(partition_by).start(path, format="parquet")


def for_each_batch(
    df: DataFrame, process_batch: Callable[[DataFrame, str], None], config: StreamConfig
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch and a unique ID that is stable across replays."""

    def process_with_change_id(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        process_batch(batch, f"{query_id}-{batch_id}")

    return config.writer(df).foreachBatch(process_with_change_id).start()


def append_to_table(
    df: DataFrame, table: Table, config: StreamConfig
) -> StreamingQuery:
    """Append to a Parquet or database table shared with other jobs. Missing columns are null."""
    return for_each_batch(df, table.append, config)


def upsert_batch_totals(
    table: ParquetTable, totals_df: DataFrame, keys: Sequence[str], change_id: str
) -> None:
    """Add a batch's totals to the existing totals. The keys must include the partition column."""
    with materialized(totals_df) as incoming_df:
        partition_filter = table.partitions_of(incoming_df)
        table.rewrite_partitions(
            lambda existing_df: merge_totals(
                existing_df.filter(partition_filter), incoming_df, keys
            ),
            change_id,
        )


def append_unseen(table: ParquetTable, batch: DataFrame, change_id: str) -> None:
    """Deduplicate a batch and append the rows that are not already in their target partition."""
    with materialized(batch) as incoming_df:
        partition_filter = table.partitions_of(incoming_df)
        table.extend(
            lambda existing_df: find_new_rows(
                existing_df.filter(partition_filter), incoming_df
            ),
            change_id,
        )
