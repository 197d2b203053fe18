"""Tables updated incrementally from the toll message stream, with no cutoff for late data."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, to_date, trunc, when
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.dates import hour_start
from tallyhouse.plans.toll.messages import (
    PASSAGE_COLUMNS,
    parse_messages,
    get_valid_passages,
)
from tallyhouse.sources.datasets import SCHEMAS
from tallyhouse.sources.tables import ParquetTable
from tallyhouse.streaming.sinks import (
    StreamConfig,
    upsert_batch_totals,
    append_unseen,
    for_each_batch,
    write_partitioned_stream,
)

PASSAGE_SCHEMA = (
    "passed_at TIMESTAMP_NTZ, vehicle_id BIGINT, vehicle_type STRING, plaza_id BIGINT"
)
HOURLY_SCHEMA = """
    hour_start TIMESTAMP_NTZ, plaza_id BIGINT, vehicle_type STRING, passages BIGINT,
    late_passages BIGINT, month DATE"""
_INGESTED_SCHEMA = (
    f"{SCHEMAS['toll_messages']}, {PASSAGE_SCHEMA}, reason STRING, outcome STRING"
)

# A message is late if it arrives more than this long after the passage.
LATENESS_THRESHOLD = timedelta(minutes=10)


def ingest(messages: DataFrame, folder: str, progress: StreamConfig) -> StreamingQuery:
    """Append each message exactly once to either the traffic table or the rejects table.

    Both are partitions of one sink, so the stream is read once and they are committed together.
    """
    is_rejected = col("reason").isNotNull()
    routed = parse_messages(messages).withColumns(
        {
            "message_text": when(is_rejected, col("message_text")),
            "outcome": when(is_rejected, "rejects").otherwise("traffic"),
        }
    )
    return write_partitioned_stream(routed, "outcome", f"{folder}/messages", progress)


def read_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Read the passages written by ``ingest``, one per valid message."""
    return _read_ingested(spark, folder, "traffic").select(
        "message_id", *PASSAGE_COLUMNS
    )


def read_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Read the messages that ``ingest`` could not parse, with their rejection reasons."""
    rejects = _read_ingested(spark, folder, "rejects")
    return rejects.select("message_id", "received_at", "message_text", "reason")


def _read_ingested(spark: SparkSession, folder: str, outcome: str) -> DataFrame:
    ingested = spark.read.schema(_INGESTED_SCHEMA).parquet(f"{folder}/messages")
    return ingested.filter(col("outcome") == outcome)


def open_hourly_table(spark: SparkSession, folder: str) -> ParquetTable:
    """Open or create the table of passage counts per hour, plaza and vehicle type."""
    table = ParquetTable(
        spark, f"{folder}/hourly_traffic", HOURLY_SCHEMA, partition_by="month"
    )
    return table.create_if_missing()


def keep_hourly_traffic(
    messages: DataFrame, folder: str, progress: StreamConfig
) -> StreamingQuery:
    """Count valid messages by event-time hour and add the counts to the hourly table."""
    table = open_hourly_table(messages.sparkSession, folder)
    keys = ["month", "hour_start", "plaza_id", "vehicle_type"]
    passed_at = col("passed_at")
    passages = get_valid_passages(messages).select(
        trunc(passed_at, "month").alias("month"),
        hour_start(passed_at).alias("hour_start"),
        "plaza_id",
        "vehicle_type",
        (col("received_at") > passed_at + lit(LATENESS_THRESHOLD)).alias("late"),
    )

    def process_batch(batch: DataFrame, change_id: str) -> None:
        counts = batch.groupBy(*keys).agg(
            count("*").alias("passages"), count_if("late").alias("late_passages")
        )
        upsert_batch_totals(table, counts, keys, change_id)

    return for_each_batch(passages, process_batch, progress)


def open_passage_table(spark: SparkSession, folder: str) -> ParquetTable:
    """Open or create the table of deduplicated passages."""
    schema = f"{PASSAGE_SCHEMA}, day DATE"
    return ParquetTable(
        spark, f"{folder}/passages", schema, partition_by="day"
    ).create_if_missing()


def keep_unique_passages(
    messages: DataFrame, folder: str, progress: StreamConfig
) -> StreamingQuery:
    """Append new passages, dropping duplicates no matter how late they arrive.

    Duplicates share a ``day`` partition, so each batch is checked only against its own days.
    """
    table = open_passage_table(messages.sparkSession, folder)
    passages = get_valid_passages(messages).select(
        *PASSAGE_COLUMNS, to_date("passed_at").alias("day")
    )
    return for_each_batch(passages, partial(append_unseen, table), progress)
