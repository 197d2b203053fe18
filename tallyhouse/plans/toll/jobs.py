"""Entry points that start the toll streaming jobs from a Kafka or Parquet source."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.plans.toll import streams, trips
from tallyhouse.plans.toll.messages import get_valid_passages
from tallyhouse.sources.locations import open_table
from tallyhouse.streaming.sinks import StreamConfig, append_to_table
from tallyhouse.streaming.sources import BATCH_BYTES, stream_messages

STREAMS = {
    "traffic": streams.ingest,
    "hourly": streams.keep_hourly_traffic,
    "passages": streams.keep_unique_passages,
    "trips": trips.keep_trips,
}


def stream_tolls(
    spark: SparkSession,
    source: str,
    target: str,
    table: str = "traffic",
    every: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> StreamingQuery:
    """Incrementally update one of the toll tables from the message stream.

    Args:
        source: ``kafka://<servers>/<topic>``, or a Parquet folder to which messages are appended.
        target: the root folder for the toll tables and their checkpoints.
        table: ``traffic`` (with its rejects), ``hourly``, ``passages`` or ``trips``.
        every: the trigger interval, e.g. "30 seconds". By default, process available data and stop.
        batch_bytes: the approximate size limit of a micro-batch, in bytes.
    """
    if table not in STREAMS:
        raise ValueError(f"table must be one of {', '.join(STREAMS)}")
    stream_config = StreamConfig(f"{target}/progress/{table}", every)
    return STREAMS[table](
        stream_messages(spark, source, batch_bytes), target, stream_config
    )


def deliver_tolls(
    spark: SparkSession,
    source: str,
    table: str,
    progress: str,
    every: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> StreamingQuery:
    """Append every valid toll message exactly once to a table for downstream consumers.

    Args:
        source: ``kafka://<servers>/<topic>``, or a Parquet folder to which messages are appended.
        table: ``<jdbc url>#<table>``, or a Parquet folder.
        progress: the stream's checkpoint folder.
        every: the trigger interval, e.g. "30 seconds". By default, process available data and stop.
        batch_bytes: the approximate size limit of a micro-batch, in bytes.
    """
    target = open_table(spark, table, f"message_id BIGINT, {streams.PASSAGE_SCHEMA}")
    passages = get_valid_passages(stream_messages(spark, source, batch_bytes))
    return append_to_table(passages, target, StreamConfig(progress, every))
