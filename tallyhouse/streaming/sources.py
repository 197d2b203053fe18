"""Streaming sources for table rows and text messages.

Message streams have the columns ``message_id``, ``received_at`` and ``message_text``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8, shiftleft

from tallyhouse.sources.datasets import SCHEMAS, table_path
from tallyhouse.sources.filesystem import Location
from tallyhouse.sources.pending import require_compacted

# Number of low bits in a message ID that hold the Kafka offset. The high bits hold the partition.
OFFSET_BITS = 48

# Approximate micro-batch size when processing a backlog, so a failure replays only one batch.
BATCH_BYTES = 8 * 2**30

# Estimated message size, needed because the Kafka source limits micro-batches by message count.
MESSAGE_BYTES = 64


def stream_parquet(
    spark: SparkSession, path: str, schema: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream a Parquet file, or the files in a folder as they arrive.

    Each micro-batch reads whole files up to ``batch_bytes``, but always at least one file.

    Raises:
        ValueError: if the table has pending corrections, which a stream would miss.
    """
    if not Location(spark, path).exists():
        raise FileNotFoundError(path)
    require_compacted(spark, path)
    # The file source accepts a folder or a glob, but not a file path. A glob covers both cases.
    path = path.rstrip("/")
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream an input table using its declared schema."""
    return stream_parquet(spark, table_path(data_dir, name), SCHEMAS[name])


def stream_messages(
    spark: SparkSession, source: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream messages from ``kafka://<servers>/<topic>`` or from a Parquet folder."""
    if source.startswith("kafka://"):
        servers, _, topic = source.removeprefix("kafka://").partition("/")
        max_offsets = max(batch_bytes // MESSAGE_BYTES, 1)
        return stream_topic(spark, servers, topic, maxOffsetsPerTrigger=max_offsets)
    return stream_parquet(spark, source, SCHEMAS["toll_messages"], batch_bytes)


def stream_topic(
    spark: SparkSession, servers: str, topic: str, **options: object
) -> DataFrame:
    """Stream a Kafka topic from the earliest offsets. Requires Spark's Kafka connector package."""
    settings = {
        "kafka.bootstrap.servers": servers,
        "startingOffsets": "earliest",
        **options,
    }
    return decode_records(
        spark.readStream.format("kafka").load(subscribe=topic, **settings)
    )


def decode_records(records: DataFrame) -> DataFrame:
    """Decode Kafka records into messages. Invalid UTF-8 bytes become replacement characters."""
    message_id = shiftleft(col("partition").cast("bigint"), OFFSET_BITS) + col("offset")
    return records.select(
        message_id.alias("message_id"),
        col("timestamp").cast("timestamp_ntz").alias("received_at"),
        make_valid_utf8(col("value").cast("string")).alias("message_text"),
    )
