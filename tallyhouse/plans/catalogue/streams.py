"""Streaming upserts of title records into a shows table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.plans.catalogue.records import (
    latest_shows,
    validate_records,
    drop_header,
)
from tallyhouse.plans.catalogue.store import REJECTS_SCHEMA, SHOWS_SCHEMA
from tallyhouse.session import run_concurrently
from tallyhouse.sources.datasets import SCHEMAS
from tallyhouse.sources.keyed import KeyedTable
from tallyhouse.sources.tables import ParquetTable
from tallyhouse.streaming.sinks import StreamConfig, for_each_batch
from tallyhouse.streaming.sources import BATCH_BYTES, stream_parquet


def live_shows(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the shows table. Each batch is a delta, so write cost is independent of table size."""
    base = ParquetTable(spark, f"{folder}/live_shows", SHOWS_SCHEMA)
    return KeyedTable(base, "show_id", sequence="record_no")


def live_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return the records that the stream has rejected so far.

    A micro-batch cannot tell whether it contains the export's first record, so the header is
    quarantined like any other reject and only filtered out here, on read.
    """
    return drop_header(
        _quarantine_table(spark, folder).read(),
        _batch_starts_table(spark, folder).read(),
    )


def _quarantine_table(spark: SparkSession, folder: str) -> ParquetTable:
    return ParquetTable(
        spark, f"{folder}/live_rejects", REJECTS_SCHEMA
    ).create_if_missing()


def _batch_starts_table(spark: SparkSession, folder: str) -> ParquetTable:
    return ParquetTable(
        spark, f"{folder}/batch_starts", "record_no BIGINT"
    ).create_if_missing()


def upsert_shows(
    records: DataFrame, folder: str, config: StreamConfig
) -> StreamingQuery:
    """Upsert streamed shows, keeping the highest ``record_no`` regardless of arrival order."""
    spark = records.sparkSession
    shows = live_shows(spark, folder)
    quarantine = _quarantine_table(spark, folder)

    def process_batch(batch: DataFrame, change_id: str) -> None:
        accepted, rejected = validate_records(batch, whole_export=False)
        latest = latest_shows(accepted)
        batch_start = batch.selectExpr("min(record_no) AS record_no")
        run_concurrently(
            spark,
            lambda: shows.upsert(latest, change_id),
            lambda: quarantine.append(rejected, change_id),
            lambda: _batch_starts_table(spark, folder).append(batch_start, change_id),
        )

    return for_each_batch(records, process_batch, config)


def stream_titles(
    spark: SparkSession,
    source: str,
    target: str,
    every: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> StreamingQuery:
    """Stream title records from a folder and upsert them into a shows table.

    Args:
        source: the Parquet folder to which ``record_no`` and ``raw_record`` rows are added.
        target: the folder for the shows, the rejects and the stream's checkpoint.
        every: the trigger interval, such as "30 seconds"; by default, the stream runs once.
        batch_bytes: the approximate number of input bytes per micro-batch.
    """
    records = stream_parquet(spark, source, SCHEMAS["title_records"], batch_bytes)
    return upsert_shows(records, target, StreamConfig(f"{target}/progress", every))
