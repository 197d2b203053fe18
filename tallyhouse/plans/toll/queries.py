"""Toll jobs and reports over a folder containing ``toll_lines`` and ``toll_messages``.

Streaming jobs process all available messages, write their table to a new folder, and stop.
"""

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.routing import union_with_label
from tallyhouse.plans.toll import daily, deliveries, messages, streams, travel, trips
from tallyhouse.sources.datasets import read_table
from tallyhouse.sources.workspace import new_shared_path
from tallyhouse.streaming.sinks import StreamConfig
from tallyhouse.streaming.sources import stream_table


def toll_files_consolidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate every delivery's three files into CSV, and return the rows."""
    lines = read_table(spark, data_dir, "toll_lines")
    return deliveries.write_consolidated(lines, new_shared_path(spark, "toll"))


def toll_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill earlier toll deliveries, load the latest day, and return counts per delivery."""
    lines = read_table(spark, data_dir, "toll_lines")
    output = new_shared_path(spark, "toll")
    latest_date = (
        daily.get_delivery_dates(lines).agg(F.max("delivery_date")).first()[0]
        or date.max
    )
    reports = {
        "backfill": daily.load_date_range(
            lines, output, last=latest_date - timedelta(days=1)
        ),
        "daily": daily.load_date_range(lines, output, latest_date, latest_date),
    }
    batch_id, delivery_date, *count_columns = reports["daily"].columns
    return union_with_label(reports, "loaded_by").select(
        batch_id, delivery_date, "loaded_by", *count_columns
    )


def toll_file_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line positions where a delivery's files have missing or mismatched row IDs."""
    return deliveries.find_row_id_mismatches(read_table(spark, data_dir, "toll_lines"))


def toll_plaza_payment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily passages and vehicles per plaza, vehicle type and payment code."""
    return deliveries.summarize_plaza_payments(
        read_table(spark, data_dir, "toll_lines")
    )


def approx_frequent_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vehicles with an unusually large share of traffic and their approximate counts."""
    passages = messages.get_valid_passages(read_table(spark, data_dir, "toll_messages"))
    return messages.find_frequent_vehicles(passages)


def toll_plaza_travel_times(
    spark: SparkSession, data_dir: str, max_seconds: int = travel.MAX_LEG_SECONDS
) -> DataFrame:
    """Return traffic counts and travel times in seconds between toll plazas, by hour of day."""
    passages = messages.get_valid_passages(read_table(spark, data_dir, "toll_messages"))
    return travel.compute_travel_times(passages, max_seconds)


def toll_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the message stream, and return the traffic table."""
    return streams.read_traffic(spark, _run_stream_job(spark, data_dir, streams.ingest))


def toll_stream_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the message stream, and return the messages that could not be parsed."""
    return streams.read_rejects(spark, _run_stream_job(spark, data_dir, streams.ingest))


def toll_stream_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the message stream, and return hourly counts per plaza and vehicle type."""
    table = streams.open_hourly_table(
        spark, _run_stream_job(spark, data_dir, streams.keep_hourly_traffic)
    )
    return table.read().drop(table.partition_by)


def toll_stream_unique_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the message stream, and return the passages table."""
    table = streams.open_passage_table(
        spark, _run_stream_job(spark, data_dir, streams.keep_unique_passages)
    )
    return table.read().drop(table.partition_by)


def toll_stream_vehicle_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the message stream, and return the trips table."""
    return trips.read_trips(spark, _run_stream_job(spark, data_dir, trips.keep_trips))


def _run_stream_job(
    spark: SparkSession,
    data_dir: str,
    job: Callable[[DataFrame, str, StreamConfig], StreamingQuery],
) -> str:
    output_dir = new_shared_path(spark, "toll")
    message_stream = stream_table(spark, data_dir, "toll_messages")
    job(
        message_stream, output_dir, StreamConfig(f"{output_dir}/progress")
    ).awaitTermination()
    return output_dir
