"""Sessionize each vehicle's passages into trips. A gap of more than 30 minutes starts a new trip."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    col,
    collect_set,
    count,
    date_diff,
    explode,
    flatten,
    lit,
    sequence,
    size,
    to_date,
)
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.lookups import Lookup, enrich
from tallyhouse.operators.routing import split_rows, union_by_name
from tallyhouse.operators.sessions import session_time_bucket, with_session
from tallyhouse.plans.toll.messages import get_valid_passages
from tallyhouse.sources.tables import ParquetTable
from tallyhouse.sources.workspace import materialized
from tallyhouse.streaming.sinks import StreamConfig, for_each_batch

SESSION_GAP = timedelta(minutes=30)

# Trips store their distinct plaza IDs for later merges. The road network bounds the array's size.
TRIPS_SCHEMA = """
    vehicle_id BIGINT, trip_start TIMESTAMP_NTZ, trip_end TIMESTAMP_NTZ, passages BIGINT,
    plaza_ids ARRAY<BIGINT>, end_day DATE"""


def open_trip_table(spark: SparkSession, folder: str) -> ParquetTable:
    """Open or create the trips table, partitioned by ``end_day``."""
    return ParquetTable(
        spark, f"{folder}/trips", TRIPS_SCHEMA, "end_day"
    ).create_if_missing()


def read_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Read all trips, including open ones, with their passage and distinct plaza counts."""
    plaza_count = size("plaza_ids").cast("bigint").alias("plazas")
    trips = open_trip_table(spark, folder).read()
    return trips.select("vehicle_id", "trip_start", "trip_end", "passages", plaza_count)


def keep_trips(
    messages: DataFrame,
    folder: str,
    progress: StreamConfig,
    pause: timedelta = SESSION_GAP,
) -> StreamingQuery:
    """Merge each valid message into its vehicle's trips. A late message can merge two trips."""
    table = open_trip_table(messages.sparkSession, folder)
    # Records the maximum number of day boundaries crossed by a trip in each batch.
    spans_table = ParquetTable(
        messages.sparkSession, f"{folder}/trip_spans", "days INT"
    )

    def process_batch(batch: DataFrame, change_id: str) -> None:
        table.recover()
        with materialized(_build_partial_trips(batch, pause)) as partial_trips:
            end_days = _get_candidate_end_days(
                partial_trips, pause, spans_table.highest("days") or 0
            )
            candidates, unaffected = _split_merge_candidates(
                table.read().filter(table.partitions_of(end_days)), partial_trips, pause
            )
            with materialized(_merged(candidates, partial_trips, pause)) as merged:
                max_trip_days = F.max(
                    date_diff("end_day", to_date("trip_start"))
                ).alias("days")
                spans_table.append(merged.agg(max_trip_days), change_id)
                _overwrite_changed_partitions(table, merged, unaffected, change_id)

    passages = get_valid_passages(messages).select(
        "vehicle_id", "passed_at", "plaza_id"
    )
    return for_each_batch(passages, process_batch, progress)


def _build_partial_trips(passages: DataFrame, pause: timedelta) -> DataFrame:
    """Pre-aggregate passages into partial trips, at most a few per vehicle and hour."""
    time_buckets = passages.groupBy(
        "vehicle_id", session_time_bucket(col("passed_at"), pause).alias("slot")
    )
    return time_buckets.agg(
        F.min("passed_at").alias("trip_start"),
        F.max("passed_at").alias("trip_end"),
        count("*").alias("passages"),
        collect_set("plaza_id").alias("plaza_ids"),
    ).drop("slot")


def _get_candidate_end_days(
    partial_trips: DataFrame, pause: timedelta, max_trip_days: int
) -> DataFrame:
    """Return the ``end_day`` partitions that may hold a trip within ``pause`` of a partial trip."""
    first_day = to_date(col("trip_start") - lit(pause))
    last_day = to_date(col("trip_end") + lit(pause)) + max_trip_days
    return partial_trips.select(explode(sequence(first_day, last_day)).alias("end_day"))


def _split_merge_candidates(
    existing_trips: DataFrame, partial_trips: DataFrame, pause: timedelta
) -> tuple[DataFrame, DataFrame]:
    """Split existing trips into those that may merge with a partial trip and those unaffected."""
    earliest = F.min("trip_start") - lit(pause)
    latest = F.max("trip_end") + lit(pause)
    time_bounds = partial_trips.groupBy("vehicle_id").agg(
        earliest.alias("earliest"), latest.alias("latest")
    )
    is_candidate = (col("trip_end") >= col("earliest")) & (
        col("trip_start") <= col("latest")
    )
    # The session gap limits the number of trips per vehicle, so the join needs no salting.
    with_bounds = enrich(existing_trips, Lookup(time_bounds, ["vehicle_id"], copies=1))
    splits = split_rows(with_bounds, {"near": is_candidate}, default="apart")
    return splits["near"], splits["apart"]


def _merged(
    existing_trips: DataFrame, partial_trips: DataFrame, pause: timedelta
) -> DataFrame:
    """Merge existing and partial trips, recording their previous partitions in ``former_days``."""
    combined = union_by_name([existing_trips, partial_trips])
    sessionized = with_session(combined, "vehicle_id", "trip_start", "trip_end", pause)
    return sessionized.groupBy("vehicle_id", "session").agg(
        F.min("trip_start").alias("trip_start"),
        F.max("trip_end").alias("trip_end"),
        F.sum("passages").alias("passages"),
        array_distinct(flatten(collect_set("plaza_ids"))).alias("plaza_ids"),
        to_date(F.max("trip_end")).alias("end_day"),
        collect_set("end_day").alias("former_days"),
        bool_or(col("end_day").isNull()).alias("has_new_leg"),
    )


def _overwrite_changed_partitions(
    table: ParquetTable, merged: DataFrame, unaffected: DataFrame, change_id: str
) -> None:
    """Overwrite the ``end_day`` partitions in which a trip is inserted, updated or deleted."""
    changed = merged.filter("has_new_leg")
    previous_days = changed.select(explode("former_days").alias("end_day"))
    partition_filter = table.partitions_of(
        previous_days.union(changed.select("end_day"))
    )
    output_rows = union_by_name([merged, unaffected]).filter(partition_filter)
    table.rewrite_partitions(lambda _: output_rows, change_id, emptied=previous_days)
