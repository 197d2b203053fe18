"""Test that streaming output is independent of arrival order, batch boundaries and restarts."""

import os
import random
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.plans.catalogue import duckdb_sql as catalogue_sql
from tallyhouse.plans.catalogue.streams import live_rejects, live_shows, stream_titles
from tallyhouse.plans.finance import duckdb_sql as finance_sql
from tallyhouse.plans.finance.corrections import compact_table
from tallyhouse.plans.finance.loads import FinanceWarehouse
from tallyhouse.plans.finance.streams import stream_daily_totals, totals_table
from tallyhouse.plans.staff import duckdb_sql as staff_sql
from tallyhouse.plans.staff.upkeep import propagate_new_staff
from tallyhouse.plans.toll import duckdb_sql as toll_sql
from tallyhouse.plans.toll.jobs import deliver_tolls, stream_tolls
from tallyhouse.plans.toll.streams import (
    open_hourly_table,
    open_passage_table,
    read_rejects,
    read_traffic,
)
from tallyhouse.plans.toll.trips import read_trips
from tallyhouse.sources.datasets import read_table, table_path
from tallyhouse.sources.filesystem import Location
from tallyhouse.sources.jdbc import JdbcTable
from tallyhouse.streaming.sources import decode_records
from tests.awkward_tables import title
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    run_duckdb_query,
    make_df,
    get_parquet_mtimes,
    collect_rows,
    stopping_at,
    write_parquet,
    write_tables,
)


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")


@pytest.fixture
def feed(sample_dir, tmp_path):
    """Feed a table to a job in three randomly ordered batches, restarting the job for each.

    By default, the second run crashes once after writing to its table but before recording the commit.
    """

    def run_batches(table, start_stream, interrupt=True):
        arrow_table = pq.read_table(table_path(sample_dir, table))
        shuffled_indices = random.Random(6).sample(
            range(len(arrow_table)), len(arrow_table)
        )
        source = tmp_path / "source"
        source.mkdir()
        for batch_no in range(3):
            pq.write_table(
                arrow_table.take(shuffled_indices[batch_no::3]),
                source / f"{batch_no}.parquet",
            )
            if interrupt and batch_no == 1:
                with stopping_at(Location, "touch", 2), pytest.raises(
                    StreamingQueryException
                ):
                    start_stream(str(source)).awaitTermination()
            start_stream(str(source)).awaitTermination()
        start_stream(str(source)).awaitTermination()

    return run_batches


def test_ingest(spark, sample_dir, feed, target):
    feed(
        "toll_messages",
        lambda source: stream_tolls(spark, source, target),
        interrupt=False,
    )
    assert_matches_sql(
        read_traffic(spark, target), sample_dir, toll_sql.TOLL_STREAM_INGEST
    )
    assert_matches_sql(
        read_rejects(spark, target), sample_dir, toll_sql.TOLL_STREAM_REJECTS
    )


def test_shared_table_sink(spark, sample_dir, feed, target):
    feed(
        "toll_messages",
        lambda source: deliver_tolls(spark, source, target, f"{target}-progress"),
    )
    assert_matches_sql(
        spark.read.parquet(target), sample_dir, toll_sql.TOLL_STREAM_INGEST
    )


def test_jdbc_sink(spark, sample_dir, feed, target, database):
    table = JdbcTable(spark, database, "traffic")
    table.replace(
        make_df(spark, [], "message_id BIGINT, vehicle_type STRING, plaza_id BIGINT")
    )
    sink_url = f"{database}#traffic"
    feed(
        "toll_messages",
        lambda source: deliver_tolls(spark, source, sink_url, target),
        False,
    )
    expected_sql = f"SELECT message_id, vehicle_type, plaza_id FROM ({toll_sql.TOLL_STREAM_INGEST})"
    assert_matches_sql(table.read(), sample_dir, expected_sql)


def test_hourly_traffic(spark, sample_dir, feed, target):
    feed("toll_messages", lambda source: stream_tolls(spark, source, target, "hourly"))
    stored_df = open_hourly_table(spark, target).read().drop("month")
    assert_matches_sql(stored_df, sample_dir, toll_sql.TOLL_STREAM_HOURLY_TRAFFIC)


def test_unique_passages(spark, sample_dir, feed, target):
    feed(
        "toll_messages", lambda source: stream_tolls(spark, source, target, "passages")
    )
    stored_df = open_passage_table(spark, target).read().drop("day")
    assert_matches_sql(stored_df, sample_dir, toll_sql.TOLL_STREAM_UNIQUE_PASSAGES)


def test_trips(spark, sample_dir, feed, target):
    feed("toll_messages", lambda source: stream_tolls(spark, source, target, "trips"))
    assert_matches_sql(
        read_trips(spark, target), sample_dir, toll_sql.TOLL_STREAM_VEHICLE_TRIPS
    )


def test_trips_from_many_small_batches_with_late_events(spark, tmp_path, target):
    # Synthetic messages for three vehicles, clustered around midnight on two dates.
    rng = random.Random(7)
    event_times = [
        datetime(2024, 3, rng.choice([2, 3]))
        + timedelta(minutes=10 * rng.randint(-15, 15))
        for _ in range(60)
    ]
    event_times.sort(key=lambda ts: ts + timedelta(days=rng.choice([0, 0, 0, 2])))
    rows = [
        (n, ts, f"{ts.ctime()},{n % 3},car,{n % 4}") for n, ts in enumerate(event_times)
    ]
    for start in range(0, len(rows), 10):
        write_parquet(
            tmp_path / "source" / str(start), rows[start : start + 10], "toll_messages"
        )
        stream_tolls(
            spark, str(tmp_path / "source"), target, "trips"
        ).awaitTermination()
    full_data_dir = write_tables(tmp_path / "all", {"toll_messages": rows})
    assert_matches_sql(
        read_trips(spark, target), full_data_dir, toll_sql.TOLL_STREAM_VEHICLE_TRIPS
    )


def test_late_message_merges_two_trips_across_midnight(spark, tmp_path, target):
    def ingest_batch(file_name, *event_times):
        # Synthetic messages.
        rows = [(0, ts, f"{ts.ctime()},7,car,{ts.minute}") for ts in event_times]
        write_parquet(tmp_path / "source" / file_name, rows, "toll_messages")
        stream_tolls(
            spark, str(tmp_path / "source"), target, "trips"
        ).awaitTermination()
        return read_trips(spark, target)

    before_midnight = datetime(2024, 3, 1, 23, 30)
    midnight = datetime(2024, 3, 2)
    after_midnight = datetime(2024, 3, 2, 0, 30)
    week_later = datetime(2024, 3, 9)
    single_event_trips = [
        (7, ts, ts, 1, 1) for ts in (before_midnight, after_midnight, week_later)
    ]
    assert_rows_equal(
        ingest_batch("first", before_midnight, after_midnight, week_later),
        single_event_trips,
    )
    unaffected_files = os.listdir(f"{target}/trips/end_day=2024-03-09")
    assert_rows_equal(
        ingest_batch("late", midnight),
        [(7, before_midnight, after_midnight, 3, 2), single_event_trips[2]],
    )
    assert os.listdir(f"{target}/trips/end_day=2024-03-09") == unaffected_files
    assert spark.read.parquet(f"{target}/trips").count() == 2

    long_trip_times = [
        datetime(2024, 4, 1) + timedelta(minutes=30 * n) for n in range(200)
    ]
    ingest_batch("long", *long_trip_times[1:])
    assert (7, long_trip_times[0], long_trip_times[-1], 200, 2) in collect_rows(
        ingest_batch("its start", long_trip_times[0])
    )


def test_daily_totals(spark, sample_dir, feed, target):
    FinanceWarehouse(target).load_rates(read_table(spark, sample_dir, "rate_responses"))
    feed(
        "financial_transactions",
        lambda source: stream_daily_totals(spark, source, target),
    )
    stored_df = totals_table(spark, f"{target}/daily_totals").read().drop("year")
    assert_matches_sql(stored_df, sample_dir, finance_sql.TRANSACTIONS_STREAM_DAILY_USD)


def test_show_upserts(spark, sample_dir, feed, target):
    feed("title_records", lambda source: stream_titles(spark, source, target))
    stored_df = live_shows(spark, target).read()
    assert_matches_sql(stored_df, sample_dir, catalogue_sql.CATALOGUE_STREAM_UPSERT)
    _, expected_rejects = run_duckdb_query(sample_dir, catalogue_sql.CATALOGUE_REJECTS)
    assert_rows_equal(live_rejects(spark, target), expected_rejects)


def test_show_upsert_does_not_rewrite_existing_files(spark, tmp_path, target):
    def ingest_record(record_no, show_id):
        record = (record_no, title(show_id, name=f"Record {record_no}"))
        write_parquet(tmp_path / "source" / str(record_no), [record], "title_records")
        stream_titles(spark, str(tmp_path / "source"), target).awaitTermination()
        return set(get_parquet_mtimes(target).items())

    initial_files = ingest_record(1, "s1")
    for record_no in (3, 4, 2):
        assert initial_files < ingest_record(record_no, "s2")
    expected = [("s1", "Record 1"), ("s2", "Record 4")]
    assert_rows_equal(
        live_shows(spark, target).read().select("show_id", "title"), expected
    )
    compact_table(spark, f"{target}/live_shows", "show_id", "record_no")
    assert_rows_equal(
        spark.read.parquet(f"{target}/live_shows").select("show_id", "title"), expected
    )


def test_insert_propagation(spark, sample_dir, feed, target):
    checkpoint_dir = f"{target}-progress"
    feed(
        "employees",
        lambda source: propagate_new_staff(spark, source, target, checkpoint_dir),
    )
    stubs_df = spark.read.parquet(target)
    assert_matches_sql(stubs_df, sample_dir, staff_sql.EMPLOYEE_INSERT_PROPAGATION)


def test_running_stream_picks_up_new_files(spark, tmp_path, target):
    source = tmp_path / "source"
    write_parquet(source / "first", [(1, "A", "B")], "employees")
    query = propagate_new_staff(
        spark, str(source), target, f"{target}-progress", "1 second"
    )
    try:
        query.processAllAvailable()
        write_parquet(tmp_path / "second", [(2, "C", "D")], "employees")
        os.link(tmp_path / "second", source / "second")
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(spark.read.parquet(target).select("employee_id"), [(1,), (2,)])


def test_kafka_records_decode_to_messages_with_distinct_ids(spark):
    records = [(0, 5, None, "é".encode()), (1, 5, None, b"\xff"), (1, 6, None, None)]
    records_df = make_df(
        spark,
        records,
        "partition INT, offset BIGINT, timestamp TIMESTAMP, value BINARY",
    )
    messages = collect_rows(
        decode_records(records_df).select("message_id", "message_text")
    )
    assert messages == [
        (5, "é"),
        (2**48 + 5, "\N{REPLACEMENT CHARACTER}"),
        (2**48 + 6, None),
    ]


@pytest.mark.parametrize("batch_bytes, batches", [(1, 2), (10**6, 1)])
def test_backlog_is_split_into_batches_without_changing_rejects(
    spark, tmp_path, target, batch_bytes, batches
):
    for first_record_no in (3, 1):
        records = [
            (first_record_no, "show_id,type"),
            (first_record_no + 1, title("s1")),
        ]
        write_parquet(
            tmp_path / "source" / str(first_record_no), records, "title_records"
        )
    stream_titles(
        spark, str(tmp_path / "source"), target, None, batch_bytes
    ).awaitTermination()
    assert len(Location(spark, f"{target}/progress/commits").names()) == batches
    assert_rows_equal(live_rejects(spark, target).select("record_no"), [(3,)])


def test_ingest_is_exactly_once_after_mid_batch_failure(
    spark, sample_dir, tmp_path, target
):
    arrow_table = pq.read_table(table_path(sample_dir, "toll_messages"))
    source = tmp_path / "source"
    source.mkdir()
    pq.write_table(arrow_table[100:], source / "whole")
    # A deliberately corrupted file fails the batch, possibly after other tasks have written output.
    pq.write_table(arrow_table[:100], source / "damaged")
    original_bytes = (source / "damaged").read_bytes()
    (source / "damaged").write_bytes(bytes(len(original_bytes)))
    with pytest.raises(StreamingQueryException):
        stream_tolls(spark, str(source), target).awaitTermination()
    (source / "damaged").write_bytes(original_bytes)
    stream_tolls(spark, str(source), target).awaitTermination()
    assert_matches_sql(
        read_traffic(spark, target), sample_dir, toll_sql.TOLL_STREAM_INGEST
    )
