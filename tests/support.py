"""Helpers for building test data and comparing results."""

import uuid
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.sources.datasets import SCHEMAS, table_path

# Maps DuckDB type names to their Spark equivalents where they differ.
SPARK_TYPES = {
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
}


def make_arrow_table(rows, schema):
    """Build an Arrow table from tuples or dicts, filling missing columns with null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, rows, schema):
    """Build a DataFrame from rows. ``schema`` is a DDL string or an input table name."""
    return spark.createDataFrame(
        make_arrow_table(rows, schema), SCHEMAS.get(schema, schema)
    )


def write_parquet(path, rows, schema):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)


def write_tables(folder, rows_by_table):
    """Write all input tables to ``folder`` and return its path. Omitted tables are empty."""
    for name in SCHEMAS:
        write_parquet(table_path(str(folder), name), rows_by_table.get(name, []), name)
    return str(folder)


def write_files(folder, contents_by_name, encoding="utf-8"):
    for name, text in contents_by_name.items():
        path = Path(folder, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode(encoding))
    return str(folder)


def collect_rows(result):
    """Collect a DataFrame as a list of tuples."""
    return list(zip(*(column.to_pylist() for column in result.toArrow().columns)))


def run_duckdb_query(data_dir, statement):
    """Query the tables in ``data_dir`` with DuckDB and return Spark-style dtypes and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        result = connection.sql(statement)
        types = (
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        )
        return list(zip(result.columns, types)), result.fetchall()


def _sort_key(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        (i, value) for i, value in enumerate(row) if isinstance(value, float)
    ]


def assert_rows_equal(result, expected):
    """Assert that rows match in any order, with a float tolerance for summation order."""
    actual_rows = sorted(collect_rows(result), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        if row != expected_row:
            assert row == tuple(
                (
                    pytest.approx(value, rel=1e-9, abs=1e-9)
                    if isinstance(value, float)
                    else value
                )
                for value in expected_row
            )
    assert actual_rows[len(expected_rows) :] == expected_rows[len(actual_rows) :] == []


def assert_matches_sql(result, data_dir, statement):
    expected_dtypes, expected_rows = run_duckdb_query(data_dir, statement)
    assert result.dtypes == expected_dtypes
    assert_rows_equal(result, expected_rows)


def get_parquet_mtimes(folder):
    """Map each Parquet file under ``folder`` to its modification time in nanoseconds."""
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("*.parquet")}


@contextmanager
def measured(spark):
    """Collect Spark metrics for a block: ``jobs`` run and rows ``read``, ``written``, ``shuffled``.

    ``task_memory`` is the highest per-stage mean of task peak execution memory, in bytes.
    """
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = Counter()
    sc.setJobGroup(job_group, "measured")
    try:
        yield metrics
    finally:
        sc._jsc.clearJobGroup()
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    job_ids = tracker.getJobIdsForGroup(job_group)
    metrics["jobs"] = len(job_ids)
    for stage_id in {
        stage for job_id in job_ids for stage in tracker.getJobInfo(job_id).stageIds
    }:
        if tracker.getStageInfo(stage_id):
            stage = status_store.lastStageAttempt(stage_id)
            metrics.update(
                written=stage.outputRecords(), shuffled=stage.shuffleWriteRecords()
            )
            metrics.update(read=stage.inputRecords())
            mean_peak_bytes = stage.peakExecutionMemory() // max(stage.numTasks(), 1)
            metrics["task_memory"] = max(metrics["task_memory"], mean_peak_bytes)


def get_physical_plan(result):
    return result._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configuration."""
    original_conf = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


class SimulatedCrash(Exception):
    """Raised to simulate the process being killed."""


@contextmanager
def stopping_at(owner, method, call=1):
    """Patch a method to raise ``SimulatedCrash`` instead of running, from its n-th call onward."""
    original, calls = getattr(owner, method), []

    def inject_crash(*args, **kwargs):
        calls.append(method)
        if len(calls) >= call:
            raise SimulatedCrash(method)
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, method, inject_crash)
        yield
