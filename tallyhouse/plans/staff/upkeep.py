"""Jobs that sync the demographics table with payroll and enforce its retention policy."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.plans.staff.directory import PERSON_COLUMNS
from tallyhouse.sources.datasets import SCHEMAS
from tallyhouse.sources.locations import open_table
from tallyhouse.sources.pending import open_compacted_table
from tallyhouse.sources.tables import Table
from tallyhouse.streaming.sinks import StreamConfig, append_to_table
from tallyhouse.streaming.sources import BATCH_BYTES, stream_parquet

DEMOGRAPHICS_SCHEMA = """
    employee_id BIGINT, first_name STRING, last_name STRING, age INT, gender STRING,
    birth_date DATE"""

RETIREMENT_AGE = 60


@dataclass(frozen=True)
class PurgeReport:
    """The number of rows deleted by a purge."""

    deleted: int


def purge_retired_staff(
    spark: SparkSession, table: str, age_limit: int = RETIREMENT_AGE
) -> PurgeReport:
    """Delete employees aged ``age_limit`` or older. Rows with a null age are kept.

    The purge is idempotent and safe to interrupt. It first compacts any pending corrections into
    the table; beyond that, nothing is rewritten if no rows match.

    Args:
        table: a Parquet directory with an ``age`` column. Partitions with no matches are unchanged.
    """
    return PurgeReport(
        open_compacted_table(spark, table).delete(col("age") >= age_limit)
    )


def propagate_inserts(
    payroll_stream: DataFrame, demographics: Table, progress: StreamConfig
) -> StreamingQuery:
    """Append a stub row (ID and names) to the demographics table for each streamed pay record."""
    return append_to_table(
        payroll_stream.select(*PERSON_COLUMNS), demographics, progress
    )


def propagate_new_staff(
    spark: SparkSession,
    source: str,
    table: str,
    progress: str,
    every: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> StreamingQuery:
    """Stream pay records from a directory and append a demographics stub row for each.

    Args:
        source: the Parquet directory that receives new pay records.
        table: the demographics table, as a Parquet directory or ``<jdbc url>#<table>``.
        progress: the stream's checkpoint directory.
        every: the trigger interval, e.g. "30 seconds"; by default, the stream runs once.
        batch_bytes: the approximate number of backlog bytes to process per micro-batch.
    """
    payroll_stream = stream_parquet(spark, source, SCHEMAS["employees"], batch_bytes)
    demographics = open_table(spark, table, DEMOGRAPHICS_SCHEMA)
    return propagate_inserts(
        payroll_stream, demographics, StreamConfig(progress, every)
    )
