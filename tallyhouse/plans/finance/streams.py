"""Streaming aggregation of transactions into daily USD totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import year
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.lookups import Lookup
from tallyhouse.plans.finance.rates import daily_rate_lookup
from tallyhouse.plans.finance.reports import daily_totals
from tallyhouse.sources.datasets import SCHEMAS
from tallyhouse.sources.tables import ParquetTable
from tallyhouse.sources.workspace import materialize
from tallyhouse.streaming.sinks import StreamConfig, upsert_batch_totals, for_each_batch
from tallyhouse.streaming.sources import BATCH_BYTES, stream_parquet

TOTALS_SCHEMA = """
    transaction_date DATE, currency STRING, transactions BIGINT, defaulted BIGINT,
    total_amount DECIMAL(20,2), total_usd DOUBLE, year INT"""


def totals_table(spark: SparkSession, path: str) -> ParquetTable:
    """Open or create the totals table, partitioned by year as each has only a few thousand rows."""
    return ParquetTable(
        spark, path, TOTALS_SCHEMA, partition_by="year"
    ).create_if_missing()


def keep_daily_totals(
    transactions: DataFrame,
    rate_lookup: Lookup,
    table: ParquetTable,
    stream_config: StreamConfig,
) -> StreamingQuery:
    """Upsert each micro-batch into the daily totals, with no cutoff for late-arriving data."""

    def upsert_batch(batch: DataFrame, change_id: str) -> None:
        totals = daily_totals(batch, rate_lookup).withColumn(
            "year", year("transaction_date")
        )
        upsert_batch_totals(
            table, totals, ["year", "transaction_date", "currency"], change_id
        )

    amounts = transactions.select("transaction_date", "currency", "amount")
    return for_each_batch(amounts, upsert_batch, stream_config)


def stream_daily_totals(
    spark: SparkSession,
    source: str,
    target: str,
    every: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> StreamingQuery:
    """Stream transactions into the warehouse's daily USD totals, using the rates loaded at startup.

    Args:
        source: the Parquet folder to which transactions are appended.
        target: the financial warehouse's folder.
        every: the trigger interval, e.g. "30 seconds"; by default, the stream runs once.
        batch_bytes: the approximate input size of each micro-batch when processing a backlog.
    """
    # Snapshot the rates, since a refresh would replace their table while the stream is running.
    rate_lookup = daily_rate_lookup(materialize(spark.read.parquet(f"{target}/rates")))
    transactions = stream_parquet(
        spark, source, SCHEMAS["financial_transactions"], batch_bytes
    )
    table = totals_table(spark, f"{target}/daily_totals")
    return keep_daily_totals(
        transactions, rate_lookup, table, StreamConfig(f"{target}/progress", every)
    )
