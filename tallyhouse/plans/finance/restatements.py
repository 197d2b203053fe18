"""Incrementally restate daily totals after transaction corrections, avoiding a full scan.

The old versions of corrected rows are subtracted from the stored totals and the new ones added.
Only counts and decimal sums are stored, so any number of restatements exactly matches a full
recompute. USD amounts are calculated at read time, using the rates available then.
"""

import logging
from dataclasses import dataclass
from hashlib import sha256
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, trunc, when, year

from tallyhouse.operators.aggregates import sum_or_zero
from tallyhouse.operators.lookups import Lookup
from tallyhouse.plans.finance.journal import CHANGE_NO, SIGN, Journal, with_sign
from tallyhouse.plans.finance.rates import daily_rate_lookup
from tallyhouse.plans.finance.reports import convert_daily_totals_to_usd
from tallyhouse.sources.keyed import KeyedTable
from tallyhouse.sources.pending import read_current_rows
from tallyhouse.sources.tables import ParquetTable
from tallyhouse.streaming.sinks import upsert_batch_totals

log = logging.getLogger(__name__)

KEY = "transaction_id"

# ``amounts`` counts non-null amounts, to distinguish a zero sum from a group with only nulls.
_SCHEMA = """
    transaction_date DATE, currency STRING, transactions BIGINT, amounts BIGINT,
    total_amount DECIMAL(20,2), year INT"""
_DAILY_KEYS = ("year", "transaction_date", "currency")


class _Standing(NamedTuple):
    """Checkpoint of the totals: update number, applied change count and source file list hash."""

    update: int
    changes: int
    files: str

    @classmethod
    def named(cls, name: str) -> "_Standing":
        update_no, change_count, files_hash = name.split("-")
        return cls(int(update_no), int(change_count), files_hash)

    @property
    def name(self) -> str:
        return "-".join(map(str, self))


@dataclass(frozen=True)
class RestatedTotals:
    """Incremental totals of ``transactions`` by date and currency, stored in ``folder``."""

    transactions: KeyedTable
    folder: str

    def update(self) -> None:
        """Apply each change since the last update exactly once, even after an interrupted job.

        A full recompute happens only on the first run, after a change with no journal entry, or
        when a sync, purge, reload or compaction has changed the transaction files.
        """
        journal = Journal(self.transactions)
        totals = self._totals
        journal.start()
        self.transactions.base.recover()
        last_checkpoint = max(
            map(_Standing.named, totals.change_ids()), default=_Standing(0, 0, "")
        )
        change_ids = self.transactions.change_ids()
        checkpoint = _Standing(
            last_checkpoint.update + 1, len(change_ids), self._files()
        )
        pending_ids = change_ids[last_checkpoint.changes :]
        if checkpoint.files != last_checkpoint.files or not set(pending_ids) <= set(
            journal.changes()
        ):
            log.info("counting all of %s", self.transactions.base.path)
            totals.rewrite(
                lambda _: _net_daily_totals(with_sign(self.transactions.read(), 1)),
                checkpoint.name,
            )
        elif pending_ids:
            log.info("restating %s by %d changes", self.folder, len(pending_ids))
            upsert_batch_totals(
                totals,
                _net_daily_totals(journal.read(pending_ids)),
                _DAILY_KEYS,
                checkpoint.name,
            )

    def read(self, rate_lookup: Lookup) -> DataFrame:
        """Return the totals as of the last update, in the same format as ``daily_totals``."""
        totals = self._totals.read().filter(col("transactions") > 0)
        total_amount = when(col("amounts") > 0, col("total_amount"))
        return convert_daily_totals_to_usd(
            totals.withColumn("total_amount", total_amount), rate_lookup
        )

    @property
    def _totals(self) -> ParquetTable:
        return ParquetTable(
            self.transactions.base.spark, self.folder, _SCHEMA, partition_by="year"
        )

    def _files(self) -> str:
        file_paths = sorted(self.transactions.base.read().inputFiles())
        return sha256("\n".join(file_paths).encode()).hexdigest()


def correction_effects(transactions: KeyedTable) -> DataFrame:
    """Return each journalled change's net transaction count and amount by month and currency.

    Groups with no net change are omitted.
    """
    journal = Journal(transactions)
    signed_rows = journal.read(journal.changes())
    grouped = signed_rows.groupBy(
        col(CHANGE_NO).alias("change_no"),
        trunc("transaction_date", "month").alias("month_start"),
        "currency",
    )
    net_amount = sum_or_zero(col(SIGN) * col("amount")).cast("decimal(20,2)")
    deltas = grouped.agg(
        F.sum(SIGN).alias("net_transactions"), net_amount.alias("net_amount")
    )
    return deltas.filter("net_transactions != 0 OR net_amount != 0")


def restate_daily_totals(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Apply transaction corrections to the warehouse's daily totals.

    The first run aggregates all rows and starts the table's journal, which later runs read instead.

    Args:
        source: the Parquet folder of transactions that ``apply-change`` corrects.
        target: the financial warehouse's folder, with its rates loaded.
    """
    totals = RestatedTotals(_open_table(spark, source), f"{target}/restated_totals")
    totals.update()
    return totals.read(daily_rate_lookup(read_current_rows(spark, f"{target}/rates")))


def audit_corrections(spark: SparkSession, source: str) -> DataFrame:
    """Report how each correction since the first restatement changed the monthly totals."""
    return correction_effects(_open_table(spark, source))


def _open_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(ParquetTable.existing(spark, path), KEY)


def _net_daily_totals(signed_rows: DataFrame) -> DataFrame:
    sign, amount = col(SIGN), col("amount")
    grouped = signed_rows.withColumn("year", year("transaction_date")).groupBy(
        *_DAILY_KEYS
    )
    return grouped.agg(
        F.sum(sign).alias("transactions"),
        sum_or_zero(when(amount.isNotNull(), sign)).alias("amounts"),
        F.sum(sign * amount).alias("total_amount"),
    )
