"""Test that corrections update stored totals exactly and incrementally, despite replays and crashes."""

import random
from collections import defaultdict
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyhouse.plans.finance.corrections import (
    apply_batch,
    apply_change,
    create_tracked_table,
)
from tallyhouse.plans.finance.rates import daily_rate_lookup
from tallyhouse.plans.finance.restatements import (
    KEY,
    RestatedTotals,
    audit_corrections,
    restate_daily_totals,
)
from tallyhouse.sources.filesystem import Location
from tests.support import (
    SimulatedCrash,
    assert_rows_equal,
    make_df,
    measured,
    stopping_at,
    write_parquet,
)

TRANSACTIONS_SCHEMA = "transaction_id BIGINT, transaction_date DATE, currency STRING, amount DECIMAL(10,2)"
RATES_SCHEMA = "response_no BIGINT, from_currency STRING, effective_date DATE, exchange_rate DOUBLE"

EVE = date(2023, 12, 31)
NEW_YEAR = date(2024, 1, 1)
RATE_ROWS = [(1, "EUR", EVE, 2.0)]
TRANSACTION_ROWS = [
    (1, EVE, "EUR", Decimal(10)),
    (2, EVE, "EUR", None),
    (3, NEW_YEAR, "USD", Decimal(5)),
]


@pytest.fixture
def totals(spark, tmp_path):
    table = create_tracked_table(
        make_df(spark, TRANSACTION_ROWS, TRANSACTIONS_SCHEMA).coalesce(1),
        str(tmp_path / "payments"),
        KEY,
    )
    totals = RestatedTotals(table, str(tmp_path / "restated_totals"))
    totals.update()
    return totals


def apply_corrections(totals, rows, change_no):
    apply_batch(
        totals.transactions,
        make_df(totals.transactions.base.spark, rows, TRANSACTIONS_SCHEMA),
        change_no,
    )


def delete(totals, condition, change_no):
    base_table = totals.transactions.base
    apply_change(
        base_table.spark, base_table.path, KEY, change_no, delete_where=condition
    )


def read_restated_totals(totals):
    totals.update()
    return totals.read(
        daily_rate_lookup(
            make_df(totals.transactions.base.spark, RATE_ROWS, RATES_SCHEMA)
        )
    )


def compute_expected_totals(rows):
    amounts_by_key = defaultdict(list)
    for _, day, currency, amount in rows:
        amounts_by_key[day, currency].append(amount)
    for key, amounts in amounts_by_key.items():
        non_null_amounts = [amount for amount in amounts if amount is not None]
        has_rate = key == (EVE, "EUR")
        amount_totals = (
            sum(non_null_amounts) + Decimal("0.00"),
            float(sum(non_null_amounts)) * (2 if has_rate else 1),
        )
        yield *key, len(amounts), 0 if has_rate else len(amounts), *(
            amount_totals if non_null_amounts else (None, None)
        )


def test_restatement_and_audit_jobs_match_hand_computed_results(
    spark, totals, tmp_path
):
    source_path = totals.transactions.base.path
    write_parquet(tmp_path / "rates" / "all.parquet", RATE_ROWS, RATES_SCHEMA)
    assert_rows_equal(audit_corrections(spark, source_path), [])
    apply_corrections(
        totals, [(1, NEW_YEAR, "EUR", Decimal(12)), TRANSACTION_ROWS[1]], 7
    )
    delete(totals, "currency = 'USD'", 3)
    assert_rows_equal(
        restate_daily_totals(spark, source_path, str(tmp_path)),
        [(EVE, "EUR", 1, 0, None, None), (NEW_YEAR, "EUR", 1, 1, Decimal(12), 12.0)],
    )
    assert_rows_equal(
        audit_corrections(spark, source_path),
        [
            (7, date(2023, 12, 1), "EUR", -1, Decimal(-10)),
            (7, NEW_YEAR, "EUR", 1, Decimal(12)),
            (3, NEW_YEAR, "USD", -1, Decimal(-5)),
        ],
    )


def test_random_corrections_and_replays_match_full_recompute(totals):
    rng, rows_by_id = random.Random(1), {row[0]: row for row in TRANSACTION_ROWS}
    column_choices = (
        [EVE, NEW_YEAR, None],
        ["EUR", None],
        [None, Decimal("0.10"), Decimal("-0.10")],
    )
    for change_no in (1, 3):
        batch = {
            key: (key, *map(rng.choice, column_choices))
            for key in rng.sample(range(12), 9)
        }
        apply_corrections(totals, [*batch.values()] * 2, change_no)
        delete(totals, "amount < 0", change_no + 1)
        apply_corrections(totals, TRANSACTION_ROWS, 1)
        rows_by_id = {
            key: row for key, row in (rows_by_id | batch).items() if (row[3] or 0) >= 0
        }
        totals.update()
        assert_rows_equal(
            read_restated_totals(totals), compute_expected_totals(rows_by_id.values())
        )


def test_update_reads_corrections_without_full_table_scan(spark, tmp_path):
    exprs = "id", "DATE'2023-12-31'", "'EUR'", "CAST(1 AS DECIMAL(10,2))"
    transactions_df = (
        spark.range(200_000)
        .selectExpr(*exprs)
        .toDF(*make_df(spark, [], TRANSACTIONS_SCHEMA).columns)
    )
    totals = RestatedTotals(
        create_tracked_table(transactions_df, str(tmp_path / "all"), KEY),
        str(tmp_path / "totals"),
    )
    totals.update()
    apply_corrections(
        totals, [(1333 * n, EVE, "EUR", Decimal(3)) for n in range(150)], 1
    )
    with measured(spark) as metrics:
        totals.update()
    assert 300 <= metrics["read"] < 320
    assert_rows_equal(
        read_restated_totals(totals),
        [(EVE, "EUR", 200_000, 0, Decimal(200_300), 400_600.0)],
    )


def test_interrupted_change_takes_effect_only_when_retried(totals):
    first_correction, second_correction = (
        (1, EVE, "EUR", Decimal(amount)) for amount in (20, 30)
    )
    with stopping_at(Location, "touch"), pytest.raises(SimulatedCrash):
        apply_corrections(totals, [first_correction], 1)
    apply_corrections(totals, [second_correction], 2)
    assert_rows_equal(
        read_restated_totals(totals),
        compute_expected_totals([second_correction, *TRANSACTION_ROWS[1:]]),
    )
    apply_corrections(totals, [first_correction], 1)
    for call_no in (1, 2):
        with stopping_at(Location, "touch", call_no), pytest.raises(SimulatedCrash):
            totals.update()
    assert_rows_equal(
        read_restated_totals(totals),
        compute_expected_totals([first_correction, *TRANSACTION_ROWS[1:]]),
    )


def test_changes_bypassing_journal_trigger_full_recompute(spark, totals):
    table = totals.transactions
    appended_row = (4, None, None, Decimal(1))
    upserted_row = (3, EVE, "USD", Decimal(6))
    table.base.append(make_df(spark, [appended_row], TRANSACTIONS_SCHEMA))
    assert_rows_equal(
        read_restated_totals(totals),
        compute_expected_totals([*TRANSACTION_ROWS, appended_row]),
    )
    table.upsert(make_df(spark, [upserted_row], TRANSACTIONS_SCHEMA), "by-hand")
    assert_rows_equal(
        read_restated_totals(totals),
        compute_expected_totals([*TRANSACTION_ROWS[:2], upserted_row, appended_row]),
    )
    delete(totals, "amount = 10", 1)
    table.compact()
    assert_rows_equal(
        read_restated_totals(totals),
        compute_expected_totals([TRANSACTION_ROWS[1], upserted_row, appended_row]),
    )
