"""Transaction reports: supplier spend, exchange rate coverage and amount percentiles."""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lower,
    percentile_approx,
    trunc,
    when,
)

from tallyhouse.operators.lookups import Lookup, enrich
from tallyhouse.plans.finance.rates import HOME_CURRENCY

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000


def daily_totals(transactions: DataFrame, rate_lookup: Lookup) -> DataFrame:
    """Aggregate counts and amounts by date and currency. ``defaulted`` counts rows with no rate.

    Transactions with the same date and currency share a rate, so they are summed before the join.
    """
    totals = transactions.groupBy("transaction_date", "currency").agg(
        count("*").alias("transactions"), F.sum("amount").alias("total_amount")
    )
    return convert_daily_totals_to_usd(totals, rate_lookup)


def convert_daily_totals_to_usd(totals: DataFrame, rate_lookup: Lookup) -> DataFrame:
    """Build ``daily_totals`` from ``transactions`` and ``total_amount`` per date and currency."""
    # With one row per join key there is no skew, so salting is unnecessary.
    return enrich(totals, replace(rate_lookup, copies=1)).select(
        "transaction_date",
        "currency",
        "transactions",
        when(col("rate_found"), 0).otherwise(col("transactions")).alias("defaulted"),
        "total_amount",
        (col("total_amount") * col("exchange_rate")).alias("total_usd"),
    )


def rate_coverage_gaps(transactions: DataFrame, rate_lookup: Lookup) -> DataFrame:
    """Summarize foreign-currency transactions that used the default rate, by currency and month."""
    foreign_transactions = transactions.filter(
        ~col("currency").eqNullSafe(HOME_CURRENCY)
    )
    unrated_amount = F.sum(when(col("defaulted") > 0, col("total_amount")))
    return (
        daily_totals(foreign_transactions, rate_lookup)
        .groupBy("currency", trunc("transaction_date", "month").alias("month_start"))
        .agg(
            F.sum("transactions").alias("transactions"),
            F.sum("defaulted").alias("unrated_transactions"),
            unrated_amount.cast("decimal(20,2)").alias("unrated_amount"),
        )
        .filter(col("unrated_transactions") > 0)
    )


def supplier_monthly_spend(
    transactions: DataFrame, customers: DataFrame, rate_lookup: Lookup
) -> DataFrame:
    """Return known customers' monthly and cumulative USD spend by lowercase supplier name."""
    payments = transactions.dropna(subset=["supplier_name", "transaction_date"])
    customer_lookup = Lookup(
        customers.select("customer_id"), ["customer_id"], required=True
    )
    by_supplier_month = enrich(
        payments.drop("transaction_id"), customer_lookup, rate_lookup
    ).groupBy(
        lower("supplier_name").alias("supplier"),
        trunc("transaction_date", "month").alias("month_start"),
    )
    totals = by_supplier_month.agg(
        count("*").alias("transactions"),
        count_distinct("customer_id").alias("customers"),
        F.sum(col("amount") * col("exchange_rate")).alias("spend_usd"),
    )
    supplier_window = Window.partitionBy("supplier").orderBy("month_start")
    return totals.withColumn(
        "running_spend_usd", F.sum("spend_usd").over(supplier_window)
    )


def amount_percentiles(transactions: DataFrame) -> DataFrame:
    """Estimate the ``PERCENTILES`` of unconverted amounts, using a single sketch per currency."""
    estimates = percentile_approx(
        "amount", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    currency_stats = (
        transactions.dropna(subset=["amount"])
        .groupBy("currency")
        .agg(count("*").alias("transactions"), estimates.alias("estimates"))
    )
    percentile_columns = {
        name: col("estimates")[index] for index, name in enumerate(PERCENTILES)
    }
    return currency_stats.withColumns(percentile_columns).drop("estimates")
