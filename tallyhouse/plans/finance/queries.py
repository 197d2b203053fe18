"""The finance jobs, run on a folder of Parquet tables. Outputs are written to a new folder."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.lookups import Lookup
from tallyhouse.operators.routing import union_with_label
from tallyhouse.plans.finance import rates, reports, streams
from tallyhouse.plans.finance.loads import FinanceWarehouse, enrich_transactions
from tallyhouse.plans.finance.suppliers import validate_suppliers
from tallyhouse.sources.datasets import read_landed_files, read_table
from tallyhouse.sources.lines import explode_lines
from tallyhouse.sources.workspace import materialize, new_shared_path
from tallyhouse.streaming.sinks import StreamConfig
from tallyhouse.streaming.sources import stream_table


def rate_request_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates for which exchange rates must be requested."""
    return rates.request_dates(read_table(spark, data_dir, "financial_transactions"))


def rate_dates_outstanding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction dates that still have no valid rates and must be requested again."""
    transactions = read_table(spark, data_dir, "financial_transactions")
    return rates.outstanding_dates(
        transactions, read_table(spark, data_dir, "rate_responses")
    )


def exchange_rates_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the rate table from the landed responses, and return it."""
    return _new_warehouse(spark).load_rates(
        read_table(spark, data_dir, "rate_responses")
    )


def exchange_rate_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quotes that fail validation, with the rejection reason."""
    return rates.parse_quotes(read_table(spark, data_dir, "rate_responses")).rejected


def suppliers_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the supplier table from the landed supplier files, and return it."""
    return _new_warehouse(spark).load_suppliers(_lines(spark, data_dir, "suppliers"))


def finance_file_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected lines of the supplier files and the rate sheet, with the reason."""
    rejected = {
        "suppliers": validate_suppliers(_lines(spark, data_dir, "suppliers")).rejected,
        "rates": rates.parse_sheet_rates(_lines(spark, data_dir, "rates")).rejected,
    }
    return union_with_label(rejected, "folder")


def finance_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the warehouse using daily rates, and return its transaction table."""
    return _new_warehouse(spark).refresh(
        read_table(spark, data_dir, "financial_transactions"),
        read_table(spark, data_dir, "dim_customers"),
        read_table(spark, data_dir, "rate_responses"),
        _lines(spark, data_dir, "suppliers"),
    )


def finance_sheet_rates_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the warehouse using spreadsheet rates, and return its transaction table."""
    return _new_warehouse(spark).refresh_from_sheet(
        read_table(spark, data_dir, "financial_transactions"),
        read_table(spark, data_dir, "dim_customers"),
        _lines(spark, data_dir, "rates"),
        _lines(spark, data_dir, "suppliers"),
    )


def missing_supplier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the report of transactions with an unknown supplier, without a refresh."""
    rate_lookup = _daily_rate_lookup(spark, data_dir)
    enriched = enrich_transactions(
        read_table(spark, data_dir, "financial_transactions"),
        read_table(spark, data_dir, "dim_customers"),
        rate_lookup,
        materialize(validate_suppliers(_lines(spark, data_dir, "suppliers")).accepted),
    )
    return _new_warehouse(spark).report_missing_suppliers(enriched, rate_lookup)


def rate_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize foreign-currency transactions with no exchange rate, by currency and month."""
    transactions = read_table(spark, data_dir, "financial_transactions")
    return reports.rate_coverage_gaps(transactions, _daily_rate_lookup(spark, data_dir))


def supplier_monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly and cumulative USD spend per supplier."""
    return reports.supplier_monthly_spend(
        read_table(spark, data_dir, "financial_transactions"),
        read_table(spark, data_dir, "dim_customers"),
        _daily_rate_lookup(spark, data_dir),
    )


def approx_amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles of the transaction amounts per currency."""
    return reports.amount_percentiles(
        read_table(spark, data_dir, "financial_transactions")
    )


def transactions_stream_daily_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the transactions into a table of daily USD totals, and return it."""
    folder = new_shared_path(spark, "daily-usd")
    table = streams.totals_table(spark, f"{folder}/totals")
    rate_lookup = _daily_rate_lookup(spark, data_dir)
    transactions = stream_table(spark, data_dir, "financial_transactions")
    config = StreamConfig(f"{folder}/progress")
    streams.keep_daily_totals(
        transactions, rate_lookup, table, config
    ).awaitTermination()
    return table.read().drop(table.partition_by)


def _new_warehouse(spark: SparkSession) -> FinanceWarehouse:
    return FinanceWarehouse(new_shared_path(spark, "finance"))


def _lines(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    return explode_lines(read_landed_files(spark, data_dir, folder))


def _daily_rate_lookup(spark: SparkSession, data_dir: str) -> Lookup:
    quotes = rates.parse_quotes(read_table(spark, data_dir, "rate_responses")).accepted
    return rates.daily_rate_lookup(materialize(rates.invert_quotes(quotes)))
