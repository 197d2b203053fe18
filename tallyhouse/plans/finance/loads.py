"""Full refreshes of the financial warehouse.

Every output is fully overwritten, so an interrupted refresh is safe to rerun.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.functions.text import full_name, name_key
from tallyhouse.operators.cleaning import cast_strict
from tallyhouse.operators.lookups import Lookup, enrich
from tallyhouse.operators.routing import RejectedInputError, ValidationResult
from tallyhouse.plans.finance import rates
from tallyhouse.plans.finance.suppliers import (
    validate_suppliers,
    supplier_contact_lookup,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.files import write_csv
from tallyhouse.sources.lines import read_lines
from tallyhouse.sources.locations import open_table
from tallyhouse.sources.tables import replace_table

SOURCE_TYPES = {
    "transaction_id": "bigint",
    "customer_id": "bigint",
    "supplier_name": "string",
    "transaction_date": "date",
    "amount": "decimal(10,2)",
    "currency": "string",
}
CUSTOMER_COLUMNS = ("customer_name", "customer_email", "customer_phone")
RESULT_COLUMNS = ("amount_usd", "supplier_contact_name", "supplier_phone")


def enrich_transactions(
    transactions: DataFrame,
    customers: DataFrame,
    rate_lookup: Lookup,
    suppliers: DataFrame,
    ignore_accents: bool = False,
) -> DataFrame:
    """Add customer details, USD amount and supplier contact. Drop rows with an unknown customer."""
    customer_name = full_name("first_name", "last_name")
    details = customers.select("customer_id", customer_name, "email", "phone")
    supplier_key = name_key("supplier_name", ignore_accents).alias("supplier")
    enriched = enrich(
        transactions.select(*SOURCE_TYPES, supplier_key),
        Lookup(
            details.toDF("customer_id", *CUSTOMER_COLUMNS),
            ["customer_id"],
            required=True,
        ),
        rate_lookup,
        supplier_contact_lookup(suppliers, ignore_accents),
    )
    converted = enriched.withColumn("amount_usd", col("amount") * col("exchange_rate"))
    return converted.select(*SOURCE_TYPES, *CUSTOMER_COLUMNS, *RESULT_COLUMNS)


def missing_suppliers(transactions: DataFrame, rate_lookup: Lookup) -> DataFrame:
    """Return the warehouse transactions with no matching supplier, including the applied rate.

    The warehouse does not store the rate. Looking it up again for these few rows is much cheaper
    than caching all enriched rows for a second output.
    """
    unmatched = enrich(
        transactions.filter(col("supplier_contact_name").isNull()), rate_lookup
    )
    return unmatched.select(
        *SOURCE_TYPES, *CUSTOMER_COLUMNS, "exchange_rate", *RESULT_COLUMNS
    )


@dataclass(frozen=True)
class FinanceWarehouse:
    """The warehouse's tables, reports and quarantines under one folder.

    With ``strict``, rejected input fails a load before its table is overwritten. With
    ``ignore_accents``, supplier name matching is accent-insensitive.
    """

    folder: str
    strict: bool = False
    ignore_accents: bool = False

    def load_rates(self, responses: DataFrame) -> DataFrame:
        """Overwrite the rate table from landed responses, and export the quotes as CSV."""
        quotes = rates.parse_quotes(responses)
        if self.strict and quotes.accepted.isEmpty():
            raise RejectedInputError("the responses hold no usable quote")
        inverted = ValidationResult(
            rates.invert_quotes(quotes.accepted), quotes.rejected
        )
        export_quotes = partial(write_csv, quotes.accepted, f"{self.folder}/quotes_csv")
        return self._store(inverted, "rates", export_quotes)

    def load_sheet_rates(self, lines: DataFrame) -> DataFrame:
        """Overwrite the rate table from the lines of a spreadsheet export."""
        return self._store(rates.parse_sheet_rates(lines), "rates")

    def load_suppliers(self, lines: DataFrame) -> DataFrame:
        """Overwrite the supplier table from the lines of the supplier files."""
        return self._store(validate_suppliers(lines), "suppliers")

    def report_missing_suppliers(
        self, enriched: DataFrame, rate_lookup: Lookup
    ) -> DataFrame:
        """Overwrite the headerless CSV report of the transactions with an unknown supplier."""
        report = missing_suppliers(enriched, rate_lookup)
        return write_csv(report, f"{self.folder}/missing_suppliers_csv", header=False)

    def refresh(
        self,
        transactions: DataFrame,
        customers: DataFrame,
        responses: DataFrame,
        supplier_lines: DataFrame,
    ) -> DataFrame:
        """Run a full refresh using daily rates, and return the stored transactions."""
        return self._refresh(
            transactions,
            customers,
            lambda: rates.daily_rate_lookup(self.load_rates(responses)),
            supplier_lines,
        )

    def refresh_from_sheet(
        self,
        transactions: DataFrame,
        customers: DataFrame,
        sheet_lines: DataFrame,
        supplier_lines: DataFrame,
    ) -> DataFrame:
        """Run a full refresh using spreadsheet rates, and return the stored transactions."""
        return self._refresh(
            transactions,
            customers,
            lambda: rates.latest_sheet_rate_lookup(self.load_sheet_rates(sheet_lines)),
            supplier_lines,
        )

    def _refresh(
        self,
        transactions: DataFrame,
        customers: DataFrame,
        load_rate_lookup: Callable[[], Lookup],
        supplier_lines: DataFrame,
    ) -> DataFrame:
        rate_lookup, suppliers = run_concurrently(
            transactions.sparkSession,
            load_rate_lookup,
            lambda: self.load_suppliers(supplier_lines),
        )
        enriched = enrich_transactions(
            transactions, customers, rate_lookup, suppliers, self.ignore_accents
        )
        stored = replace_table(enriched, f"{self.folder}/transactions")
        self.report_missing_suppliers(stored, rate_lookup)
        return stored

    def _store(
        self,
        validated: ValidationResult,
        table: str,
        *extra_writes: Callable[[], object],
    ) -> DataFrame:
        if self.strict:
            validated.require_clean(table)
        stored, *_ = run_concurrently(
            validated.accepted.sparkSession,
            lambda: replace_table(validated.accepted, f"{self.folder}/{table}"),
            lambda: replace_table(
                validated.rejected, f"{self.folder}/rejected_{table}"
            ),
            *extra_writes,
        )
        return stored


def load_finance_warehouse(
    spark: SparkSession,
    transactions: str,
    customers: str,
    rate_source: str,
    suppliers: str,
    target: str,
    sheet: bool = False,
    strict: bool = False,
    encoding: str = "windows-1252",
    ignore_accents: bool = False,
) -> DataFrame:
    """Refresh the rate, supplier and transaction tables, and the missing-supplier report.

    Args:
        transactions: a Parquet folder, or ``<jdbc url>#<table or (query) alias>``.
        customers: a Parquet or JDBC source with ``customer_id``, names, ``email`` and ``phone``.
        rate_source: landed responses (Parquet or JDBC); with ``sheet``, a folder of CSV exports.
        suppliers: a folder of CSV files.
        target: the warehouse's folder.
        sheet: use one rate per currency from a spreadsheet instead of daily rates.
        strict: fail on a rejected rate or supplier, or on a currency code that is too long.
        encoding: the encoding of the CSV files.
        ignore_accents: ignore accents as well as case when matching supplier names.
    """
    warehouse = FinanceWarehouse(target, strict, ignore_accents)
    raw_df = open_table(
        spark, transactions, "financial_transactions", "transaction_id"
    ).read()
    transactions_df = cast_strict(
        raw_df, SOURCE_TYPES, {"currency": rates.CODE_LENGTH} if strict else {}
    )
    customers_df = open_table(spark, customers, "dim_customers", "customer_id").read()
    supplier_lines = read_lines(spark, suppliers, encoding)
    if sheet:
        sheet_lines = read_lines(spark, rate_source, encoding)
        return warehouse.refresh_from_sheet(
            transactions_df, customers_df, sheet_lines, supplier_lines
        )
    responses = open_table(spark, rate_source, "rate_responses", "response_no").read()
    return warehouse.refresh(transactions_df, customers_df, responses, supplier_lines)
