"""Parse exchange rates from landed rate service responses or a spreadsheet export."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    greatest,
    length,
    lit,
    max_by,
    min_by,
    posexplode,
    schema_of_variant,
)

from tallyhouse.functions.dates import parse_date
from tallyhouse.functions.fields import parse_json_object
from tallyhouse.functions.numbers import parse_finite
from tallyhouse.operators.lookups import Lookup
from tallyhouse.operators.parsing import with_parsed
from tallyhouse.operators.routing import ValidationResult, screen
from tallyhouse.operators.selection import first_per_key
from tallyhouse.sources.lines import parse_unquoted_csv

HOME_CURRENCY = "USD"
CODE_LENGTH = 10
SHEET_COLUMNS = ("from_currency", "to_currency", "exchange_rate", "effective_date")

# A missing rate defaults to 1.0 for every currency, not just the home currency.
RATE_DEFAULTS = {"exchange_rate": 1.0, "rate_found": False}

# Parse the base as VARIANT to distinguish JSON strings from numbers and objects.
_RESPONSE_SCHEMA = "base VARIANT, rates MAP<STRING, STRING>"


def request_dates(transactions: DataFrame) -> DataFrame:
    """Return the distinct transaction dates to request rates for, formatted as ``yyyy-MM-dd``."""
    dates = transactions.select("transaction_date").dropna().distinct()
    return dates.select(col("transaction_date").cast("string").alias("request_date"))


def outstanding_dates(transactions: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the request dates that do not yet have a response with a valid quote."""
    fetched_dates = (
        parse_quotes(responses)
        .accepted.select(col("effective_date").cast("string"))
        .distinct()
    )
    return request_dates(transactions).subtract(fetched_dates)


def parse_quotes(responses: DataFrame) -> ValidationResult:
    """Parse and validate one quote per response and currency, in units per unit of base currency.

    Bodies that are not a JSON object with a base and rates are dropped, as are non-numeric rates.
    Quotes use the requested date because the service returns Friday's date for weekend requests.
    """
    parsed = with_parsed(
        responses, body=parse_json_object(col("response_body"), _RESPONSE_SCHEMA)
    )
    base = col("body.base")
    entries = parsed.filter(schema_of_variant(base) == "STRING").select(
        "response_no",
        base.cast("string").alias("from_currency"),
        col("requested_date").alias("effective_date"),
        posexplode("body.rates").alias("entry_no", "to_currency", "text"),
    )
    # Deduplicate currency codes within a response, keeping the last entry.
    quotes = (
        entries.groupBy("response_no", "from_currency", "to_currency", "effective_date")
        .agg(parse_finite(max_by("text", "entry_no")).alias("exchange_rate"))
        .filter(col("exchange_rate").isNotNull() & (col("from_currency") != ""))
        .select("response_no", *SHEET_COLUMNS)
    )
    max_code_length = greatest(length("from_currency"), length("to_currency"))
    rejection_rules = {
        "code_too_long": max_code_length > CODE_LENGTH,
        "zero_rate": col("exchange_rate") == 0,
    }
    return screen(quotes, rejection_rules)


def invert_quotes(accepted_quotes: DataFrame) -> DataFrame:
    """Invert quotes so that each rate converts to the base currency."""
    return accepted_quotes.select(
        "response_no",
        col("to_currency").alias("from_currency"),
        col("from_currency").alias("to_currency"),
        (1 / col("exchange_rate")).alias("exchange_rate"),
        "effective_date",
    )


def parse_sheet_rates(lines: DataFrame) -> ValidationResult:
    """Parse and validate a spreadsheet export whose rates are already in USD per unit."""
    rate = parse_finite(col("exchange_rate"))
    rejection_rules = {
        "field_count": col("field_count") != len(SHEET_COLUMNS),
        "bad_rate": rate.isNull(),
    }
    accepted, rejected = screen(
        parse_unquoted_csv(lines, SHEET_COLUMNS), rejection_rules
    )
    typed = accepted.withColumns(
        {"exchange_rate": rate, "effective_date": parse_date(col("effective_date"))}
    )
    return ValidationResult(
        typed.drop("line", "field_count"), rejected.drop(*SHEET_COLUMNS, "field_count")
    )


def daily_rate_lookup(rates: DataFrame) -> Lookup:
    """Build a rate lookup keyed on currency and exact date, keeping the first response per key."""
    daily_rates = rates.groupBy(
        col("from_currency").alias("currency"),
        col("effective_date").alias("transaction_date"),
    ).agg(min_by("exchange_rate", "response_no").alias("exchange_rate"))
    return _rate_lookup(daily_rates, ["currency", "transaction_date"])


def latest_sheet_rate_lookup(rates: DataFrame) -> Lookup:
    """Build a lookup of the latest rate per currency, breaking ties by first file and line."""
    order_by = [desc("effective_date"), "file_path", "line_no"]
    latest_rates = first_per_key(rates, ["from_currency"], order_by)
    rates_by_currency = latest_rates.select(
        col("from_currency").alias("currency"), "exchange_rate"
    )
    return _rate_lookup(rates_by_currency, ["currency"])


def _rate_lookup(rates: DataFrame, join_keys: list[str]) -> Lookup:
    return Lookup(
        rates.withColumn("rate_found", lit(True)), join_keys, defaults=RATE_DEFAULTS
    )
