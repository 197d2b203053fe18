"""Merge and clean the monthly shop files into a single typed table of order lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, hour, minute, month

from tallyhouse.functions.dates import parse_short_timestamp
from tallyhouse.functions.fields import build_string_schema
from tallyhouse.functions.numbers import parse_finite, parse_integer
from tallyhouse.functions.text import address_city
from tallyhouse.operators.cleaning import drop_repeated_headers, rows_with_nulls
from tallyhouse.operators.ordering import number_in_read_order
from tallyhouse.session import run_concurrently
from tallyhouse.sources.files import read_csv, require_no_hidden_files, write_csv
from tallyhouse.sources.lines import file_split
from tallyhouse.sources.tables import replace_table

# Maps each data column to its CSV header in the shop files.
CSV_HEADERS = {
    "order_id": "Order ID",
    "product": "Product",
    "quantity_ordered": "Quantity Ordered",
    "price_each": "Price Each",
    "order_date": "Order Date",
    "purchase_address": "Purchase Address",
}
FIELDS = list(CSV_HEADERS)


def read_shop_files(
    spark: SparkSession, folder: str, multiline: bool = False
) -> DataFrame:
    """Read raw rows from a folder's CSV files, adding a global ``line_no`` across all files."""
    require_no_hidden_files(spark, folder, ".csv", ".CSV")
    schema = build_string_schema(list(CSV_HEADERS.values()))
    raw = read_csv(
        spark, folder, schema, multiline=multiline, pathGlobFilter="*.{csv,CSV}"
    )
    fields = (col(header).alias(name) for name, header in CSV_HEADERS.items())
    return number_in_read_order(
        raw.select("_metadata.file_name", *fields), file_split(), "line_no"
    )


def drop_hidden_file_rows(raw: DataFrame) -> DataFrame:
    """Drop rows read from hidden files, whose names start with a dot."""
    return raw.filter(~col("file_name").startswith("."))


def missing_value_audit(raw: DataFrame) -> DataFrame:
    """Return the raw rows that have any null field, with the null count in ``missing_fields``."""
    return rows_with_nulls(drop_hidden_file_rows(raw), FIELDS, "missing_fields")


def clean_lines(raw: DataFrame) -> DataFrame:
    """Drop blank rows and parse the rest into typed order lines."""
    return parse_lines(raw.dropna(how="all", subset=FIELDS))


def parse_lines(raw: DataFrame) -> DataFrame:
    """Parse lines and derive sales, time parts and city; skip hidden files and repeated headers.

    Unparseable numbers, timestamps and addresses become null; their rows are kept. Blank rows are
    also kept: every report filters out null keys, and detecting them would read all columns.
    """
    typed = drop_repeated_headers(
        drop_hidden_file_rows(raw), "order_date", "Or"
    ).withColumns(
        {
            "quantity": parse_integer(col("quantity_ordered"), "int"),
            "price_each": parse_finite(col("price_each")),
            "ordered_at": parse_short_timestamp(col("order_date")),
        }
    )
    return typed.select(
        "line_no",
        "order_id",
        "product",
        "quantity",
        "price_each",
        (col("quantity") * col("price_each")).alias("sales"),
        "ordered_at",
        month("ordered_at").alias("order_month"),
        hour("ordered_at").alias("order_hour"),
        minute("ordered_at").alias("order_minute"),
        address_city(col("purchase_address")).alias("city"),
    )


def merge_and_clean(raw: DataFrame, output: str) -> DataFrame:
    """Overwrite the merged raw CSV and the cleaned table in ``output``, and return the table."""
    merged = drop_hidden_file_rows(raw).select(FIELDS).withColumnsRenamed(CSV_HEADERS)
    cleaned, _ = run_concurrently(
        raw.sparkSession,
        lambda: replace_table(clean_lines(raw), f"{output}/order_lines"),
        lambda: write_csv(merged, f"{output}/merged_csv"),
    )
    return cleaned


def load_shop_files(
    spark: SparkSession, source: str, output: str, multiline: bool = False
) -> DataFrame:
    """Merge a folder of monthly shop files into one raw CSV and one clean table of order lines.

    Args:
        source: a folder of ``.csv`` files; files whose names start with a dot are skipped.
        output: the folder in which ``merged_csv`` and ``order_lines`` are overwritten.
        multiline: allow quoted line breaks, which stops large files from being split.
    """
    return merge_and_clean(read_shop_files(spark, source, multiline), output)
