"""Build the product dimension from raw CRM and ERP files using a medallion architecture.

Bronze stores the raw fields as strings, silver stores the same rows trimmed and typed, and gold
stores the current version of each product with its category and a surrogate key.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    substr,
    substring,
    translate,
    trim,
)

from tallyhouse.functions.dates import parse_date
from tallyhouse.functions.numbers import parse_integer
from tallyhouse.functions.text import NOT_AVAILABLE, empty_to_null
from tallyhouse.operators.lookups import Lookup, enrich
from tallyhouse.operators.ordering import with_position
from tallyhouse.operators.selection import first_per_key
from tallyhouse.session import run_concurrently
from tallyhouse.sources.lines import read_lines, parse_unquoted_csv
from tallyhouse.sources.tables import replace_table

# Columns of each source system's files, in file order.
CRM_COLUMNS = (
    "prd_id",
    "prd_key",
    "prd_nm",
    "prd_cost",
    "prd_line",
    "prd_start_dt",
    "prd_end_dt",
)
ERP_COLUMNS = ("id", "cat", "subcat", "maintenance")

# Documented product line codes. Other codes pass through unchanged.
PRODUCT_LINES = {"M": "Mountain", "R": "Road"}


def clean_products(raw: DataFrame, product_lines: Mapping[str, str]) -> DataFrame:
    """Parse bronze CRM rows into typed product versions. Blank or unparseable values become null."""
    trimmed = _parse_trimmed_fields(raw, CRM_COLUMNS)
    versions = trimmed.select(
        "file_path",
        "line_no",
        col("prd_key").alias("source_key"),
        parse_integer(col("prd_id")).alias("product_id"),
        substr("prd_key", lit(7)).alias("product_number"),
        col("prd_nm").alias("product_name"),
        translate(substring("prd_key", 1, 5), "-", "_").alias("category_id"),
        parse_integer(col("prd_cost"), "int").alias("cost"),
        coalesce("prd_line", lit(NOT_AVAILABLE)).alias("product_line"),
        parse_date(col("prd_start_dt")).alias("start_date"),
        parse_date(col("prd_end_dt")).alias("end_date"),
    )
    return versions.replace(dict(product_lines), subset=["product_line"])


def clean_categories(raw: DataFrame) -> DataFrame:
    """Clean bronze ERP category rows and rename their columns to the warehouse names."""
    target_columns = ("category_id", "category", "subcategory", "maintenance")
    return _parse_trimmed_fields(raw, ERP_COLUMNS).withColumnsRenamed(
        dict(zip(ERP_COLUMNS, target_columns))
    )


def _parse_trimmed_fields(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    trimmed_cols = (empty_to_null(trim(name)).alias(name) for name in columns)
    return raw.filter(col("field_count") == len(columns)).select(
        "file_path", "line_no", *trimmed_cols
    )


def get_current_products(versions: DataFrame, categories: DataFrame) -> DataFrame:
    """Return each product's latest version with its category and a surrogate key.

    Keys are assigned in source key order. End dates are ignored because many precede the start date.
    """
    file_order = ["file_path", "line_no"]
    latest_first = [desc("start_date"), desc("product_id"), *file_order]
    latest_versions = first_per_key(
        versions.dropna(subset=["source_key"]), ["source_key"], latest_first
    )
    deduped_categories = first_per_key(categories, ["category_id"], file_order).drop(
        *file_order
    )
    keyed_products = with_position(
        latest_versions.drop(*file_order, "end_date"), ["source_key"], "product_key"
    )
    return enrich(keyed_products, Lookup(deduped_categories, ["category_id"])).select(
        "product_key",
        "source_key",
        "product_id",
        "product_number",
        "product_name",
        *deduped_categories.columns,
        "cost",
        "product_line",
        "start_date",
    )


def build_product_dimension(
    crm_lines: DataFrame,
    erp_lines: DataFrame,
    target: str,
    product_lines: Mapping[str, str] = PRODUCT_LINES,
) -> DataFrame:
    """Overwrite all three layers under ``target`` from raw file lines and return the dimension."""

    def write_bronze_and_silver(
        table: str,
        lines: DataFrame,
        columns: Sequence[str],
        clean_fn: Callable[..., DataFrame],
    ) -> DataFrame:
        bronze = replace_table(
            parse_unquoted_csv(lines, columns), f"{target}/bronze/{table}"
        )
        return replace_table(clean_fn(bronze), f"{target}/silver/{table}")

    clean_crm = partial(clean_products, product_lines=product_lines)
    versions, categories = run_concurrently(
        crm_lines.sparkSession,
        lambda: write_bronze_and_silver(
            "crm_products", crm_lines, CRM_COLUMNS, clean_crm
        ),
        lambda: write_bronze_and_silver(
            "erp_categories", erp_lines, ERP_COLUMNS, clean_categories
        ),
    )
    return replace_table(
        get_current_products(versions, categories), f"{target}/gold/dim_products"
    )


def load_product_dimension(
    spark: SparkSession, crm: str, erp: str, target: str
) -> DataFrame:
    """Build the product dimension from a directory of CRM files and a directory of ERP files.

    Args:
        target: Root directory of the bronze, silver and gold tables, which are overwritten.
    """
    return build_product_dimension(
        read_lines(spark, crm), read_lines(spark, erp), target
    )
