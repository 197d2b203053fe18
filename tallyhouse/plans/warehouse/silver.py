"""Cleanse order lines: deduplicate them and quarantine invalid rows without correcting them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnull, least, lit

from tallyhouse.operators.lookups import Lookup, enrich, hot_key_condition
from tallyhouse.operators.routing import ValidationResult, screen, union_by_name
from tallyhouse.operators.sizing import aggregate_by_key, estimate_num_partitions
from tallyhouse.plans.sales.star import Star
from tallyhouse.session import run_concurrently
from tallyhouse.sources.pending import read_current_rows
from tallyhouse.sources.tables import replace_table
from tallyhouse.sources.workspace import materialized

OPTIONAL_DATES = ("shipping_date", "due_date")


def write_cleansed_lines(star: Star, clean: str, quarantine: str) -> DataFrame:
    """Overwrite the clean and quarantine tables and return the rows of both.

    Each row includes its occurrence count (``copies``) and any rejection ``reason``.
    """
    num_partitions = estimate_num_partitions(star.sales)

    def build_key_lookup(dimension: DataFrame, entity: str) -> Lookup:
        join_key = f"{entity}_key"
        dimension_keys = dimension.select(join_key, lit(True).alias(f"known_{entity}"))
        return Lookup(dimension_keys, [join_key]).if_shuffled(num_partitions)

    flagged = enrich(
        star.sales,
        build_key_lookup(star.customers, "customer"),
        build_key_lookup(star.products, "product"),
    )
    with_counts = flagged.withColumn("copies", lit(1))
    is_hot_key = hot_key_condition(star.sales, star.sales.columns, num_partitions)
    deduped = aggregate_by_key(
        with_counts, flagged.columns, {"copies": F.sum}, num_partitions, is_hot_key
    )
    with materialized(deduped) as lines:
        valid_lines, invalid_lines = _validate_lines(lines, star.sales.columns)
        tables = run_concurrently(
            lines.sparkSession,
            lambda: replace_table(valid_lines, clean),
            lambda: replace_table(invalid_lines, quarantine),
        )
    return union_by_name(tables)


def cleanse_sales_lines(
    spark: SparkSession,
    sales: str,
    customers: str,
    products: str,
    clean: str,
    quarantine: str,
) -> DataFrame:
    """Deduplicate order lines, write the valid ones and quarantine the rest with a reason.

    Args:
        sales: Path to the Parquet order lines table; ``customers`` and ``products`` are its dimensions.
        clean: Output directory for valid lines. Overwritten on every run, as is ``quarantine``.
    """
    star = Star(
        *(read_current_rows(spark, path) for path in (sales, customers, products))
    )
    return write_cleansed_lines(star, clean, quarantine)


def _validate_lines(lines: DataFrame, columns: list[str]) -> ValidationResult:
    null_checks = (isnull(name) for name in columns if name not in OPTIONAL_DATES)
    expected_amount = col("quantity").cast("bigint") * col("price")
    rejection_rules = {
        "missing_value": greatest(*null_checks),
        "unknown_customer": isnull("known_customer"),
        "unknown_product": isnull("known_product"),
        "date_order": least(*OPTIONAL_DATES) < col("order_date"),
        "amount_mismatch": col("sales_amount") != expected_amount,
    }
    result = screen(lines, rejection_rules)
    return ValidationResult(
        *(df.drop("known_customer", "known_product") for df in result)
    )
