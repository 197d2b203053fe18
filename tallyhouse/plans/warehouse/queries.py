"""Warehouse jobs that read a directory of Parquet tables and write any output to a new directory."""

import hashlib

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.profiling import column_profile
from tallyhouse.operators.routing import union_with_label
from tallyhouse.plans.sales.exploration import enrich_lines
from tallyhouse.plans.sales.star import TABLES, Star
from tallyhouse.plans.warehouse import gold, keys, silver
from tallyhouse.plans.warehouse.product_dimension import build_product_dimension
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.datasets import read_landed_files, read_table
from tallyhouse.sources.filesystem import Location
from tallyhouse.sources.lines import explode_lines
from tallyhouse.sources.metastore import describe_namespace
from tallyhouse.sources.workspace import new_shared_path


def warehouse_views_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dashboard views over the star schema and return the six chart views' rows."""
    namespace = _registered(spark, data_dir, "dashboard")
    gold.publish_dashboard_views(spark, namespace)
    return gold.read_chart_views(spark, namespace)


def warehouse_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return catalog metadata for the star schema's tables and columns."""
    return describe_namespace(spark, _registered(spark, data_dir, "star"))


def warehouse_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every star schema column: nulls, placeholders, distinct values, range and mode."""
    profiles = map(column_profile, Star.read(spark, data_dir).tables)
    return union_with_label(dict(zip(TABLES, profiles)), "table_name")


def warehouse_bucketed_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the star schema bucketed by customer and extract the enriched order lines from it."""
    output_dir = new_shared_path(spark, "gold")
    star = Star.read(spark, data_dir)
    bucketed_star = gold.write_star_schema(
        star, f"gold_{output_dir[-12:]}", output_dir, get_shuffle_partitions(spark)
    )
    return enrich_lines(bucketed_star)


def warehouse_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null or duplicate order-line keys and foreign keys with no matching dimension row."""
    transactions = read_table(spark, data_dir, "financial_transactions")
    return keys.key_violations(Star.read(spark, data_dir), transactions)


def sales_lines_cleanse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valid order lines, quarantine the invalid ones and return both."""
    output_dir = new_shared_path(spark, "silver")
    return silver.write_cleansed_lines(
        Star.read(spark, data_dir), f"{output_dir}/clean", f"{output_dir}/faulty"
    )


def product_dimension_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension from the landed CRM and ERP files."""
    crm, erp = (
        explode_lines(read_landed_files(spark, data_dir, folder))
        for folder in ("crm", "erp")
    )
    return build_product_dimension(crm, erp, new_shared_path(spark, "products"))


def _registered(spark: SparkSession, data_dir: str, prefix: str) -> str:
    """Register the star schema in a namespace derived from ``data_dir`` and return the namespace."""
    digest = hashlib.sha256(str(Location(spark, data_dir)).encode()).hexdigest()
    namespace = f"{prefix}_{digest[:12]}"
    gold.register_star_schema(
        spark, data_dir, namespace, new_shared_path(spark, prefix)
    )
    return namespace
