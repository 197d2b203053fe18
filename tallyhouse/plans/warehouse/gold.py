"""Gold layer: star schema catalog tables, full refreshes, dashboard views and report snapshots."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.routing import union_with_label
from tallyhouse.plans.sales import age_groups, customers, magnitudes, products, trends
from tallyhouse.plans.sales.magnitudes import filter_known_categories
from tallyhouse.plans.sales.star import TABLES, Star
from tallyhouse.session import run_concurrently
from tallyhouse.sources import metastore
from tallyhouse.sources.buckets import BucketSpec
from tallyhouse.sources.datasets import SCHEMAS, table_path
from tallyhouse.sources.files import read_csv
from tallyhouse.sources.pending import require_compacted
from tallyhouse.sources.reloads import Load

# Views with one label and one measure per row, for use in bar charts.
CHART_VIEWS = {
    "total_customers_by_country": magnitudes.CUSTOMERS_BY_COUNTRY,
    "total_customers_by_gender": magnitudes.CUSTOMERS_BY_GENDER,
    "total_products_by_category": filter_known_categories(
        magnitudes.PRODUCTS_BY_CATEGORY
    ),
    "avg_cost_by_category": filter_known_categories(magnitudes.AVG_COST_BY_CATEGORY),
    "total_revenue_by_category": filter_known_categories(
        magnitudes.REVENUE_BY_CATEGORY
    ),
    "total_sold_items_by_country": magnitudes.ITEMS_SOLD_BY_COUNTRY,
}
DASHBOARD_VIEWS = {
    **CHART_VIEWS,
    "revenue_by_customer": magnitudes.REVENUE_BY_CUSTOMER,
    "key_metrics": magnitudes.KEY_METRICS,
}


def open_star_schema(
    spark: SparkSession, namespace: str, target: str | None = None
) -> Star:
    """Open the star schema, creating the namespace (at ``target``, if given) and tables if missing."""
    metastore.create_namespace(spark, namespace, target)
    metastore.create_tables(
        spark, namespace, {table: SCHEMAS[table] for table in TABLES}
    )
    return Star.from_catalog(spark, namespace)


def write_star_schema(
    star: Star, namespace: str, target: str | None = None, buckets: int = 0
) -> Star:
    """Overwrite the three star schema tables, staging all of them before publishing any.

    Args:
        buckets: the number of ``customer_key`` buckets for order lines and customers. By default
            the tables keep their existing layout.
    """

    def stage_table(table: str, df: DataFrame) -> Load:
        should_bucket = buckets and "customer_key" in df.columns
        bucket_spec = BucketSpec("customer_key", buckets) if should_bucket else None
        return Load.staged(df, f"{namespace}.{table}", bucket_spec)

    spark = star.sales.sparkSession
    tables = zip(TABLES, star.tables)
    open_star_schema(spark, namespace, target)
    for load in run_concurrently(
        spark, *(partial(stage_table, *table) for table in tables)
    ):
        load.publish()
    return Star.from_catalog(spark, namespace)


def load_star_schema(
    spark: SparkSession,
    source: str,
    namespace: str = "gold",
    target: str | None = None,
    multiline: bool = False,
    buckets: int = 0,
) -> Star:
    """Create the star schema if it is missing and refresh its three tables from CSV files.

    A value that does not match its column type fails the load and leaves all tables unchanged.
    An interrupted load leaves each table with its complete old or new data and is safe to rerun.

    Args:
        source: a folder with a ``<table>.csv`` file or folder for each table.
        namespace: the catalog namespace of the tables.
        target: the storage location for a new namespace. Defaults to Spark's warehouse directory.
        multiline: allow quoted line breaks, which stops large files from being split.
        buckets: the number of sorted ``customer_key`` buckets for order lines and customers, so
            reports can join them without a shuffle. Use about one per 500 MB of order lines.
    """

    def read_source_table(table: str) -> DataFrame:
        csv_options = {"mode": "FAILFAST", "dateFormat": "yyyy-MM-dd"}
        return read_csv(
            spark,
            f"{source}/{table}.csv",
            SCHEMAS[table],
            True,
            multiline,
            **csv_options,
        )

    return write_star_schema(
        Star(*map(read_source_table, TABLES)), namespace, target, buckets
    )


def register_star_schema(
    spark: SparkSession, data_dir: str, namespace: str, location: str | None = None
) -> None:
    """Register an existing Parquet star schema in the catalog without copying its data."""
    metastore.create_namespace(spark, namespace, location)
    for table in TABLES:
        path = table_path(data_dir, table)
        require_compacted(spark, path)
        metastore.register_table(spark, f"{namespace}.{table}", path)


def publish_dashboard_views(spark: SparkSession, namespace: str = "gold") -> None:
    """Create or replace the dashboard views over the live tables in the same namespace."""
    tables = {table: f"{namespace}.{table}" for table in TABLES}
    for view, query in DASHBOARD_VIEWS.items():
        metastore.create_view(spark, f"{namespace}.{view}", query.format(**tables))


def read_chart_views(spark: SparkSession, namespace: str = "gold") -> DataFrame:
    """Union all published chart views into ``view_name``, ``label`` and ``measure`` columns."""
    views = {view: spark.table(f"{namespace}.{view}") for view in CHART_VIEWS}
    return union_with_label(
        {view: df.toDF("label", "measure") for view, df in views.items()}, "view_name"
    )


def refresh_report_tables(
    spark: SparkSession,
    namespace: str = "gold",
    target: str | None = None,
    as_of: str | None = None,
) -> None:
    """Materialize expensive reports as ``snapshot_*`` tables so dashboards don't recompute them.

    Args:
        target: the storage location of the star schema. Only needed without a persistent catalog.
        as_of: the reference date for age and recency, as yyyy-mm-dd. Defaults to today.
    """

    def write_snapshot(name: str, report: DataFrame) -> DataFrame:
        return metastore.recreate_table(report, namespace, f"snapshot_{name}")

    star = open_star_schema(spark, namespace, target)
    as_of_date = date.fromisoformat(as_of) if as_of else date.today()
    customer_snapshot = write_snapshot(
        "customers", customers.customer_report(star, as_of_date)
    )
    product_snapshot = write_snapshot(
        "products", products.product_report(star, as_of_date)
    )
    write_snapshot("product_sales_by_year", trends.product_sales_by_year(star))
    write_snapshot("category_sales_by_year", trends.category_sales_by_year(star))
    write_snapshot(
        "age_group_spending",
        age_groups.spending_by_age_group(star.sales, customer_snapshot),
    )
    write_snapshot(
        "age_group_products",
        age_groups.purchases_by_age_group(
            star.sales, customer_snapshot, product_snapshot
        ),
    )
