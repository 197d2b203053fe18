"""Manage namespaces, tables, views and functions in the Spark catalog."""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.buckets import BucketSpec
from tallyhouse.sources.filesystem import Location
from tallyhouse.sources.reloads import Load, get_declared_types, get_default_table_path
from tallyhouse.sources.workspace import materialize

DESCRIBE_SCHEMA = pa.schema(
    [
        ("table_name", pa.string()),
        ("column_name", pa.string()),
        ("ordinal_position", pa.int32()),
        ("data_type", pa.string()),
        ("table_type", pa.string()),
        ("is_nullable", pa.bool_()),
    ]
)


def create_namespace(
    spark: SparkSession, namespace: str, path: str | None = None
) -> None:
    """Create a namespace if it does not exist, at ``path`` or in Spark's warehouse directory."""
    statement = f"CREATE NAMESPACE IF NOT EXISTS {namespace}"
    if path:
        spark.sql(statement + " LOCATION {folder}", folder=str(Location(spark, path)))
    else:
        spark.sql(statement)


def create_tables(
    spark: SparkSession, namespace: str, schemas: Mapping[str, str]
) -> None:
    """Create any missing Parquet tables in a namespace from the given schemas.

    This lets a session without a persistent catalog pick up data loaded by an earlier session.
    """
    for name, schema in schemas.items():
        table = f"{namespace}.{name}"
        if latest_load := Load.latest(spark, table):
            latest_load.declare(table, schema)
        else:
            statement = f"CREATE TABLE IF NOT EXISTS {table} ({schema}) USING parquet"
            spark.sql(
                statement + " LOCATION {folder}",
                folder=get_default_table_path(spark, table),
            )


def register_table(spark: SparkSession, table: str, path: str) -> None:
    """Register existing Parquet data as an external table with its current schema."""
    if spark.catalog.tableExists(table):
        if spark.table(table).dtypes == spark.read.parquet(path).dtypes:
            spark.catalog.refreshTable(table)
            return
        if spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise ValueError(
                f"{table} has data of its own, which registering anew would drop"
            )
        spark.sql(f"DROP TABLE {table}")
    spark.catalog.createTable(table, str(Location(spark, path)), "parquet")


def truncate_and_load(
    df: DataFrame, table: str, buckets: BucketSpec | None = None
) -> None:
    """Atomically replace the rows of a catalog table, preserving its declared schema.

    The existing bucketing is also preserved unless ``buckets`` is given.
    """
    Load.staged(df, table, buckets).publish()


def recreate_table(df: DataFrame, namespace: str, name: str) -> DataFrame:
    """Drop and recreate a catalog table with the schema and rows of ``df``, and return it."""
    spark = df.sparkSession
    table = f"{namespace}.{name}"
    # Spark requires an explicit path to create a table over files left by an earlier session.
    path = get_default_table_path(spark, table)
    df.write.saveAsTable(table, format="parquet", mode="overwrite", path=path)
    return spark.table(table)


def create_view(spark: SparkSession, view: str, query: str) -> None:
    """Create or replace a persistent view, visible to all users of the catalog."""
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS {query}")


def create_table_function(
    spark: SparkSession, function: str, parameters: str, query: str
) -> None:
    """Create or replace a persistent SQL table-valued function with typed ``parameters``."""
    spark.sql(
        f"CREATE OR REPLACE FUNCTION {function}({parameters}) RETURNS TABLE RETURN {query}"
    )


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Create or replace a temporary view and return it. Nothing is computed or stored."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def create_temp_snapshot(df: DataFrame, name: str) -> DataFrame:
    """Materialize ``df`` and create or replace a temporary view of the snapshot."""
    return publish_view(materialize(df), name)


def describe_namespace(spark: SparkSession, namespace: str) -> DataFrame:
    """Return one row per column of every table and view in a namespace. Reads only metadata."""
    columns = []
    for entry in (
        spark.sql(f"SHOW TABLES IN {namespace}").filter("NOT isTemporary").collect()
    ):
        table = f"{namespace}.`{entry.tableName}`"
        table_type = spark.catalog.getTable(table).tableType
        schema = spark.table(table).schema
        for position, (name, data_type) in enumerate(
            get_declared_types(spark, table).items(), start=1
        ):
            values = (
                entry.tableName,
                name,
                position,
                data_type,
                table_type,
                schema[name].nullable,
            )
            columns.append(dict(zip(DESCRIBE_SCHEMA.names, values)))
    return spark.createDataFrame(pa.Table.from_pylist(columns, DESCRIBE_SCHEMA))
