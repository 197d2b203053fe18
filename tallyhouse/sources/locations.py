"""Resolve a table from a single location string that can be passed as a job argument."""

from pyspark.sql import SparkSession

from tallyhouse.sources.datasets import SCHEMAS
from tallyhouse.sources.jdbc import JdbcTable
from tallyhouse.sources.pending import open_current_table
from tallyhouse.sources.tables import Table


def open_table(
    spark: SparkSession, location: str, schema: str, key: str | None = None
) -> Table:
    """Open the table at ``<jdbc url>#<table or (query) alias>`` or in a Parquet directory.

    Parquet tables are read with any pending deltas applied.

    Args:
        schema: the schema of a Parquet table, as DDL or as the name of an input table.
        key: an integer column used to partition JDBC reads across multiple connections.
    """
    if not location.startswith("jdbc:"):
        return open_current_table(spark, location, SCHEMAS.get(schema, schema))
    url, separator, name = location.rpartition("#")
    if not separator:
        raise ValueError("write a database table as <jdbc url>#<table>")
    return JdbcTable(spark, url, name, key)
