"""JDBC access to tables and queries in an operational database.

The JDBC driver jar must be on Spark's classpath. Credentials are passed in ``options`` or in the
URL, so both are excluded from a table's ``repr``.
"""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.sources.tables import conform_to_schema
from tallyhouse.sources.workspace import materialized


@dataclass(frozen=True)
class JdbcTable:
    """A database table, or a read-only subquery written as ``(SELECT ...) alias``.

    Attributes:
        key: a non-null integer column used to range-partition reads. Without it, a single task
            reads the whole table.
        connections: the maximum number of concurrent database connections.
        options: additional Spark JDBC options, such as ``user`` and ``password``.
    """

    spark: SparkSession
    url: str = field(repr=False)
    name: str
    key: str | None = None
    connections: int = 8
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self) -> DataFrame:
        """Read the current rows."""
        return self.rows_above(self.key, None) if self.key else self._load(self.name)

    def highest(self, key: str) -> int | None:
        """Return the maximum of an integer column, computed in the database."""
        return self._bounds(key, None)[1]

    def rows_above(self, key: str, watermark: int | None) -> DataFrame:
        """Read the rows whose ``key`` exceeds ``watermark``, using parallel range partitions.

        The read is capped at the current maximum key, so rows inserted while the job is running
        are left for the next run.
        """
        lower, upper = self._bounds(key, watermark)
        if lower is None:
            return self._load(self.name).limit(0)
        partitioning = {
            "lowerBound": lower,
            "upperBound": upper,
            "numPartitions": self.connections,
        }
        df = self._load(self.name, partitionColumn=key, **partitioning)
        return df.filter(col(key).between(lower, upper))

    def replace(self, df: DataFrame) -> int:
        """Atomically overwrite the table, creating it if missing, and return the new row count."""
        self._save(df.limit(0), self.name, "ignore")
        target_columns = {column.lower() for column in self._load(self.name).columns}
        if missing := [
            column for column in df.columns if column.lower() not in target_columns
        ]:
            raise ValueError(f"{self.name} lacks the columns {', '.join(missing)}")
        return self._insert(df, first=f"DELETE FROM {self.name}")

    def append(self, df: DataFrame, change_id: str | None = None) -> None:
        """Append rows atomically, unless ``change_id`` is recorded in ``<name>_applied``."""
        if change_id is None:
            self._insert(df)
        elif not self._was_applied(change_id):
            self._insert(df, f"INSERT INTO {self.name}_applied VALUES (?)", [change_id])

    def _insert(
        self, df: DataFrame, first: str = "", params: Sequence[str] = ()
    ) -> int:
        """Run statement ``first`` with ``params``, then insert the rows, in one transaction."""
        df = conform_to_schema(df, self._load(self.name).schema)
        columns = ", ".join(map(self._quoted, df.columns))
        with self._staged(df) as (
            staging_table,
            row_count,
        ), self._transaction() as connection:
            if first:
                statement = connection.prepareStatement(first)
                for index, value in enumerate(params, start=1):
                    statement.setString(index, value)
                statement.executeUpdate()
            sql = f"INSERT INTO {self.name} ({columns}) SELECT {columns} FROM {staging_table}"
            # A task retried after committing leaves duplicate rows in the staging table.
            if connection.createStatement().executeLargeUpdate(sql) != row_count:
                raise RuntimeError(
                    f"rows for {self.name} were staged twice; nothing was changed"
                )
        return row_count

    @contextmanager
    def _staged(self, df: DataFrame) -> Iterator[tuple[str, int]]:
        """Load a staging table, one commit per task, and yield its name and expected row count."""
        staging_table = f"{self.name}_{uuid.uuid4().hex[:12]}"
        self._save(df.limit(0), staging_table, "errorifexists")
        try:
            with materialized(df) as materialized_df:
                self._save(materialized_df, staging_table, "append")
                yield staging_table, materialized_df.count()
        finally:
            with self._transaction() as connection:
                connection.createStatement().executeUpdate(
                    f"DROP TABLE {staging_table}"
                )

    def _was_applied(self, change_id: str) -> bool:
        log_table = f"{self.name}_applied"
        empty_df = self.spark.range(0).select(
            col("id").cast("string").alias("change_id")
        )
        self._save(
            empty_df,
            log_table,
            "ignore",
            createTableColumnTypes="change_id VARCHAR(255)",
        )
        return not self._load(log_table).filter(col("change_id") == change_id).isEmpty()

    def _bounds(self, key: str, watermark: int | None) -> tuple[int | None, int | None]:
        column = self._quoted(key)
        where = "" if watermark is None else f" WHERE {column} > {int(watermark)}"
        query = f"SELECT MIN({column}) AS lowest, MAX({column}) AS highest FROM {self.name}{where}"
        return tuple(self._load(f"({query}) bounds").first())

    def _load(self, table: str, **options: object) -> DataFrame:
        settings = {
            "fetchsize": 10_000,
            "preferTimestampNTZ": True,
            **self.options,
            **options,
        }
        return self.spark.read.format("jdbc").load(
            url=self.url, dbtable=table, **settings
        )

    def _save(self, df: DataFrame, table: str, mode: str, **options: object) -> None:
        settings = {
            "batchsize": 10_000,
            "numPartitions": self.connections,
            **self.options,
        }
        writer = df.write.format("jdbc").mode(mode).options(**{**settings, **options})
        writer.save(url=self.url, dbtable=table)

    def _quoted(self, column: str) -> str:
        dialect = self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        return dialect.quoteIdentifier(column)

    @contextmanager
    def _transaction(self) -> Iterator[JavaObject]:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()
