"""Full refreshes of catalog tables that write each row once and never expose partial data.

Each load is written to its own directory under ``<table>.loads``, and the catalog points to it only
once it is complete. The previous directory is retained so that in-flight queries can finish.
"""

import logging
import uuid
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.buckets import BucketSpec, get_bucket_spec, get_table_metadata
from tallyhouse.sources.filesystem import Location
from tallyhouse.sources.tables import conform_to_schema

log = logging.getLogger(__name__)

# Metadata key for the declared length of a CHAR or VARCHAR column, which Spark reads as a string.
_DECLARED_TYPE_KEY = "__CHAR_VARCHAR_TYPE_STRING"

# Directory containing an empty marker file named after each published load.
_PUBLISHED_MARKER = "_published"


@dataclass(frozen=True)
class Load:
    """One version of the data in a table named ``<namespace>.<name>``.

    The ``label`` encodes a version number, a unique ID and any bucket spec, so a session without a
    persistent catalog can recreate the table from the files alone.
    """

    spark: SparkSession
    table: str
    label: str

    @classmethod
    def latest(cls, spark: SparkSession, table: str) -> "Load | None":
        """Return the most recently published load, if any."""
        labels = (_get_loads_location(spark, table) / _PUBLISHED_MARKER).names()
        return cls(spark, table, labels[-1]) if labels else None

    @classmethod
    def staged(
        cls, df: DataFrame, table: str, buckets: BucketSpec | None = None
    ) -> "Load":
        """Stage a new load with the table's declared schema and, by default, its bucketing."""
        spark = df.sparkSession
        metadata = get_table_metadata(spark, table)
        load_id = uuid.uuid4().hex[:12]
        if metadata["type"] != "EXTERNAL" or metadata.get("partition_columns"):
            raise ValueError(
                f"{table} must be external and unpartitioned to be switched as a whole"
            )
        buckets = buckets or get_bucket_spec(metadata)
        previous_load = cls.latest(spark, table)
        version = int(previous_load.label.partition("-")[0]) + 1 if previous_load else 1
        load = cls(
            spark,
            table,
            "-".join([f"{version:08d}", load_id, *map(str, buckets or ())]),
        )

        # Only writes through the catalog enforce CHAR/VARCHAR lengths and name files by bucket.
        staging_table = f"{table}_load_{load_id}"
        load.declare(staging_table, get_declared_schema(spark, table))
        try:
            typed_df = conform_to_schema(df, spark.table(table).schema)
            (buckets.arrange(typed_df) if buckets else typed_df).write.insertInto(
                staging_table
            )
        except Exception:
            load.folder.remove()
            raise
        finally:
            spark.sql(f"DROP TABLE {staging_table}")
        return load

    @property
    def folder(self) -> Location:
        """The directory containing this load's data files."""
        return _get_loads_location(self.spark, self.table) / self.label

    @property
    def buckets(self) -> BucketSpec | None:
        """The bucket spec encoded in the label, or ``None`` if the load is not bucketed."""
        spec_parts = self.label.split("-")[2:]
        return BucketSpec(spec_parts[0], int(spec_parts[1])) if spec_parts else None

    def declare(self, table: str, schema: str) -> None:
        """Create an external table over this load's files, unless the table already exists."""
        bucket_clause = self.buckets.clause if self.buckets else ""
        statement = f"CREATE TABLE IF NOT EXISTS {table} ({schema}) USING parquet {bucket_clause}"
        self.spark.sql(statement + " LOCATION {folder}", folder=str(self.folder))

    def publish(self) -> None:
        """Point the catalog table at this load.

        The catalog cannot alter bucketing, so a new bucket spec requires dropping and recreating
        the table, leaving it briefly unavailable. ``create_tables`` restores it if the job fails
        between the two steps.
        """
        spark, table = self.spark, self.table
        log.info("switching %s to %s", table, self.folder)
        (_get_loads_location(spark, table) / _PUBLISHED_MARKER / self.label).touch()
        if self.buckets == get_bucket_spec(get_table_metadata(spark, table)):
            spark.sql(
                f"ALTER TABLE {table} SET LOCATION {{folder}}", folder=str(self.folder)
            )
            spark.catalog.refreshTable(table)
        else:
            schema = get_declared_schema(spark, table)
            spark.sql(f"DROP TABLE {table}")
            self.declare(table, schema)


def get_declared_types(spark: SparkSession, table: str) -> dict[str, str]:
    """Return the type of each column in a table or view, including CHAR/VARCHAR lengths."""
    schema = spark.table(table).schema
    return {
        c.name: c.metadata.get(_DECLARED_TYPE_KEY, c.dataType.simpleString())
        for c in schema
    }


def get_declared_schema(spark: SparkSession, table: str) -> str:
    """Return the declared schema of a table or view as a DDL string."""
    return ", ".join(
        f"`{name}` {dtype}" for name, dtype in get_declared_types(spark, table).items()
    )


def get_default_table_path(spark: SparkSession, table: str) -> str:
    """Return the default path Spark would use for a table in its namespace."""
    namespace, _, name = table.rpartition(".")
    database = spark.catalog.getDatabase(namespace or spark.catalog.currentDatabase())
    return f"{unquote(database.locationUri)}/{name}"


def list_old_loads(spark: SparkSession, table: str) -> list[str]:
    """List the directories of a table's earlier loads, which are never removed automatically.

    Args:
        table: the table name, as ``<namespace>.<name>``.
    """
    latest_load = Load.latest(spark, table)
    root = _get_loads_location(spark, table)
    version = latest_load.label.partition("-")[0] if latest_load else ""
    in_use = get_table_metadata(spark, table)["location"].rpartition("/")[2]
    return [
        str(root / label)
        for label in root.names()
        if label < version and label != in_use
    ]


def _get_loads_location(spark: SparkSession, table: str) -> Location:
    return Location(spark, f"{get_default_table_path(spark, table)}.loads")
