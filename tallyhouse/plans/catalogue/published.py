"""The catalogue as metastore tables for analysts, with shows and links bucketed by ``show_id``.

Nearly every query joins a link table to the shows or to another link table. Bucketing them the
same way avoids a shuffle in these joins.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.lookups import Lookup
from tallyhouse.plans.catalogue.model import Catalogue
from tallyhouse.plans.catalogue.store import DIMENSION_TABLES, CatalogueStore
from tallyhouse.session import run_concurrently
from tallyhouse.sources import metastore
from tallyhouse.sources.buckets import BucketedRows, BucketSpec
from tallyhouse.sources.reloads import Load


def publish_catalogue(
    spark: SparkSession,
    source: str,
    buckets: int,
    namespace: str = "catalogue",
    target: str | None = None,
) -> None:
    """Copy a loaded catalogue to nine metastore tables, staging all before publishing any.

    Args:
        source: the catalogue's directory.
        buckets: the number of buckets for shows and links; use about one per million shows.
        target: the location of a new namespace; defaults to Spark's warehouse directory.
    """
    store = CatalogueStore(spark, source)
    show_buckets = BucketSpec("show_id", buckets)
    tables = {"shows": store.shows.read()}
    for dimension, name in DIMENSION_TABLES.items():
        tables[name] = store.names(dimension).read()
        tables[f"show_{name}"] = store.links(dimension).read()

    def stage_table(name: str, df: DataFrame) -> Load:
        metastore.create_tables(spark, namespace, {name: df.schema.toDDL()})
        bucket_spec = show_buckets if show_buckets.key in df.columns else None
        return Load.staged(df, f"{namespace}.{name}", bucket_spec)

    metastore.create_namespace(spark, namespace, target)
    for load in run_concurrently(
        spark, *(partial(stage_table, *table) for table in tables.items())
    ):
        load.publish()


def read_published_catalogue(
    spark: SparkSession, namespace: str = "catalogue"
) -> Catalogue:
    """Read the published tables as a ``Catalogue`` for reporting."""

    def read_names(dimension: str) -> DataFrame:
        dimension_df = spark.table(f"{namespace}.{DIMENSION_TABLES[dimension]}")
        return dimension_df.drop("first_load").toDF("entity_id", "entity_name")

    def read_links(dimension: str) -> DataFrame:
        return spark.table(_link_table_name(namespace, dimension)).toDF(
            "show_id", "entity_id"
        )

    return Catalogue(spark.table(f"{namespace}.shows"), read_names, read_links)


def title_credits(
    spark: SparkSession, dimension: str, namespace: str = "catalogue"
) -> DataFrame:
    """Return a dimension's links with the entity name and the show's type, title and year."""
    catalogue = read_published_catalogue(spark, namespace)
    shows_df = catalogue.shows.select("show_id", "type", "title", "release_year")
    bucketed_links = BucketedRows.of(spark, _link_table_name(namespace, dimension))
    renamed_links = bucketed_links.narrowed(lambda df: df.toDF("show_id", "entity_id"))
    enriched_df = renamed_links.enrich(Lookup(shows_df, ["show_id"], required=True))
    return catalogue.with_names(enriched_df, dimension).select(
        *shows_df.columns, "entity_name"
    )


def _link_table_name(namespace: str, dimension: str) -> str:
    return f"{namespace}.show_{DIMENSION_TABLES[dimension]}"
