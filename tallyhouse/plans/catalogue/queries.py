"""Catalogue jobs and reports that run on a directory containing the ``title_records`` table.

Jobs write their tables to a new directory. Reports read the export directly, without a prior load.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.operators.routing import union_with_label
from tallyhouse.plans.catalogue import cast_network, people, published, reports, streams
from tallyhouse.plans.catalogue.model import Catalogue
from tallyhouse.plans.catalogue.records import (
    DIMENSIONS,
    LONG_DATE,
    latest_shows,
    validate_records,
)
from tallyhouse.plans.catalogue.store import CatalogueStore, delete_old_shows
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.datasets import read_table
from tallyhouse.sources.workspace import materialize, new_shared_path
from tallyhouse.streaming.sinks import StreamConfig
from tallyhouse.streaming.sources import stream_table


def catalogue_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export into the nine catalogue tables and return the shows."""
    store = _new_store(spark)
    store.load(read_table(spark, data_dir, "title_records"))
    return store.shows.read().drop("record_no")


def catalogue_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine records that fail validation and return them with the rejection reason."""
    quarantine = _new_store(spark).quarantine
    quarantine.replace(
        validate_records(read_table(spark, data_dir, "title_records")).rejected
    )
    return quarantine.read()


def catalogue_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the export's records to a catalogue and return the rows of its four link tables."""
    store = _new_store(spark)
    store.add(read_table(spark, data_dir, "title_records"))
    return _all_links(store.read())


def catalogue_cascade_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export, delete the shows added before 2022, and return the remaining links."""
    store = _new_store(spark)
    store.load(read_table(spark, data_dir, "title_records"))
    delete_old_shows(spark, store.folder, added_before=2022)
    return _all_links(store.read()).drop("entity_id")


def catalogue_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the streamed records into a shows table and return it."""
    output_dir = new_shared_path(spark, "shows")
    stream_df = stream_table(spark, data_dir, "title_records")
    streams.upsert_shows(
        stream_df, output_dir, StreamConfig(f"{output_dir}/progress")
    ).awaitTermination()
    return streams.live_shows(spark, output_dir).read()


def catalogue_people_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the directors and cast, deduplicated by name ignoring case and accents."""
    records_df = read_table(spark, data_dir, "title_records")
    return people.refresh_people(records_df, new_shared_path(spark, "people"))


def catalogue_title_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the catalogue, publish it bucketed by show, and return director and cast credits."""
    store = _new_store(spark)
    store.load(read_table(spark, data_dir, "title_records"))
    namespace = f"catalogue_{store.folder[-12:]}"
    target = f"{store.folder}/published"
    published.publish_catalogue(
        spark, store.folder, get_shuffle_partitions(spark), namespace, target
    )
    credits_by_role = {
        role: published.title_credits(spark, role, namespace) for role in people.ROLES
    }
    return union_with_label(credits_by_role, "dimension")


def catalogue_additions_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count titles added per year and type, parsing both of the export's date formats."""
    return reports.additions_by_year(
        latest_shows(_read_valid_records(spark, data_dir), [LONG_DATE])
    )


def movies_in_period(
    spark: SparkSession, data_dir: str, first: int = 1991, last: int = 2000
) -> DataFrame:
    """Count the movies released in the years ``first`` to ``last``, inclusive."""
    return reports.movies_in_period(
        Catalogue.of_records(_read_valid_records(spark, data_dir)), first, last
    )


def longest_running_shows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the series with the most seasons, with their countries and genres."""
    return reports.longest_running_shows(_materialize_catalogue(spark, data_dir))


def top_cast_members(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the ``k`` cast members with the most titles."""
    catalogue = Catalogue.of_records(_read_valid_records(spark, data_dir))
    return reports.top_cast_by_titles(catalogue, k).drop("entity_id")


def directors_in_own_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movies in which a director also acts."""
    return reports.directors_in_own_cast(_materialize_catalogue(spark, data_dir))


def titles_by_country_and_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the titles for each combination of country and genre."""
    return reports.titles_by_country_and_genre(_materialize_catalogue(spark, data_dir))


def cast_collaboration_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of cast members linked by shared titles."""
    return cast_network.collaboration_groups(
        Catalogue.of_records(_read_valid_records(spark, data_dir))
    )


def cast_degrees_of_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cast member's degrees of separation from the one with the most titles."""
    return cast_network.degrees_of_separation(
        Catalogue.of_records(_read_valid_records(spark, data_dir))
    )


def _new_store(spark: SparkSession) -> CatalogueStore:
    return CatalogueStore(spark, new_shared_path(spark, "catalogue"))


def _all_links(catalogue: Catalogue) -> DataFrame:
    return union_with_label(
        {name: catalogue.named_links(name) for name in DIMENSIONS}, "dimension"
    )


def _read_valid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_records(read_table(spark, data_dir, "title_records")).accepted


def _materialize_catalogue(spark: SparkSession, data_dir: str) -> Catalogue:
    """Build the model from materialized records so multi-table reports parse the export once."""
    # Descriptions make up most of the export, and no report uses them.
    accepted_df = _read_valid_records(spark, data_dir).withColumn(
        "description", lit(None).cast("string")
    )
    return Catalogue.of_records(materialize(accepted_df))
