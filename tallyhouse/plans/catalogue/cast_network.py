"""The cast collaboration graph, in which cast members who share a title are adjacent."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallyhouse.operators.graph import connected_components, shortest_path_lengths
from tallyhouse.operators.lookups import Lookup, enrich, materialize_unless_small
from tallyhouse.plans.catalogue.model import Catalogue
from tallyhouse.plans.catalogue.reports import top_cast_by_titles
from tallyhouse.session import run_concurrently
from tallyhouse.sources.workspace import materialize


def collaboration_groups(catalogue: Catalogue) -> DataFrame:
    """Return each cast member with their connected component's size and alphabetically first name."""
    names_df, links_df = _materialize_cast(catalogue)
    components_df = connected_components(links_df.toDF("group", "member"))
    members_df = materialize(
        names_df.toDF("member", "cast_member").join(components_df, "member")
    )
    groups_df = members_df.groupBy("component").agg(
        F.min("cast_member").alias("group_name"), count("*").alias("group_size")
    )
    enriched_df = enrich(
        members_df,
        Lookup(materialize_unless_small(groups_df), ["component"], required=True),
    )
    return enriched_df.select("cast_member", "group_name", "group_size")


def degrees_of_separation(catalogue: Catalogue) -> DataFrame:
    """Return each cast member's hop count to the one with the most titles; null if unreachable."""
    names_df, links_df = _materialize_cast(catalogue)
    cast_catalogue = replace(
        catalogue, names=lambda _: names_df, links=lambda _: links_df
    )
    source_df = top_cast_by_titles(cast_catalogue, 1).select(
        col("entity_id").alias("member")
    )
    distances_df = shortest_path_lengths(links_df.toDF("group", "member"), source_df)
    members_df = names_df.toDF("member", "cast_member").join(
        distances_df, "member", "left"
    )
    return members_df.select("cast_member", col("steps").alias("degrees"))


def _materialize_cast(catalogue: Catalogue) -> list[DataFrame]:
    """Materialize the cast names and links to avoid recomputing them on every iteration."""
    return run_concurrently(
        catalogue.shows.sparkSession,
        lambda: materialize(catalogue.names("cast_member")),
        lambda: materialize(catalogue.links("cast_member")),
    )
