"""The normalized catalogue model used by reports, backed by stored tables or by an export."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lower

from tallyhouse.operators.integrity import find_key_violations, find_orphan_keys
from tallyhouse.operators.lookups import Lookup, enrich
from tallyhouse.operators.routing import union_with_label
from tallyhouse.plans.catalogue.records import (
    DIMENSIONS,
    first_mentions,
    latest_shows,
    explode_mentions,
)


@dataclass(frozen=True)
class Catalogue:
    """The shows table, the dimension tables, and the many-to-many link tables between them.

    Attributes:
        names: returns a dimension's ``entity_id`` and ``entity_name``, one row per ID.
        links: returns a dimension's distinct ``show_id`` and ``entity_id`` pairs.
    """

    shows: DataFrame
    names: Callable[[str], DataFrame]
    links: Callable[[str], DataFrame]

    @classmethod
    def of_records(cls, accepted_df: DataFrame) -> "Catalogue":
        """Build the model directly from export records, using lowercase names as entity IDs."""
        entity_id = col("name_key").alias("entity_id")

        def build_names(dimension: str) -> DataFrame:
            return first_mentions(explode_mentions(accepted_df, dimension)).select(
                entity_id, "entity_name"
            )

        def build_links(dimension: str) -> DataFrame:
            return (
                explode_mentions(accepted_df, dimension)
                .select("show_id", entity_id)
                .distinct()
            )

        return cls(latest_shows(accepted_df), build_names, build_links)

    def with_names(self, df: DataFrame, dimension: str) -> DataFrame:
        """Join ``df`` to a dimension on ``entity_id`` to add ``entity_name``."""
        return enrich(df, Lookup(self.names(dimension), ["entity_id"], required=True))

    def named_links(self, dimension: str) -> DataFrame:
        """Return a dimension's links with their entity names."""
        return self.with_names(self.links(dimension), dimension)

    def key_violations(self) -> DataFrame:
        """Return each violated ``constraint`` with the offending ``key`` and its ``row_count``."""

        def check_unique(df: DataFrame) -> DataFrame:
            key = concat_ws(", ", *df.columns).alias("key")
            return find_key_violations(df, df.columns).select(key, "row_count")

        def check_foreign_key(
            child_df: DataFrame, parent_df: DataFrame, key_col: str
        ) -> DataFrame:
            key = col("key_value").cast("string").alias("key")
            return find_orphan_keys(child_df, parent_df, key_col).select(
                key, "row_count"
            )

        checks = {"show id": check_unique(self.shows.select("show_id"))}
        for dimension in DIMENSIONS:
            names_df = self.names(dimension)
            links_df = self.links(dimension)
            checks[f"{dimension} id"] = check_unique(names_df.select("entity_id"))
            checks[f"{dimension} name"] = check_unique(
                names_df.select(lower("entity_name").alias("name"))
            )
            checks[f"{dimension} link"] = check_unique(links_df)
            checks[f"{dimension} link to show"] = check_foreign_key(
                links_df, self.shows, "show_id"
            )
            checks[f"{dimension} link to name"] = check_foreign_key(
                links_df, names_df, "entity_id"
            )
        return union_with_label(checks, "constraint")
