"""Reports on the catalogue's shows and people."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, when

from tallyhouse.functions.text import name_key
from tallyhouse.operators.aggregates import concat_distinct
from tallyhouse.operators.lookups import Lookup, enrich, keep_matching
from tallyhouse.operators.selection import rows_at_max, top_k
from tallyhouse.plans.catalogue.model import Catalogue
from tallyhouse.plans.catalogue.records import MOVIE, SERIES
from tallyhouse.sources.workspace import materialize


def movies_in_period(
    catalogue: Catalogue, start_year: int = 1991, end_year: int = 2000
) -> DataFrame:
    """Return one row with the number of movies released in the inclusive year range."""
    is_movie_in_period = (col("type") == MOVIE) & col("release_year").between(
        start_year, end_year
    )
    return catalogue.shows.filter(is_movie_in_period).agg(count("*").alias("movies"))


def additions_by_year(shows_df: DataFrame) -> DataFrame:
    """Count titles added per year and type, with a running total that is null for undated titles."""
    year = col("date_added_year")
    running_total = F.sum(when(year.isNotNull(), col("titles")))
    counts_df = shows_df.groupBy(year, "type").agg(count("*").alias("titles"))
    return counts_df.withColumn(
        "titles_to_date", running_total.over(Window.partitionBy("type").orderBy(year))
    )


def longest_running_shows(catalogue: Catalogue) -> DataFrame:
    """Return all series tied for the most seasons, with their lists of countries and genres."""
    series_df = catalogue.shows.filter(col("type") == SERIES).select(
        "show_id", "title", "seasons"
    )
    longest_df = materialize(rows_at_max(series_df, "seasons"))
    enriched_df = longest_df
    # Aggregate each dimension separately; joining both link tables at once would fan out the rows.
    for dimension, output_col in (("country", "countries"), ("genre", "genres")):
        links_df = keep_matching(
            catalogue.links(dimension), longest_df.select("show_id")
        )
        named_links_df = catalogue.with_names(links_df, dimension)
        name_lists_df = concat_distinct(
            named_links_df, ["show_id"], "entity_name", ", ", output_col
        )
        enriched_df = enriched_df.join(name_lists_df, "show_id", "left")
    return enriched_df


def top_cast_by_titles(catalogue: Catalogue, k: int) -> DataFrame:
    """Return the top ``k`` cast members by title count, with ``entity_id``, breaking ties by name."""
    counts_df = catalogue.links("cast_member").groupBy("entity_id").count()
    named_counts_df = counts_df.join(
        catalogue.names("cast_member"), "entity_id"
    ).select(
        "entity_id",
        col("entity_name").alias("cast_member"),
        col("count").alias("number_of_titles"),
    )
    return top_k(named_counts_df, [desc("number_of_titles"), "cast_member"], k)


def directors_in_own_cast(
    catalogue: Catalogue, ignore_accents: bool = False
) -> DataFrame:
    """Return the movie titles in which a director also acts, with those directors' names."""
    directors_df = catalogue.names("director").toDF("director_id", "director")
    actors_df = catalogue.names("cast_member").toDF("actor_id", "actor")
    names_match = name_key("director", ignore_accents) == name_key(
        "actor", ignore_accents
    )
    actor_directors_df = directors_df.join(actors_df, names_match).drop("actor")
    movies_df = catalogue.shows.filter(col("type") == MOVIE).select("show_id", "title")
    directed_df = enrich(
        catalogue.links("director").toDF("show_id", "director_id"),
        Lookup(actor_directors_df, ["director_id"], required=True),
        Lookup(movies_df, ["show_id"], required=True),
    )
    cast_links_df = catalogue.links("cast_member").toDF("show_id", "actor_id")
    self_directed_df = directed_df.join(
        cast_links_df, cast_links_df.columns, "left_semi"
    )
    return concat_distinct(self_directed_df, ["title"], "director", ",", "directors")


def titles_by_country_and_genre(catalogue: Catalogue) -> DataFrame:
    """Count titles, movies and series for each country and genre pair with at least one show.

    A show's links are distinct, so it is counted at most once per pair.
    """
    counts_df = (
        catalogue.shows.join(
            catalogue.links("country").toDF("show_id", "country_id"), "show_id"
        )
        .join(catalogue.links("genre").toDF("show_id", "genre_id"), "show_id")
        .groupBy("country_id", "genre_id")
        .agg(
            count("*").alias("titles"),
            count_if(col("type") == MOVIE).alias("movies"),
            count_if(col("type") == SERIES).alias("series"),
        )
    )
    return (
        counts_df.join(
            catalogue.names("country").toDF("country_id", "country"), "country_id"
        )
        .join(catalogue.names("genre").toDF("genre_id", "genre"), "genre_id")
        .select("country", "genre", "titles", "movies", "series")
    )
