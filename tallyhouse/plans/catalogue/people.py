"""A directory of directors and cast members, deduplicated by name ignoring case and accents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, struct

from tallyhouse.operators.changes import assign_surrogate_keys
from tallyhouse.operators.routing import union_by_name
from tallyhouse.plans.catalogue.records import explode_mentions, validate_records
from tallyhouse.sources.lines import read_csv_records
from tallyhouse.sources.tables import ParquetTable
from tallyhouse.sources.workspace import materialized

# The list fields that contain people. Their order determines the first mention within a record.
ROLES = ("director", "cast_member")

IDENTITIES_SCHEMA = "person_id BIGINT, search_name STRING, person_name STRING"
PEOPLE_SCHEMA = f"""{IDENTITIES_SCHEMA},
    spellings BIGINT, titles_directed BIGINT, titles_acted BIGINT, titles_both BIGINT"""

_ORDER = ("record_no", "role", "list_position")


def refresh_people(
    records_df: DataFrame, target: str, ignore_accents: bool = True
) -> DataFrame:
    """Refresh the ``people`` table under ``target`` from a full export and return it.

    The accompanying ``person_identities`` table is append-only: new people get sequential surrogate
    keys in order of first mention, and their key and first spelling never change. Counts cover
    only this export, including superseded records, and are 0 for people who no longer appear in it.
    """
    spark = records_df.sparkSession
    accepted_df = validate_records(records_df).accepted
    identities_table = ParquetTable(
        spark, f"{target}/person_identities", IDENTITIES_SCHEMA
    )
    people_table = ParquetTable(spark, f"{target}/people", PEOPLE_SCHEMA)
    with materialized(
        accepted_df.select("record_no", "show_id", *ROLES)
    ) as name_lists_df:
        mentions_df = union_by_name(
            explode_mentions(name_lists_df, role, ignore_accents).withColumn(
                "role", lit(index)
            )
            for index, role in enumerate(ROLES)
        ).withColumnsRenamed({"name_key": "search_name", "entity_name": "person_name"})
        with materialized(
            _aggregate_spellings(mentions_df).join(
                _count_titles(mentions_df), "search_name"
            )
        ) as stats_df:
            identities_table.extend(
                lambda existing_df: assign_surrogate_keys(
                    existing_df, stats_df, "search_name", "person_id", _ORDER
                )
            )
            counts_df = stats_df.drop("person_name")
            people_table.replace(
                identities_table.read().join(counts_df, "search_name", "left").fillna(0)
            )
    return people_table.read()


def load_people_directory(
    spark: SparkSession,
    source: str,
    target: str,
    encoding: str = "ISO-8859-1",
    keep_accents: bool = False,
) -> DataFrame:
    """Build or refresh the directory of directors and cast members from a title export.

    Args:
        source: a CSV file, with or without a header, or a directory of part files.
        target: the output path. Existing people keep their IDs and first spellings.
        keep_accents: treat names that differ only in accents as different people.
    """
    return refresh_people(
        read_csv_records(spark, source, encoding), target, not keep_accents
    )


def _aggregate_spellings(mentions_df: DataFrame) -> DataFrame:
    """Count each person's ``spellings`` and keep the position and spelling of the first mention."""
    spellings_df = mentions_df.groupBy("search_name", "person_name").agg(
        F.min(struct(*_ORDER)).alias("place")
    )
    first_mention = F.min(struct("place", "person_name")).alias("first")
    counts_df = spellings_df.groupBy("search_name").agg(
        first_mention, count("*").alias("spellings")
    )
    return counts_df.select(
        "search_name", "first.place.*", "first.person_name", "spellings"
    )


def _count_titles(mentions_df: DataFrame) -> DataFrame:
    is_director = col("role") == ROLES.index("director")
    credits_df = mentions_df.groupBy("search_name", "show_id").agg(
        bool_or(is_director).alias("directed"), bool_or(~is_director).alias("acted")
    )
    return credits_df.groupBy("search_name").agg(
        count_if("directed").alias("titles_directed"),
        count_if("acted").alias("titles_acted"),
        count_if(col("directed") & col("acted")).alias("titles_both"),
    )
