"""Parsing and validation of the flat title export, given as ``record_no`` and ``raw_record``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dayofmonth,
    desc,
    get,
    greatest,
    lpad,
    posexplode,
    size,
    struct,
    when,
    year,
)

from tallyhouse.functions.dates import parse_date
from tallyhouse.functions.fields import split_csv_fields, unquote
from tallyhouse.functions.numbers import first_number, parse_integer
from tallyhouse.functions.text import list_items, name_key, strip
from tallyhouse.operators.parsing import repartition_if_small, with_parsed
from tallyhouse.operators.routing import ValidationResult, screen
from tallyhouse.operators.selection import first_per_key
from tallyhouse.sources.workspace import materialize

# The export's fields, in order. ``genre`` is called ``listed_in`` in the source.
FIELDS = (
    "show_id",
    "type",
    "title",
    "director",
    "cast_member",
    "country",
    "date_added",
    "release_year",
    "rating",
    "duration",
    "genre",
    "description",
)

# The fields that hold comma-separated lists of names.
DIMENSIONS = ("director", "cast_member", "country", "genre")

MOVIE = "Movie"
SERIES = "TV Show"

# The alternative date format used in the export.
LONG_DATE = "MMMM d, yyyy"


def validate_records(
    records_df: DataFrame, whole_export: bool = True, store: bool = False
) -> ValidationResult:
    """Split raw records into accepted rows with trimmed fields and rejected rows with a reason.

    A valid record has at least twelve fields and an integer release year. Null and empty records
    are excluded from both outputs, as is a leading header row when ``whole_export`` is set.

    Args:
        store: materialize to the shared directory so a job reading both outputs parses only once.
    """
    non_empty_df = repartition_if_small(
        records_df.filter(col("raw_record") != ""), "record_no"
    )
    parsed_df = with_parsed(non_empty_df, fields=split_csv_fields(col("raw_record")))
    columns = {
        name: strip(unquote(get("fields", index))) for index, name in enumerate(FIELDS)
    }
    columns["release_year"] = parse_integer(columns["release_year"], "int")
    columns["field_count"] = size("fields")
    typed_df = parsed_df.withColumns(columns).select(
        "record_no", "raw_record", *columns
    )
    reject_conditions = {
        "too_few_fields": col("field_count") < len(FIELDS),
        "bad_release_year": col("release_year").isNull(),
    }
    if store:
        raw_if_rejected = when(greatest(*reject_conditions.values()), col("raw_record"))
        typed_df = materialize(typed_df.withColumn("raw_record", raw_if_rejected))
    accepted_df, rejected_df = screen(typed_df, reject_conditions)
    quarantine_df = rejected_df.select(
        "record_no", "reason", "field_count", "raw_record"
    )
    return ValidationResult(
        accepted_df.select("record_no", *FIELDS),
        drop_header(quarantine_df, records_df) if whole_export else quarantine_df,
    )


def drop_header(rejected_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Drop a header from the rejected rows if it has the lowest ``record_no`` in ``records_df``."""
    is_first_record = col("record_no") == records_df.agg(F.min("record_no")).scalar()
    first_field = get(split_csv_fields(col("raw_record")), 0)
    return rejected_df.filter(~(is_first_record & first_field.rlike("(?i)show_id")))


def latest_shows(accepted_df: DataFrame, date_formats: Sequence[str] = ()) -> DataFrame:
    """Return the latest record for each show, including its ``record_no``.

    The source duration field holds minutes for movies and seasons for series. Dates are parsed as
    ``yyyy-M-d`` or with any additional ``date_formats``, such as ``MMMM d, yyyy``.
    """
    latest_df = first_per_key(
        accepted_df.drop(*DIMENSIONS), ["show_id"], [desc("record_no")]
    )
    date_added = parse_date(col("date_added"), padded=False, other_formats=date_formats)
    duration = first_number(col("duration"))
    return latest_df.select(
        "show_id",
        "type",
        "title",
        lpad(dayofmonth(date_added).cast("string"), 2, "0").alias("date_added_day"),
        year(date_added).alias("date_added_year"),
        "release_year",
        "rating",
        when(col("type") == MOVIE, duration).alias("duration"),
        when(col("type") == SERIES, duration).alias("seasons"),
        "description",
        "record_no",
    )


def explode_mentions(
    accepted_df: DataFrame, dimension: str, ignore_accents: bool = False
) -> DataFrame:
    """Explode a list field into one row per name, including names from superseded records.

    Names with the same ``name_key`` (the lowercase name by default) refer to the same entity.
    """
    exploded_names = posexplode(list_items(col(dimension))).alias(
        "list_position", "entity_name"
    )
    mentions_df = accepted_df.select("show_id", "record_no", exploded_names)
    return mentions_df.withColumn("name_key", name_key("entity_name", ignore_accents))


def first_mentions(mentions_df: DataFrame) -> DataFrame:
    """Return the position and spelling of the first mention of each ``name_key``."""
    first_mention = F.min(struct("record_no", "list_position", "entity_name")).alias(
        "first"
    )
    return (
        mentions_df.groupBy("name_key").agg(first_mention).select("name_key", "first.*")
    )
