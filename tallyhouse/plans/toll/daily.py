"""Daily and backfill loads of toll deliveries, with line count reconciliation.

A delivery's date is the earliest date on which any part of it arrived.
"""

import re
from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    least,
    regexp_extract,
    substring_index,
)

from tallyhouse.functions.text import first_matching_label
from tallyhouse.operators.lookups import Lookup, enrich, keep_matching
from tallyhouse.plans.toll.deliveries import FILE_KINDS, write_consolidated
from tallyhouse.sources.filesystem import Location
from tallyhouse.sources.lines import add_line_numbers, scan_lines
from tallyhouse.sources.workspace import materialize


def get_delivery_dates(
    lines: DataFrame, first: date = date.min, last: date = date.max
) -> DataFrame:
    """Return each ``batch_id`` and its ``delivery_date`` within the inclusive date range."""
    delivery_dates = lines.groupBy("batch_id").agg(
        F.min("batch_date").alias("delivery_date")
    )
    return delivery_dates.filter(
        col("delivery_date").between(first.isoformat(), last.isoformat())
    )


def load_date_range(
    lines: DataFrame, output: str, first: date = date.min, last: date = date.max
) -> DataFrame:
    """Overwrite the output for deliveries in the date range and return counts per delivery.

    The report has input line counts for each file kind, ``stray_lines`` for unrecognized files,
    and the ``stored_rows`` and ``complete_rows`` (no nulls) in the output after the write.
    """
    batch_lookup = Lookup(
        materialize(get_delivery_dates(lines, first, last)), ["batch_id"], required=True
    )
    batch_lines = enrich(
        lines.filter(col("batch_date") >= first.isoformat()), batch_lookup
    )
    file_kind = col("file_kind")
    input_counts = batch_lines.groupBy("batch_id", "delivery_date").agg(
        *(count_if(file_kind == kind).alias(f"{kind}_lines") for kind in FILE_KINDS),
        (count("*") - count_if(file_kind.isin(*FILE_KINDS))).alias("stray_lines"),
    )
    output_rows = write_consolidated(batch_lines, output)
    rows_in_range = output_rows.filter(
        _batch_id_range_filter(col("batch_id"), batch_lookup.table)
    )
    is_complete = least(*map(isnotnull, output_rows.columns))
    output_counts = rows_in_range.groupBy("batch_id").agg(
        count("*").alias("stored_rows"), count_if(is_complete).alias("complete_rows")
    )
    return materialize(input_counts.join(output_counts, "batch_id", "left").fillna(0))


def read_deliveries(
    spark: SparkSession,
    folder: str,
    file_patterns: Mapping[str, str],
    first: date,
    last: date,
) -> DataFrame:
    """Read the lines of deliveries in the date range, skipping files outside their batch ID range.

    Lists the whole folder once, then lists only the date partitions containing those deliveries.

    Raises:
        ValueError: if two files in a delivery match the same entry in ``file_patterns``.
    """
    listing = spark.read.format("binaryFile").load(folder, recursiveFileLookup=True)
    files = listing.select("path").withColumns(
        _parse_path_columns(col("path"), file_patterns)
    )
    batch_ids = materialize(get_delivery_dates(files, first, last).select("batch_id"))
    batch_files = keep_matching(files, batch_ids)
    recognized_files = batch_files.filter(col("file_kind").isin(*FILE_KINDS))
    paths = recognized_files.groupBy("batch_id", "file_kind").agg(
        F.min("path").alias("one"), F.max("path").alias("another")
    )
    if duplicate := paths.filter("one != another").first():
        raise ValueError(
            f"two {duplicate.file_kind} files: {duplicate.one} and {duplicate.another}"
        )

    file_filter = _batch_id_range_filter(
        _parse_path_columns(col("_metadata.file_path"), file_patterns)["batch_id"],
        batch_ids,
    )
    lines = add_line_numbers(
        scan_lines(
            spark,
            _day_partition_globs(batch_files, folder),
            files=file_filter,
            nested=True,
        )
    )
    batch_lines = keep_matching(
        lines.withColumns(_parse_path_columns(col("file_path"), file_patterns)),
        batch_ids,
    )
    return batch_lines.withColumnRenamed("line", "raw_line").drop("file_path")


def consolidate_deliveries(
    spark: SparkSession,
    source: str,
    output: str,
    day: str | None = None,
    until: str | None = None,
    vehicle_file: str = "vehicle%.csv",
    plaza_file: str = "%plaza%.tsv",
    payment_file: str = "payment%.txt",
) -> DataFrame:
    """Consolidate each delivery's three toll files into CSV rows and report its line counts.

    Args:
        source: the root of the ``batch_date=<day>/batch_id=<number>`` partitions, or one partition.
        output: the output folder. A retry overwrites only the deliveries being loaded.
        day: the date to load, or the start date with ``until``, as yyyy-mm-dd. Defaults to all dates.
        until: the inclusive end date of a backfill.
        vehicle_file: a LIKE pattern for the file name, as are ``plaza_file`` and ``payment_file``.
            Lines from unmatched files are reported as ``stray_lines``.
    """
    first = date.fromisoformat(day) if day else date.min
    last = date.fromisoformat(until or day) if until or day else date.max
    file_patterns = dict(zip(FILE_KINDS, (vehicle_file, plaza_file, payment_file)))
    return load_date_range(
        read_deliveries(spark, source, file_patterns, first, last), output, first, last
    )


def _day_partition_globs(files: DataFrame, folder: str) -> list[str]:
    """Return escaped globs for the files' date partitions, or ``[folder]`` if any is not under it."""
    partitions = files.select(
        regexp_extract("path", "(.*?/batch_date=[^/]+)/", 1)
    ).distinct()
    partition_paths = [path for (path,) in partitions.collect()]
    root = f"{Location(files.sparkSession, folder)}/"
    if not all(path.startswith(root) for path in partition_paths):
        return [folder]
    return sorted(re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path) for path in partition_paths)


def _batch_id_range_filter(batch_id: Column, deliveries: DataFrame) -> Column:
    """Build a min/max batch ID predicate to prune a scan.

    IDs increase over time, so this skips most other deliveries. A join must remove the rest.
    """
    return batch_id.between(
        *deliveries.agg(F.min("batch_id"), F.max("batch_id")).first()
    )


def _parse_path_columns(
    path: Column, file_patterns: Mapping[str, str]
) -> dict[str, Column]:
    file_name = substring_index(path, "/", -1)
    return {
        "batch_id": regexp_extract(path, ".*/batch_id=([^/]+)/", 1).try_cast("bigint"),
        "batch_date": regexp_extract(path, ".*/batch_date=([^/]+)/", 1).try_cast(
            "date"
        ),
        "file_kind": first_matching_label(
            {kind: file_name.like(pattern) for kind, pattern in file_patterns.items()},
            "stray",
        ),
    }
