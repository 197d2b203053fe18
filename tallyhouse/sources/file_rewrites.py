"""Copy-on-write deletes for a Parquet directory, rewriting only the affected files.

Replacements are first staged in one directory per source file, then published by renaming, so each
retained row is written once. Replaced files are archived intact rather than deleted.
"""

import json
from collections.abc import Collection
from hashlib import sha256
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, sha2, substring

from tallyhouse.sources.filesystem import Location

SOURCE_FILE = "_source_file"

# Replacement files are staged under, and prefixed with, a truncated hash of the source file's path.
_TAG, _TAG_DIGITS = "successor_of", 32

_TARGETS_FILE = "_targets.json"


def with_source_file(df: DataFrame) -> DataFrame:
    """Add the ``SOURCE_FILE`` column to a file scan. Filtering on it prunes the other files."""
    return df.withColumn(SOURCE_FILE, col("_metadata.file_path"))


def stage_files(
    retained_rows: DataFrame,
    files: Collection[str],
    table: Location,
    staging_dir: Location,
) -> None:
    """Stage replacements for ``files``, each containing the retained rows with that ``SOURCE_FILE``."""
    tagged = retained_rows.withColumn(
        _TAG, substring(sha2(SOURCE_FILE, 256), 1, _TAG_DIGITS)
    )
    tagged.drop(SOURCE_FILE).write.parquet(str(staging_dir), partitionBy=_TAG)

    def get_relative_path(file: str) -> str:
        return str(Location(retained_rows.sparkSession, unquote(file))).removeprefix(
            f"{table}/"
        )

    targets = {
        sha256(f.encode()).hexdigest()[:_TAG_DIGITS]: get_relative_path(f)
        for f in files
    }
    if not staging_dir.names():
        # Write an empty file to preserve the schema in case the table has no other files left.
        retained_rows.drop(SOURCE_FILE).limit(0).write.parquet(
            str(staging_dir / f"{_TAG}={min(targets)}")
        )
    (staging_dir / _TARGETS_FILE).write(json.dumps(targets).encode())


def publish_files(
    staging_dir: Location, table: Location, archive_dir: Location
) -> None:
    """Move staged files into the table, resuming an interrupted publish if necessary.

    A file moves to ``archive_dir`` only after its replacements are in place, so retained rows are
    never missing.
    """
    for tag, target in _targets(staging_dir).items():
        old_file = table / target
        replacement_dir = staging_dir / f"{_TAG}={tag}"
        for name in replacement_dir.names():
            (replacement_dir / name).move_to(old_file.parent / f"{tag}-{name}")
        if old_file.exists():
            (archive_dir / target).parent.make_folder()
            old_file.move_to(archive_dir / target)


def exclude_uncommitted_files(
    df: DataFrame, staging_dir: Location, table: Location
) -> DataFrame:
    """Exclude replacements whose source file still exists, so a partial publish yields no duplicates."""
    uncommitted_tags = [
        tag
        for tag, target in _targets(staging_dir).items()
        if (table / target).exists()
    ]
    return df.filter(
        ~substring("_metadata.file_name", 1, _TAG_DIGITS).isin(uncommitted_tags)
    )


def _targets(staging_dir: Location) -> dict[str, str]:
    return json.loads((staging_dir / _TARGETS_FILE).read())
