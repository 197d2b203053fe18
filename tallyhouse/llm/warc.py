"""Write web pages to WARC files, and read archives while skipping only the corrupt byte ranges.

Tasks stream the files through Arrow's file systems, so archives can be of any size and be stored on
a shared disk, HDFS, S3 or GCS.
"""

import gzip
import io
import logging
import math
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from string import punctuation
from typing import NamedTuple
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnull,
    lag,
    least,
    length,
    lit,
    md5,
    regexp_replace,
    sequence,
    sha2,
    struct,
    to_json,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.warc_format import (
    CorruptRange,
    Record,
    format_record,
    recover_records,
    format_sha1_digest,
)
from tallyhouse.llm.workers import BATCH_BYTES, configure_executors
from tallyhouse.operators.lookups import Lookup, enrich
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.filesystem import Location
from tallyhouse.sources.workspace import materialize

log = logging.getLogger(__name__)

HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

# Approximate in-memory size of a row, excluding its payload.
_ROW_BYTES = 1024

_ENTRIES_SCHEMA = """
    file STRING, split BIGINT, start BIGINT, end BIGINT, fault STRING, fields MAP<STRING, STRING>,
    payload BINARY, payload_bytes BIGINT, payload_digest STRING"""


class ArchiveReadResult(NamedTuple):
    """An archive's contents. Both tables include the ``file`` and byte range ``start`` to ``end``.

    Attributes:
        records: the valid records, with their ``fields``, their ``payload``, its size in
            ``payload_bytes`` and its base32 SHA-1 as ``payload_digest``.
        gaps: the quarantined byte ranges, with the first error detected in ``fault``.
    """

    records: DataFrame
    gaps: DataFrame

    def whole(self) -> DataFrame:
        """Return the records, raising ``OSError`` if the archive has any corrupt range."""
        if gap := self.gaps.first():
            raise OSError(
                f"{gap.file} is damaged from byte {gap.start} to {gap.end}: {gap.fault}"
            )
        return self.records


def write_archive(
    pages_df: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> None:
    """Write each row of ``page_id``, ``url`` and ``html`` as a WARC record in its own gzip member.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest
    id becomes a response record and the others become revisit records. Null html is written as an
    empty payload and a null url as ``about:blank``. Null ids sort last and are omitted from their
    records. Exact duplicate rows produce duplicate records, and other columns are dropped. The
    folder must not already exist; a ``_SUCCESS`` marker is written on completion.
    """
    spark = pages_df.sparkSession
    configure_executors(spark)
    target = Location(spark, folder)
    if target.exists():
        raise FileExistsError(folder)
    target.make_folder()

    html = coalesce("html", lit("")).cast("binary").alias("payload")
    url = coalesce("url", lit("about:blank")).alias("url")
    records_df = pages_df.select("page_id", url, html).withColumn(
        "content", sha2("payload", 256)
    )
    records_df = records_df.withColumn(
        "record_id", _record_id("page_id", "url", "content")
    )
    first_page = F.min(
        struct(isnull("page_id").alias("unnamed"), "page_id", "record_id", "url")
    )
    by_content = records_df.where(length("payload") >= min_revisit_bytes).groupBy(
        "content"
    )
    duplicates_df = by_content.agg(
        first_page.alias("first"), count("*").alias("pages")
    ).where("pages > 1")
    enriched_df = enrich(
        records_df, Lookup(materialize(duplicates_df.drop("pages")), ["content"])
    )

    timestamp = (captured_at or datetime.now()).astimezone(timezone.utc)
    write_partition = partial(
        _write_files, str(target), f"{timestamp:%Y-%m-%dT%H:%M:%SZ}"
    )
    enriched_df.mapInArrow(write_partition, "file STRING").write.format("noop").mode(
        "append"
    ).save()
    (target / "_SUCCESS").touch()


def read_archive(
    spark: SparkSession, path: str, payloads: bool = True, split_bytes: int = 2**27
) -> ArchiveReadResult:
    """Read the ``.warc`` and ``.warc.gz`` files at a path, recovering all valid records.

    A record of any size is valid if its version line, required fields, length and block digest all
    pass validation. All other bytes are logged and reported in ``gaps``. So is a gzip member that
    is truncated, fails its checksum or contains a corrupt record, although its valid records are
    still recovered. An empty file produces no rows.

    Args:
        payloads: whether to return the payloads, or only their sizes and digests.
        split_bytes: larger files are read by multiple tasks, each of which finds its first record
            with the same scan used to recover from corruption. Does not affect the result.
    """
    configure_executors(spark)
    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    files_df = reader.load(path).selectExpr(
        "path AS file", "0L AS first", "length - 1 AS last"
    )
    schema = StructType.fromDDL(_ENTRIES_SCHEMA)
    read_partition = partial(_read_splits, to_arrow_schema(schema), payloads)
    if files_df.where(col("last") >= split_bytes).isEmpty():
        entries_df = materialize(files_df.mapInArrow(read_partition, schema))
    else:
        first_pass_df = materialize(
            _plan_splits(files_df, split_bytes).mapInArrow(read_partition, schema)
        )
        overlaps_df = materialize(_find_files_with_overlaps(first_pass_df))
        retry_files_df = files_df.join(overlaps_df, "file", "left_semi").repartition(
            get_shuffle_partitions(spark), "file"
        )
        retry_entries_df = materialize(
            retry_files_df.mapInArrow(read_partition, schema)
        )
        entries_df = first_pass_df.join(overlaps_df, "file", "left_anti").unionByName(
            retry_entries_df
        )
    gaps_df = entries_df.where("fault IS NOT NULL").select(
        "file", "start", "end", "fault"
    )
    return ArchiveReadResult(
        entries_df.where("fault IS NULL").drop("fault", "split"), gaps_df
    )


def resolve_archived_pages(records_df: DataFrame) -> DataFrame:
    """Return each response and revisit record with the size and digest of its full payload.

    A revisit gets both from the original response, whose ``page_id`` is returned as ``refers_to``.
    All three columns are null if that response is missing.
    """
    fields = col("fields")
    pages_df = records_df.select(
        fields["page-id"].try_cast("bigint").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        fields["warc-type"].alias("record_type"),
        fields["warc-target-uri"].alias("url"),
        coalesce(fields["warc-refers-to"], fields["warc-record-id"]).alias("original"),
    )
    responses_df = pages_df.where("record_type = 'response'")
    originals_df = responses_df.selectExpr(
        "original", "page_id AS refers_to", "payload_bytes", "payload_digest"
    )
    revisits_df = pages_df.where("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest"
    )
    resolved_df = enrich(revisits_df, Lookup(originals_df.distinct(), ["original"]))
    combined_df = responses_df.unionByName(resolved_df, allowMissingColumns=True)
    return combined_df.select(*pages_df.columns[:4], "refers_to", "url")


def _record_id(*columns: str) -> Column:
    """Build a deterministic, name-based UUID so that task retries write the same ids."""
    digest = md5(to_json(struct(*columns)))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _format_page_record(page: dict, date: str) -> bytes:
    payload, original = page["payload"], page["first"]
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"], safe=punctuation),
        "WARC-Payload-Digest": format_sha1_digest(payload),
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = HTTP_HEADER_TEMPLATE % len(payload)
    if original is None or original["record_id"] == page["record_id"]:
        return format_record(fields, http_header + payload)
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": quote(original["url"], safe=punctuation),
        "WARC-Refers-To-Date": date,
    }
    return format_record(fields | revisit_fields, http_header)


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    parts = urlsplit(quote(uri, safe="/:@"))
    scheme = {"s3a": "s3"}.get(parts.scheme, parts.scheme)
    return FileSystem.from_uri(f"{scheme}://{parts.netloc}{parts.path}")


def _write_files(
    folder: str, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write a non-empty partition to a hidden temp file, then rename it over any prior attempt."""
    (fs, base_path), task = _resolve_file_system(folder), TaskContext.get()
    pages = (page for batch in batches for page in batch.to_pylist())
    members = (
        gzip.compress(_format_page_record(page, date), 6, mtime=0) for page in pages
    )
    for first_member in members:
        name = f"part-{task.partitionId():05d}.warc.gz"
        temp_path = f"{base_path}/.{name}.{task.taskAttemptId()}"
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=BATCH_BYTES
        ) as file:
            file.writelines(chain([first_member], members))
        fs.move(temp_path, f"{base_path}/{name}")
        yield pa.record_batch({"file": [name]})


def _plan_splits(files_df: DataFrame, split_bytes: int) -> DataFrame:
    """Compute each split's ``first`` and ``last`` byte, with about one split of data per task."""
    non_empty_df = files_df.where("last >= 0")
    parallelism = files_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        math.ceil(non_empty_df.agg(F.sum("last")).first()[0] / split_bytes), parallelism
    )
    starts_df = non_empty_df.withColumn(
        "first", explode(sequence("first", "last", lit(split_bytes)))
    )
    splits_df = starts_df.withColumn(
        "last", least("last", col("first") + split_bytes - 1)
    )
    return splits_df.repartitionByRange(num_partitions, "file", "first")


def _find_files_with_overlaps(entries_df: DataFrame) -> DataFrame:
    """Find files that must be re-read unsplit because a split parsed payload bytes as a record.

    This happens only when a record contains an uncompressed archive. Otherwise each split starts
    exactly where the previous one ends, so the result matches a sequential read.
    """
    split_ranges_df = entries_df.groupBy("file", "split").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    previous_end = lag("end", default=0).over(
        Window.partitionBy("file").orderBy("split")
    )
    boundaries_df = split_ranges_df.withColumn("handed_over", previous_end)
    return boundaries_df.where("start != handed_over").select("file").distinct()


def _read_splits(
    schema: pa.Schema, payloads: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for split in chain.from_iterable(batch.to_pylist() for batch in batches):
        fs, path = _resolve_file_system(split["file"])
        with io.BufferedReader(fs.open_input_file(path), BATCH_BYTES) as file:
            for entry in recover_records(file, payloads, split["first"], split["last"]):
                rows.append(_row(split["file"], entry) | {"split": split["first"]})
                buffered_bytes += _ROW_BYTES + rows[-1].get("payload_bytes", 0)
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _row(uri: str, entry: Record | CorruptRange) -> dict:
    base_row = {"file": uri, "start": entry.start, "end": entry.end}
    if isinstance(entry, CorruptRange):
        log.warning("quarantined bytes %d to %d (%s) of %s", *entry, uri)
        return base_row | {"fault": entry.fault}
    return base_row | {
        "fields": entry.fields,
        "payload": entry.payload,
        "payload_bytes": entry.payload_bytes,
        "payload_digest": entry.payload_digest,
    }
