"""ORC store of token ids in document order, for training jobs to read in parallel.

A store contains ``documents``, with one file per ``doc_id`` range, and ``parts``, an index with one
row per file. Ids and lengths are run-length encoded integers. Files are split into stripes that
separate tasks can read; stripe statistics, row indexes and a Bloom filter on ``doc_id`` let
predicates on that column skip non-matching row groups.
"""

import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, spark_partition_id, xxhash64

from tallyhouse.llm.batch_tokenizer import BatchTokenizer
from tallyhouse.llm.columns import text_or_empty
from tallyhouse.llm.workers import configure_executors
from tallyhouse.operators.lookups import Lookup, enrich

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, part INT, offset BIGINT, n_tokens BIGINT, token_ids ARRAY<INT>"
)
PARTS_SCHEMA = "part INT, first_doc_id BIGINT, last_doc_id BIGINT, part_tokens BIGINT, part_start BIGINT"


def write_token_store(
    docs_df: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int = 0,
    stripe_bytes: int = 16 * 1024 * 1024,
    index_stride: int = 1000,
) -> None:
    """Tokenize each document in full, append ``end_id``, and write the ids sorted by ``doc_id``.

    Null or empty text produces only the end id. Null document ids sort first, ties are broken by a
    hash of the text, and duplicate rows are preserved. Other columns are dropped. The path must not
    already exist.

    Args:
        index_stride: documents per row group, the unit that indexes and Bloom filters can skip.
    """
    spark = docs_df.sparkSession
    configure_executors(spark)
    tokenizer_json = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _load_worker_tokenizer(tokenizer_json.value)
        tokens_written = 0
        for batch in batches:
            ids = _append_end_id(tokenizer.encode(batch["text"]), end_id)
            offsets = ids.offsets.to_numpy().astype(np.int64)
            columns = [
                batch["doc_id"],
                batch["part"],
                tokens_written + offsets[:-1],
                np.diff(offsets),
                ids,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "part", "offset", "n_tokens", "token_ids"]
            )
            tokens_written += offsets[-1]

    # Sort before tokenizing, because range partitioning evaluates its input again to sample it.
    sort_keys = ["doc_id", xxhash64("text")]
    texts_df = docs_df.select(
        col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )
    sorted_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    options = {
        "compression": "zstd",
        # Format version 0.12 uses the more compact RLE v2 encoding.
        "orc.write.format": "0.12",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": min(index_stride, 1000),
        "orc.create.index": True,
        "orc.row.index.stride": index_stride,
        "orc.bloom.filter.columns": "doc_id",
    }
    partitioned_df = sorted_df.withColumn("part", spark_partition_id())
    partitioned_df.mapInArrow(encode_batches, DOCUMENTS_SCHEMA).write.options(
        **options
    ).orc(f"{path}/documents")
    _build_part_index(_read_documents(spark, path)).write.orc(f"{path}/parts")


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Read ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``token_ids``.

    An interrupted write leaves no ``parts`` index, so an incomplete store can't be read.
    """
    part_offsets_df = (
        spark.read.schema(PARTS_SCHEMA)
        .orc(f"{path}/parts")
        .select("part", "part_start")
    )
    enriched_df = enrich(
        _read_documents(spark, path), Lookup(part_offsets_df, ["part"], copies=1)
    )
    return enriched_df.selectExpr(
        "doc_id", "part_start + offset AS start", "n_tokens", "token_ids"
    )


def ids_crc32(token_ids: Column) -> Column:
    """Compute the unsigned CRC-32 of an id array encoded as little-endian 32-bit integers."""

    @arrow_udf("bigint")
    def checksums(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.values.to_numpy().astype("<u4")
        bounds = pairwise(id_lists.offsets.to_pylist())
        return pa.array(
            [zlib.crc32(ids[start:end]) for start, end in bounds], pa.int64()
        )

    return checksums(token_ids)


@lru_cache(maxsize=1)
def _load_worker_tokenizer(description: str) -> BatchTokenizer:
    return BatchTokenizer(description)


def _append_end_id(id_lists: pa.LargeListArray, end_id: int) -> pa.ListArray:
    offsets = id_lists.offsets.to_numpy()
    ids = np.insert(id_lists.values.to_numpy(), offsets[1:], end_id)
    return pa.ListArray.from_arrays(offsets + np.arange(len(offsets)), ids)


def _read_documents(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(DOCUMENTS_SCHEMA).orc(f"{path}/documents")


def _build_part_index(docs_df: DataFrame) -> DataFrame:
    parts_df = docs_df.groupBy("part").agg(
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
        F.sum("n_tokens").alias("part_tokens"),
    )
    # An unpartitioned window is safe: there is one row per shuffle partition at any data size.
    cumulative_tokens = F.sum("part_tokens").over(Window.orderBy("part"))
    return parts_df.withColumn("part_start", cumulative_tokens - col("part_tokens"))
