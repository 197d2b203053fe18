"""Corpus operators wrapped as directory-to-directory jobs that a scheduler can chain.

Sources are Parquet unless stated otherwise. The target must not exist: jobs never overwrite data.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, make_valid_utf8, xxhash64

from tallyhouse.llm.bpe import encode_texts
from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.embedding_dedup import drop_embedding_duplicates
from tallyhouse.llm.extraction import extract_main_text
from tallyhouse.llm.filter_audit import (
    audit_filters,
    compute_document_metrics,
    standard_filters,
)
from tallyhouse.llm.neighbours import (
    build_index,
    calibrate_ratio,
    find_nearest_neighbours,
)
from tallyhouse.llm.pii import redact_personal_data
from tallyhouse.llm.quality import (
    fit_quality_model,
    filter_by_quality,
    ratings_from_labels,
)
from tallyhouse.llm.resampling import HashedNgrams, resample
from tallyhouse.llm.sharding import even_tree, write_shards
from tallyhouse.llm.simhash import drop_near_duplicates
from tallyhouse.llm.token_store import write_token_store
from tallyhouse.llm.warc import read_archive, write_archive


class Kept(NamedTuple):
    """A job's input and output row counts."""

    read: int
    written: int


class ExtractionCounts(NamedTuple):
    """The number of extracted documents and quarantined byte ranges in an archive."""

    documents: int
    gaps: int


def archive_pages(
    spark: SparkSession, source: str, target: str, min_revisit_bytes: int = 0
) -> None:
    """Write pages with ``page_id``, ``url`` and ``html`` columns as WARC files.

    Args:
        min_revisit_bytes: duplicate payloads of at least this size are stored only once.
    """
    write_archive(spark.read.parquet(source), target, min_revisit_bytes)


def extract_documents(
    spark: SparkSession, source: str, target: str
) -> ExtractionCounts:
    """Extract main text from WARC files into ``documents`` and record corrupt ranges in ``gaps``.

    Each response record yields a document; revisit records are duplicates and are skipped. Payloads
    are decoded as UTF-8. ``doc_id`` is the record's Page-ID, falling back to a hash of its record id.
    """
    (records, gaps), fields = read_archive(spark, source), col("fields")
    page_id = coalesce(
        fields["page-id"].try_cast("bigint"), xxhash64(fields["warc-record-id"])
    )
    pages = records.filter(fields["warc-type"] == "response").select(
        page_id.alias("page_id"),
        fields["warc-target-uri"].alias("url"),
        make_valid_utf8(col("payload").cast("string")).alias("html"),
    )
    documents = extract_main_text(pages).withColumnRenamed("page_id", "doc_id")
    return ExtractionCounts(
        _store(documents, f"{target}/documents"), _store(gaps, f"{target}/gaps")
    )


def filter_quality(
    spark: SparkSession,
    source: str,
    labels: str,
    target: str,
    min_probability: float = 0.5,
) -> Kept:
    """Train a quality model on the labelled documents and use it to filter the corpus.

    Args:
        labels: a table of ``doc_id`` with ``quality`` and ``toxic``, each 0 or 1.
    """
    docs = spark.read.parquet(source)
    model = fit_quality_model(docs, ratings_from_labels(spark.read.parquet(labels)))
    return Kept(
        docs.count(),
        _store(filter_by_quality(docs, model, min_probability=min_probability), target),
    )


def deduplicate(
    spark: SparkSession,
    source: str,
    target: str,
    shingle_words: int = 4,
    max_distance: int = 4,
) -> Kept:
    """Keep one document per cluster, linking SimHashes that differ by at most ``max_distance`` bits."""
    docs = spark.read.parquet(source)
    return Kept(
        docs.count(),
        _store(drop_near_duplicates(docs, shingle_words, max_distance), target),
    )


def decontaminate(
    spark: SparkSession,
    source: str,
    benchmark: str,
    target: str,
    window_words: int = 10,
    field: Sequence[str] = (),
) -> Kept:
    """Drop the documents that share ``window_words`` consecutive words with a benchmark item.

    Args:
        field: a text column of the benchmark, such as question or answer; defaults to ``text``.
    """
    docs = spark.read.parquet(source)
    benchmark_items = spark.read.parquet(benchmark)
    clean_docs = drop_contaminated(
        docs, benchmark_items, window_words=window_words, fields=field or ["text"]
    )
    return Kept(docs.count(), _store(clean_docs, target))


def redact(
    spark: SparkSession, source: str, target: str, known: str | None = None
) -> Kept:
    """Replace personal data in the documents with placeholders.

    Args:
        known: a table of seed identifiers, in a ``value`` column, used to discover more.
    """
    docs = spark.read.parquet(source)
    seeds = spark.read.parquet(known) if known else None
    return Kept(docs.count(), _store(redact_personal_data(docs, known=seeds), target))


def encode(spark: SparkSession, source: str, tokenizer_file: str, target: str) -> Kept:
    """Write the documents with their packed BPE ``token_ids``."""
    docs = spark.read.parquet(source)
    return Kept(docs.count(), _store(encode_texts(docs, tokenizer_file), target))


def store_tokens(
    spark: SparkSession, source: str, tokenizer_file: str, target: str, end_id: int = 0
) -> None:
    """Write the documents' token ids as an indexed ORC store, ordered by document id."""
    write_token_store(spark.read.parquet(source), target, tokenizer_file, end_id)


def shard(spark: SparkSession, source: str, target: str, shards: int = 40) -> None:
    """Partition the documents into equally sized shards, with one directory per shard."""
    write_shards(spark.read.parquet(source), even_tree(shards), target)


def find_neighbours(
    spark: SparkSession,
    source: str,
    queries: str,
    target: str,
    k: int = 20,
    recall: float = 0.97,
) -> Kept:
    """Write each query's ``k`` nearest neighbours; both tables have ``vec_id`` and ``embedding``.

    Args:
        recall: the target recall, measured on a sample of the queries.
    """
    index = build_index(spark.read.parquet(source))
    query_vectors = spark.read.parquet(queries)
    neighbours = find_nearest_neighbours(
        index, query_vectors, k, calibrate_ratio(index, query_vectors, k, recall)
    )
    return Kept(query_vectors.count(), _store(neighbours, target))


def draw_sample(
    spark: SparkSession,
    source: str,
    examples: str,
    target: str,
    percent: int = 10,
    min_words: int = 20,
    run_words: int = 1,
    seed: int = 2024,
) -> Kept:
    """Sample a percentage of the documents, favouring those whose n-grams resemble the examples.

    Args:
        examples: a table whose ``text`` column represents the target distribution.
        run_words: the maximum length of an n-gram feature, in words.
    """
    docs = spark.read.parquet(source)
    example_docs = spark.read.parquet(examples)
    sampled_docs = resample(
        docs, example_docs, percent, min_words, HashedNgrams(run_words), seed
    )
    return Kept(docs.count(), _store(sampled_docs, target))


def audit(
    spark: SparkSession,
    source: str,
    labels: str,
    target: str,
    part: str = "lang",
    min_words: int = 200,
) -> Kept:
    """Write a report of what the five standard filters would remove in every possible order.

    Args:
        labels: a table of ``doc_id`` with ``quality`` and ``toxic``, each 0 or 1.
        part: the column to group the audit by.
    """
    docs = spark.read.parquet(source)
    filters = standard_filters(min_words)
    report = audit_filters(
        compute_document_metrics(docs, part), filters, spark.read.parquet(labels)
    )
    return Kept(docs.count(), _store(report, target))


def deduplicate_embeddings(
    spark: SparkSession, source: str, target: str, threshold: float = 0.95
) -> Kept:
    """Keep one row per cluster, linking embeddings with cosine similarity of at least ``threshold``."""
    vectors = spark.read.parquet(source)
    return Kept(
        vectors.count(), _store(drop_embedding_duplicates(vectors, threshold), target)
    )


def _store(df: DataFrame, path: str) -> int:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).count()


JOBS = (
    archive_pages,
    extract_documents,
    filter_quality,
    deduplicate,
    decontaminate,
    redact,
    encode,
    store_tokens,
    shard,
    find_neighbours,
    draw_sample,
    audit,
    deduplicate_embeddings,
)
