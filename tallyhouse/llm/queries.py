"""Queries that run the corpus operators on a data directory, with compact, comparable results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    format_string,
    length,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from tallyhouse.llm.bpe import encode_and_decode
from tallyhouse.llm.columns import text_or_empty
from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.embedding_dedup import find_embedding_duplicates
from tallyhouse.llm.entities import ENTITIES
from tallyhouse.llm.extraction import extract_main_text
from tallyhouse.llm.filter_audit import (
    audit_filters,
    compute_document_metrics,
    standard_filters,
)
from tallyhouse.llm.neighbours import build_index, find_nearest_neighbours
from tallyhouse.llm.pii import find_personal_data
from tallyhouse.llm.quality import fit_quality_model, ratings_from_labels, score_quality
from tallyhouse.llm.resampling import rank_sampled_documents, score_importance
from tallyhouse.llm.sharding import (
    assign_shards,
    even_tree,
    compute_placement,
    assign_slots,
)
from tallyhouse.llm.simhash import find_near_duplicate_groups
from tallyhouse.llm.tables import read_corpus_table, tokenizer_path
from tallyhouse.llm.token_store import ids_crc32, read_token_store, write_token_store
from tallyhouse.llm.warc import resolve_archived_pages, read_archive, write_archive
from tallyhouse.sources.workspace import materialize, new_scratch_location

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"

# Storage overhead per document, in addition to its text.
ROW_OVERHEAD_BYTES = 16


def document_shards(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Return each document's shard and slot, and its shard after scaling out by one shard."""
    doc_stats = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text_or_empty()).cast("bigint") + ROW_OVERHEAD_BYTES).alias(
            "size"
        ),
        crc32(text_or_empty()).alias("text_crc32"),
    )
    sharded = assign_slots(
        materialize(assign_shards(doc_stats, even_tree(shards))), col("doc_id")
    )
    new_shard = compute_placement(col("doc_id"), even_tree(shards + 1))["shard"].alias(
        "grown_shard"
    )
    strategy = lit("key").alias("law")
    return sharded.select(
        *doc_stats.columns, strategy, "shard", "slot", new_shard, "region", "rack"
    )


def bpe_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its BPE ids and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    tokenized = encode_and_decode(docs, tokenizer_path(WORD_TOKENIZER, tokenizer_dir))
    return tokenized.select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's benchmark overlap: matched word count and matched items."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, n) for n in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Search all embeddings for the ``k`` nearest neighbours of those with ids divisible by 20."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        build_index(vectors), vectors.filter(col("vec_id") % 20 == 0), k
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts by kind and the offsets of all PII spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        labels = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return concat_ws(",", labels)

    return find_personal_data(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in ENTITIES
        ),
        sha2(format_spans(filter_spans(*ENTITIES)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, top-grade probability and ``keep`` flag."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored = score_quality(docs, fit_quality_model(docs, ratings_from_labels(labels)))
    keep = (col("tail_probability") >= 0.5).alias("keep")
    return scored.select("doc_id", "expected_grade", "tail_probability", keep)


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to a WARC archive and read back a listing of its contents."""
    archive_dir = str(new_scratch_location(spark))
    write_archive(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    return resolve_archived_pages(
        read_archive(spark, archive_dir, payloads=False).whole()
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing site boilerplate."""
    texts = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def stored_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token ids to ORC and read back each document's offset, token count and checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    path = str(new_scratch_location(spark))
    write_token_store(docs, path, tokenizer_path(BYTE_TOKENIZER, tokenizer_dir))
    checksum = ids_crc32(col("token_ids")).alias("ids_crc32")
    return read_token_store(spark, path).select("doc_id", "start", "n_tokens", checksum)


def importance_ranks(
    spark: SparkSession, data_dir: str, percent: int = 10
) -> DataFrame:
    """Return each document's importance weight for the benchmark, and its rank if sampled."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, n) for n in ("documents", "benchmark")
    )
    scored = score_importance(docs.select("doc_id", "text"), benchmark).drop("text")
    return rank_sampled_documents(scored, percent).drop("n_words")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what the five standard filters remove per language, at each step of every ordering."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return audit_filters(compute_document_metrics(docs), standard_filters(), labels)


def embedding_components(
    spark: SparkSession, data_dir: str, threshold: float = 0.95
) -> DataFrame:
    """Return each embedding's near-duplicate count and its connected component's smallest id."""
    vectors = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", "embedding"
    )
    return find_embedding_duplicates(vectors, threshold).drop("embedding")
