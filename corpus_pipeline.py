"""Corpus pipeline: quality-filter, deduplicate, decontaminate, redact and tokenize raw documents.

Each stage takes a SparkSession, the previous stage's output and the input table directory. Its
result is checkpointed as Parquet in shared storage, so losing an executor reruns only its own tasks.

The quality stage drops null and blank texts. When later stages run standalone, they deduplicate
these texts to one row, find no matches in them and produce no tokens. Duplicate rows are removed by
deduplication. Long texts are not truncated, extra columns pass through, and empty input gives empty
output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, struct

from tallyhouse.llm.bpe import encode_and_decode
from tallyhouse.llm.columns import columns_except
from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.pii import redact_personal_data
from tallyhouse.llm.quality import (
    fit_quality_model,
    filter_by_quality,
    ratings_from_labels,
)
from tallyhouse.llm.queries import WORD_TOKENIZER
from tallyhouse.llm.simhash import drop_near_duplicates
from tallyhouse.llm.tables import read_corpus_table, tokenizer_path
from tallyhouse.sources.workspace import new_scratch_location


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled documents and drop likely toxic or low-quality documents."""
    ratings = ratings_from_labels(read_corpus_table(spark, sf_dir, "labels"))
    return filter_by_quality(
        docs, fit_quality_model(read_corpus_table(spark, sf_dir, "documents"), ratings)
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per SimHash cluster (4-word shingles, Hamming distance up to 4)."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a 10-word n-gram with a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``."""
    return redact_personal_data(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add packed ``token_ids``, the token count, and SHA-256 hashes of the ids and decoded text."""
    output_columns = ("token_ids", "n_tokens", "ids_sha256", "decoded_sha256")
    nested_df = docs.select(
        struct(*columns_except(docs, output_columns)).alias("row"), "text"
    )
    encoded_df = encode_and_decode(nested_df, tokenizer_path(WORD_TOKENIZER))
    exprs = (
        col("token_ids"),
        col("n_tokens"),
        sha2("token_ids", 256),
        sha2("decoded", 256),
    )
    return encoded_df.select(
        "row.*", *(expr.alias(name) for expr, name in zip(exprs, output_columns))
    )


STAGES = [
    ("quality_classifier", select_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("pii_redaction", redact),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, retaining only the latest checkpoint."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_dir = None
    for _, stage in STAGES:
        stage_df = stage(spark, docs, sf_dir)
        stage_dir = new_scratch_location(spark)
        stage_df.write.parquet(str(stage_dir))
        if previous_dir:
            previous_dir.remove()
        docs = spark.read.schema(stage_df.schema).parquet(str(stage_dir))
        previous_dir = stage_dir
    return docs
