"""Importance resampling of documents towards a target distribution (Xie et al., 2023).

Word n-grams are hashed into a fixed number of buckets. One array holds each bucket's log ratio of
target to corpus probability, and a document's weight is the sum of its features' log ratios.
Adding Gumbel noise and taking the top scores gives a weighted sample without replacement.

Weights and scores are integers in thousandths of a nat, so they are exact regardless of
partitioning. The noise is derived from a hash of the id, so task retries are deterministic.

Null or empty texts have no features and a weight of 0. Long texts are not truncated, and rows are
not deduplicated. Ties go to the smaller ``doc_id``; a null id is hashed as an empty string and
sorts last in a tie. An empty target is treated as a uniform distribution over the buckets.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, islice
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    conv,
    floor,
    isnull,
    lit,
    ln,
    monotonically_increasing_id,
    sha2,
    struct,
    substring,
)

from tallyhouse.llm.columns import columns_except, text_or_empty
from tallyhouse.llm.quickselect import key_literal, find_kth_smallest
from tallyhouse.llm.workers import configure_executors, with_python_columns
from tallyhouse.operators.ordering import with_position
from tallyhouse.sources.workspace import materialize

UNITS_PER_NAT = 1000

# Translation table for UTF-8 bytes: lowercases A-Z and maps non-alphanumeric ASCII to spaces.
_WORD_BYTES = re.sub(rb"[^0-9a-z\x80-\xff]", b" ", bytes(range(256)).lower())


@dataclass(frozen=True)
class HashedNgrams:
    """Feature extractor that hashes n-grams of 1 to ``longest`` words into ``buckets``."""

    longest: int = 1
    buckets: int = 10_000

    def of(self, text: bytes) -> tuple[int, np.ndarray]:
        """Return the text's word count and the bucket of each n-gram."""
        words = text.translate(_WORD_BYTES).split()
        ngrams = (
            map(
                b" ".join,
                zip(*(islice(words, offset, None) for offset in range(length))),
            )
            for length in range(2, self.longest + 1)
        )
        return (
            len(words),
            np.fromiter(map(crc32, chain(words, *ngrams)), np.int64) % self.buckets,
        )


def count_features_by_bucket(texts: DataFrame, features: HashedNgrams) -> np.ndarray:
    """Count features per bucket across all texts, pre-aggregating within each partition."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(features.buckets, np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                np.add.at(counts, features.of(text)[1], 1)
        buckets = np.flatnonzero(counts)
        yield pa.record_batch({"bucket": buckets, "features": counts[buckets]})

    configure_executors(texts.sparkSession)
    partial_counts = texts.select(_utf8_text()).mapInArrow(
        count_partition, "bucket BIGINT, features BIGINT"
    )
    buckets, totals = partial_counts.groupBy("bucket").sum("features").toArrow().columns
    counts = np.zeros(features.buckets, np.int64)
    counts[buckets.to_numpy()] = totals.to_numpy()
    return counts


def compute_log_ratios(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return each bucket's log ratio of target to corpus probability, with add-one smoothing."""
    corpus_total, target_total = (
        float(counts.sum() + len(counts)) for counts in (corpus, target)
    )
    ratios = (target + 1.0) * corpus_total / ((corpus + 1.0) * target_total)
    return np.array(
        [math.floor(UNITS_PER_NAT * math.log(ratio)) for ratio in ratios], np.int64
    )


def score_importance(
    docs: DataFrame,
    target: DataFrame,
    features: HashedNgrams = HashedNgrams(),
    seed: int = 2024,
) -> DataFrame:
    """Add ``n_words``, ``n_features``, importance ``weight`` and ``score`` (weight plus noise)."""
    log_ratios = compute_log_ratios(
        count_features_by_bucket(docs, features),
        count_features_by_bucket(target, features),
    )

    def compute_weight(text: bytes) -> tuple[int, int, int]:
        n_words, buckets = features.of(text)
        return n_words, len(buckets), int(log_ratios[buckets].sum())

    schema = "n_words BIGINT, n_features BIGINT, weight BIGINT"
    weighted = with_python_columns(docs, [_utf8_text()], schema, lambda: compute_weight)
    return weighted.withColumn("score", col("weight") + _gumbel_noise(seed))


def rank_sampled_documents(
    scored: DataFrame, percent: int = 10, min_words: int = 20
) -> DataFrame:
    """Add a 1-based ``rank`` for sampled documents, null for the rest.

    Samples exactly ``percent`` percent (rounded down) of the documents with at least ``min_words``
    words, even if the cutoff falls between duplicate rows. The input is materialized once, so drop
    unneeded columns first. Only the sampled rows are shuffled and sorted.
    """
    if not 0 <= percent <= 100:
        raise ValueError("percent must be from 0 to 100")
    sort_keys = {
        "shortfall": -col("score"),
        "unnamed": isnull("doc_id"),
        "id": coalesce("doc_id", lit(0)),
        "serial": monotonically_increasing_id(),
    }
    keyed = materialize(
        scored.select(
            struct(*columns_except(scored, ["rank"])).alias("row"),
            (col("n_words") >= min_words).alias("eligible"),
            *(expr.alias(name) for name, expr in sort_keys.items()),
        )
    )
    null_rank = lit(None).cast("bigint").alias("rank")
    keys = keyed.filter("eligible").select(*sort_keys)
    sample_size = keys.count() * percent // 100
    if not sample_size:
        return keyed.select("row.*", null_rank)
    is_sampled = col("eligible") & (
        struct(*sort_keys) <= key_literal(keys, find_kth_smallest(keys, sample_size))
    )
    sampled = with_position(keyed.filter(is_sampled), list(sort_keys), "rank").select(
        "row.*", "rank"
    )
    return sampled.union(keyed.filter(~is_sampled).select("row.*", null_rank))


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    min_words: int = 20,
    features: HashedNgrams = HashedNgrams(),
    seed: int = 2024,
) -> DataFrame:
    """Return the sampled documents with their original columns, scores and ``rank``."""
    ranked = rank_sampled_documents(
        score_importance(docs, target, features, seed), percent, min_words
    )
    return ranked.filter(col("rank").isNotNull())


def _utf8_text() -> Column:
    return text_or_empty().cast("binary").alias("utf8")


def _gumbel_noise(seed: int) -> Column:
    digest = sha2(concat_ws("", lit(f"{seed}:"), col("doc_id").cast("string")), 256)
    uniform = (conv(substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return floor(-UNITS_PER_NAT * ln(-ln(uniform)))
