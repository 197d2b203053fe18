"""Document quality scoring with ordinal regression on hashed text features.

The model is trained on a bounded sample of rated documents, then scores the corpus without a
shuffle. Word features are binary, so a single slur counts regardless of document length. Token
shape and repeated-token frequencies provide a language-independent signal for junk text.
"""

import re
import string
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache, partial
from operator import eq
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, size, struct, when, xxhash64

from tallyhouse.llm.columns import bounded_sample, text_or_empty
from tallyhouse.llm.ordinal import SparseRows, fit_cumulative_link, sigmoid
from tallyhouse.llm.workers import with_python_columns

WORD_BUCKETS = 2**22
SHAPE_BUCKETS = 2**14

# Frequencies are below 1, so scale them up to avoid regularizing them more than word features.
SHAPE_FREQUENCY_SCALE = 8.0

# Longer tokens, such as inlined images, never recur and caching them would exhaust worker memory.
MAX_CACHED_SHAPE_LENGTH = 64

_ASCII = bytes(range(128))
_WORD_TRANSLATION_TABLE = bytes.maketrans(_ASCII, re.sub(rb"[^a-z0-9]", b" ", _ASCII))
_SHAPE_TRANSLATION_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
    + bytes(range(128, 256)),
    b"A" * 26 + b"0" * 10 + b"a" * (26 + 128),
)


@dataclass(frozen=True)
class QualityModel:
    """Sparse model: non-zero ``weights``, their ``buckets`` and ascending grade ``thresholds``."""

    buckets: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray


def ratings_from_labels(labels: DataFrame) -> DataFrame:
    """Convert binary labels to ``doc_id`` and ``grade``: 0 is toxic, 1 low quality and 2 good.

    The grade is null if a label needed to determine it is missing.
    """
    non_toxic_grade = when(col("quality").isin(0, 1), col("quality") + 1)
    grade = when(col("toxic") == 1, 0).when(col("toxic") == 0, non_toxic_grade)
    return labels.select("doc_id", grade.alias("grade"))


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    num_grades: int = 3,
    max_examples: int = 20_000,
    max_entries: int = 5_000_000,
    l1_penalty: float = 0.5,
    iterations: int = 100,
) -> QualityModel:
    """Train on ``ratings`` with ``doc_id`` and a ``grade`` from 0 (worst) to ``num_grades - 1``.

    Ratings with no matching document, or with a null or invalid grade, are ignored. Rows are
    deduplicated, but each distinct grade of a document is a separate example. If there are no
    training examples, the model predicts the highest grade for every document.

    Args:
        max_examples: maximum number of training examples, sampled by a hash of the id.
        max_entries: maximum total feature count across examples, which bounds training memory.
        l1_penalty: L1 regularization strength. Sparsity stops long texts accumulating noise.
    """
    if num_grades < 2:
        raise ValueError("there must be at least two grades")
    valid_ratings = ratings.filter(col("grade").isin(*range(num_grades)))
    distinct_ratings = valid_ratings.select(
        "doc_id", col("grade").cast("int")
    ).distinct()
    matched_ratings = distinct_ratings.join(docs.select("doc_id").distinct(), "doc_id")
    sampled_ratings = broadcast(bounded_sample(matched_ratings, "doc_id", max_examples))
    texts = docs.select("doc_id", "text").join(sampled_ratings, "doc_id")
    schema = "buckets ARRAY<INT>, values ARRAY<FLOAT>"
    examples = with_python_columns(
        texts, [text_or_empty()], schema, lambda: _extract_features
    ).drop("text")

    sort_keys = [xxhash64("doc_id"), "grade", "buckets"]
    sample = examples.distinct().orderBy(*sort_keys).limit(max_examples)
    cumulative_entries = F.sum(size("buckets")).over(Window.orderBy(*sort_keys))
    table = (
        sample.withColumn("entries", cumulative_entries)
        .filter(col("entries") <= max_entries)
        .toArrow()
    )
    if not table.num_rows:
        return QualityModel(
            np.zeros(0, int), np.zeros(0), np.full(num_grades - 1, -np.inf)
        )

    buckets, features = _reindex_features(table)
    grades = table["grade"].to_numpy()
    weights, thresholds = fit_cumulative_link(
        features, grades, num_grades, l1_penalty, iterations
    )
    return QualityModel(buckets[weights != 0], weights[weights != 0], thresholds)


def score_quality(
    docs: DataFrame, model: QualityModel, min_grade: int | None = None
) -> DataFrame:
    """Add ``expected_grade`` and ``tail_probability``, which is ``P(grade >= min_grade)``.

    ``min_grade`` defaults to the highest grade. Texts are not truncated, and identical texts get
    identical scores. Null or blank texts carry no signal and get zero in both columns.
    """
    max_grade = len(model.thresholds)
    min_grade = max_grade if min_grade is None else min_grade
    if not 1 <= min_grade <= max_grade:
        raise ValueError(f"min_grade must be from 1 to {max_grade}")
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def make_scorer() -> partial:
        weights = np.zeros(WORD_BUCKETS + SHAPE_BUCKETS, np.float32)
        weights[broadcast_model.value.buckets] = broadcast_model.value.weights
        return partial(
            _score_text, weights, broadcast_model.value.thresholds, min_grade
        )

    schema = "expected_grade DOUBLE, tail_probability DOUBLE"
    return with_python_columns(docs, [text_or_empty()], schema, make_scorer)


def filter_by_quality(
    docs: DataFrame,
    model: QualityModel,
    min_grade: int | None = None,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return the input rows for which ``P(grade >= min_grade)`` is at least ``min_probability``."""
    scored = score_quality(
        docs.select(struct("*").alias("row"), "text"), model, min_grade
    )
    return scored.filter(col("tail_probability") >= min_probability).select("row.*")


def _reindex_features(examples: pa.Table) -> tuple[np.ndarray, SparseRows]:
    """Return the retained buckets and a sparse feature matrix whose columns index into them.

    Features that occur in only one of several examples are zeroed out to avoid overfitting.
    """
    chunks = examples["buckets"].chunks
    row_sizes = np.concatenate([chunk.value_lengths() for chunk in chunks])
    values = np.concatenate([chunk.flatten() for chunk in examples["values"].chunks])
    features = SparseRows(
        row_sizes, np.concatenate([chunk.flatten() for chunk in chunks]), values
    )
    counts = np.zeros(WORD_BUCKETS + SHAPE_BUCKETS, np.int32)
    for _, block in features.blocks():
        np.add.at(counts, block.columns, np.int32(1))
    keep_mask = counts >= min(2, examples.num_rows)
    positions = np.cumsum(keep_mask, dtype=np.int32, out=counts)
    for _, block in features.blocks():
        block.values[~keep_mask[block.columns]] = 0
        block.columns[:] = (positions[block.columns] - 1).clip(0)
    return np.flatnonzero(keep_mask), features


def _extract_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    words = set(text.lower().encode().translate(_WORD_TRANSLATION_TABLE).split())
    word_buckets = np.sort(
        np.fromiter(map(crc32, words), np.int64, len(words)) % WORD_BUCKETS
    )

    data = text.encode()
    tokens = data.split()
    counts = Counter({WORD_BUCKETS: sum(map(eq, tokens, tokens[1:]))})
    for shape, count in Counter(
        data.translate(_SHAPE_TRANSLATION_TABLE).split()
    ).items():
        bucket_fn = (
            _cached_shape_bucket
            if len(shape) <= MAX_CACHED_SHAPE_LENGTH
            else _shape_bucket
        )
        counts[bucket_fn(shape)] += count
    frequencies = np.fromiter(counts.values(), float) / max(len(tokens), 1)

    buckets = np.concatenate([word_buckets, list(counts)], dtype=np.int32)
    return buckets, np.concatenate(
        [np.ones(len(word_buckets)), SHAPE_FREQUENCY_SCALE * frequencies],
        dtype=np.float32,
    )


def _shape_bucket(shape: bytes) -> int:
    """Hash a token shape with runs collapsed. The first shape bucket is for repeated tokens."""
    return (
        WORD_BUCKETS
        + 1
        + crc32(re.sub(rb"(.)(?=\1)", b"", shape)) % (SHAPE_BUCKETS - 1)
    )


_cached_shape_bucket = lru_cache(maxsize=4096)(_shape_bucket)


def _score_text(
    weights: np.ndarray, thresholds: np.ndarray, min_grade: int, text: str
) -> tuple[float, float]:
    if not text.strip():
        return 0.0, 0.0
    buckets, values = _extract_features(text)
    tail_probabilities = sigmoid(
        np.sum(weights[buckets] * values, dtype=float) - thresholds
    )
    return tail_probabilities.sum(), tail_probabilities[min_grade - 1]
