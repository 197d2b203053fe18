"""Tests for the ordinal quality model, including evaluation on held-out documents."""

import math
import re
from itertools import groupby, pairwise
from zlib import crc32

import numpy as np
import pytest

from tallyhouse.llm import quality
from tallyhouse.llm.ordinal import SparseRows, fit_cumulative_link
from tallyhouse.llm.quality import (
    fit_quality_model,
    filter_by_quality,
    ratings_from_labels,
    score_quality,
)
from tallyhouse.llm.queries import quality_grades
from tallyhouse.llm.tables import read_corpus_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    read_sample_rows,
    frame_with_clashing_columns,
)
from tests.support import assert_rows_equal, make_df, collect_rows

RATING_SCHEMA = "doc_id BIGINT, grade INT"


def test_fit_recovers_known_weights_and_thresholds():
    rng = np.random.default_rng(0)
    weights = [2, -1, 0]
    thresholds = [-2, 0.5, 1.5]
    features = rng.normal(size=(20_000, 3))
    grades = np.searchsorted(thresholds, features @ weights + rng.logistic(size=20_000))
    rows = SparseRows(np.full(20_000, 3), np.tile([0, 1, 2], 20_000), features.ravel())
    fitted = fit_cumulative_link(rows, grades, levels=4, penalty=0.5, iterations=100)
    assert np.concatenate(fitted) == pytest.approx(weights + thresholds, abs=0.08)


def test_scores_match_reference_implementation(spark):
    word_buckets = quality.WORD_BUCKETS
    shape_buckets = quality.SHAPE_BUCKETS
    thresholds = [-1, 0.5, 2]
    weights = (
        np.random.default_rng(1).integers(-8, 9, word_buckets + shape_buckets) / 64
    )

    def get_shape_weight(token):
        char_classes = re.sub(
            "[0-9]", "0", re.sub("[A-Z]", "A", re.sub("[a-z]|[^\0-\x7f]", "a", token))
        )
        shape = "".join(char_class for char_class, _ in groupby(char_classes))
        return weights[word_buckets + 1 + crc32(shape.encode()) % (shape_buckets - 1)]

    def compute_reference_scores(text):
        if not (tokens := re.findall("[^ \t-\r]+", text or "")):
            return 0.0, 0.0
        distinct_words = set(re.findall("(?:[a-z0-9]|[^\0-\x7f])+", text.lower()))
        repeat_count = sum(prev == curr for prev, curr in pairwise(tokens))
        shape_score = (
            sum(map(get_shape_weight, tokens)) + repeat_count * weights[word_buckets]
        ) / len(tokens)
        word_score = sum(
            weights[crc32(word.encode()) % word_buckets] for word in distinct_words
        )
        cdf = [
            1
            / (
                1
                + math.exp(word_score + quality.SHAPE_FREQUENCY_SCALE * shape_score - t)
            )
            for t in thresholds
        ]
        grade_probs = [high - low for low, high in pairwise([0, *cdf, 1])]
        return sum(grade * prob for grade, prob in enumerate(grade_probs)), sum(
            grade_probs[2:]
        )

    model = quality.QualityModel(np.arange(len(weights)), weights, np.array(thresholds))
    scored = score_quality(documents(spark, EDGE_CASE_TEXTS), model, min_grade=2)
    for text, *actual in collect_rows(
        scored.select("text", "expected_grade", "tail_probability")
    ):
        # Allow for rounding error: the model stores features in single precision.
        assert actual == pytest.approx(compute_reference_scores(text), abs=1e-6)


def test_model_separates_grades_on_held_out_documents(spark, sample_dir):
    data_dir = sample_dir.replace("sf0.01", "sf0.1")
    docs = read_corpus_table(spark, data_dir, "documents")
    ratings = ratings_from_labels(read_corpus_table(spark, data_dir, "labels"))
    model = fit_quality_model(docs, ratings.filter("doc_id % 4 != 0"))
    held_out = score_quality(
        docs.join(ratings.filter("doc_id % 4 = 0"), "doc_id"), model
    )
    scores = np.array(
        collect_rows(held_out.select("grade", "expected_grade", "tail_probability"))
    )
    toxic, poor, good = (scores[scores[:, 0] == grade] for grade in range(3))
    assert [group[:, 1].mean() for group in (toxic, poor, good)] == pytest.approx(
        [0, 1, 2], abs=0.4
    )
    assert (good[:, 2] >= 0.5).mean() > 0.98
    assert (poor[:, 2] < 0.5).mean() > 0.9 and (toxic[:, 2] < 0.5).mean() > 0.9


def test_handles_edge_case_documents_and_ratings(spark, at_scale):
    # Synthetic toxic and noisy texts give the model two types of defect to learn.
    text_generators = (
        lambda n: prose(n) + " dolt",
        lambda n: prose(n).replace(" ", "#! "),
        prose,
    )
    labeled_rows = [(n, text_generators[n % 3](n)) for n in range(100, 220)]
    ratings = [(n, n % 3) for n, _ in labeled_rows] + [
        (1, 1),
        (2, None),
        (4, 9),
        (None, 0),
        (999, 2),
    ]
    docs = documents(spark, labeled_rows + EDGE_CASE_TEXTS)
    model = fit_quality_model(
        docs, make_df(spark, ratings * 2, RATING_SCHEMA), max_examples=100
    )
    filtered = filter_by_quality(docs, model)
    assert filtered.columns == docs.columns
    ids = [doc_id for (doc_id,) in collect_rows(filtered.select("doc_id"))]
    assert {n for n in ids if n and n >= 100} == {
        n for n, _ in labeled_rows if n % 3 == 2
    }
    assert not {1, 2, 3} & set(ids) and {None, -8} <= set(ids) and ids.count(6) == 2


def test_empty_training_set_gives_non_blank_text_top_grade(spark):
    docs = documents(spark, EDGE_CASE_TEXTS[:4])
    model = fit_quality_model(docs, make_df(spark, [], RATING_SCHEMA))
    scored = score_quality(docs, model).select(
        "doc_id", "expected_grade", "tail_probability"
    )
    assert_rows_equal(
        scored, [(1, 0.0, 0.0), (2, 0.0, 0.0), (3, 0.0, 0.0), (4, 2.0, 1.0)]
    )
    assert collect_rows(filter_by_quality(documents(spark, []), model)) == []


def test_labels_map_to_grades_or_null_when_ambiguous(spark):
    labels = [(1, 1, 0), (2, 0, 0), (3, 1, 1), (4, None, 1), (5, None, 0), (6, 1, None)]
    ratings = ratings_from_labels(
        frame_with_clashing_columns(
            spark, labels, "doc_id BIGINT, quality INT, toxic INT"
        )
    )
    assert_rows_equal(ratings, [(1, 2), (2, 1), (3, 0), (4, 0), (5, None), (6, None)])


def test_query_classifies_every_document(spark, sample_dir):
    keep_by_id = dict(
        collect_rows(quality_grades(spark, sample_dir).select("doc_id", "keep"))
    )
    assert len(keep_by_id) == len(read_sample_rows(sample_dir, "documents", "doc_id"))
    labels = read_sample_rows(sample_dir, "labels", "doc_id", "quality", "toxic")
    assert (
        np.mean(
            [
                keep_by_id[doc_id] == (quality > toxic)
                for doc_id, quality, toxic in labels
            ]
        )
        > 0.97
    )
