"""Tests for importance resampling against a brute-force reference. All texts are synthetic."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tallyhouse.llm import quickselect, resampling
from tallyhouse.llm.queries import importance_ranks
from tallyhouse.llm.quickselect import find_kth_smallest
from tallyhouse.llm.resampling import (
    HashedNgrams,
    rank_sampled_documents,
    resample,
    score_importance,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, read_sample_rows
from tests.support import assert_rows_equal, make_df, collect_rows

COLUMNS = ["doc_id", "n_features", "weight", "score", "rank"]


def brute_force_resample(
    docs, targets, percent=10, min_words=20, max_ngram=1, num_buckets=10_000
):
    def tokenize(text):
        lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)

    def hash_ngrams(text):
        words = tokenize(text)
        ngrams = [
            words[i : i + n]
            for n in range(1, max_ngram + 1)
            for i in range(len(words) - n + 1)
        ]
        return [zlib.crc32(" ".join(ngram).encode()) % num_buckets for ngram in ngrams]

    def compute_gumbel_noise(doc_id):
        digest = hashlib.sha256(
            f"2024:{'' if doc_id is None else doc_id}".encode()
        ).hexdigest()
        return math.floor(
            -1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 2**32))
        )

    source_counts = Counter(bucket for _, text in docs for bucket in hash_ngrams(text))
    target_counts = Counter(bucket for text in targets for bucket in hash_ngrams(text))
    source_total = source_counts.total() + num_buckets
    target_total = target_counts.total() + num_buckets
    log_ratios = {
        bucket: math.floor(
            1000
            * math.log(
                (target_counts[bucket] + 1) * source_total / ((n + 1) * target_total)
            )
        )
        for bucket, n in source_counts.items()
    }
    rows, eligible = [], []
    for doc_id, text in docs:
        weight = sum(log_ratios[bucket] for bucket in hash_ngrams(text))
        rows.append(
            [
                doc_id,
                len(hash_ngrams(text)),
                weight,
                weight + compute_gumbel_noise(doc_id),
                None,
            ]
        )
        if len(tokenize(text)) >= min_words:
            eligible.append(rows[-1])
    eligible.sort(key=lambda row: (-row[3], row[0] is None, row[0]))
    for rank, row in enumerate(eligible[: len(eligible) * percent // 100], start=1):
        row[4] = rank
    return list(map(tuple, rows))


def test_query_matches_brute_force(spark, sample_dir):
    docs = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    targets = [text for (text,) in read_sample_rows(sample_dir, "benchmark", "text")]
    result = importance_ranks(spark, sample_dir)
    assert result.dtypes == [(name, "bigint") for name in COLUMNS]
    assert_rows_equal(result, brute_force_resample(docs, targets))


@pytest.mark.parametrize("percent, longest", [(0, 1), (50, 3), (100, 2)])
def test_handles_edge_cases_and_column_name_collisions(
    spark, at_scale, percent, longest
):
    targets = [None, "", "a TWIN in Zürich", prose(1, 50)]
    docs = documents(spark, EDGE_CASE_TEXTS).withColumns(
        {
            name: lit("extra")
            for name in ("rank", "Score", "weight", "eligible", "serial", "id")
        }
    )
    scored = score_importance(
        docs, documents(spark, enumerate(targets)), HashedNgrams(longest, 97)
    )
    ranked = rank_sampled_documents(scored, percent, min_words=1)
    assert_rows_equal(
        ranked.select(COLUMNS),
        brute_force_resample(EDGE_CASE_TEXTS, targets, percent, 1, longest, 97),
    )
    passthrough_df = ranked.select("row", "serial", "_block", "`a.b`").distinct()
    assert_rows_equal(passthrough_df, [("extra",) * 4])


def test_handles_empty_inputs(spark):
    empty_df = documents(spark, [])
    rows = [(n, prose(n)) for n in range(10)]
    assert_rows_equal(resample(empty_df, empty_df).select(COLUMNS), [])
    ranked = rank_sampled_documents(score_importance(documents(spark, rows), empty_df))
    assert_rows_equal(ranked.select(COLUMNS), brute_force_resample(rows, []))


def test_ties_break_by_id_and_cutoff_can_split_duplicates(spark):
    rows = [(None, 20, 5), (3, 20, 5), (2, 20, 5), (2, 20, 5), (-1, 20, 5), (9, 19, 99)]
    scored = make_df(spark, rows, "doc_id BIGINT, n_words BIGINT, score BIGINT")
    expected = [(-1, 1), (2, 2), (2, None), (3, None), (None, None), (9, None)]
    assert_rows_equal(
        rank_sampled_documents(scored, 40).select("doc_id", "rank"), expected
    )


def test_samples_documents_similar_to_target_and_sorts_only_the_sample(
    spark, monkeypatch
):
    original_with_position = resampling.with_position
    sorted_row_counts = []
    monkeypatch.setattr(
        resampling,
        "with_position",
        lambda *a: sorted_row_counts.append(a[0].count()) or original_with_position(*a),
    )
    rows = [(n, prose(n, 30) + " lemma proof" * 10 * (n % 10 == 0)) for n in range(100)]
    sampled = resample(
        documents(spark, rows), documents(spark, [(1, "lemma proof " * 5000)])
    )
    assert sorted(collect_rows(sampled.select("doc_id", "text"))) == rows[::10]
    assert sorted_row_counts == [10]


@pytest.mark.parametrize("pivots", [1, 8])
def test_quickselect_finds_kth_smallest_with_duplicate_keys(spark, pivots):
    randrange = random.Random(pivots).randrange
    keys = [(0, 0)] * 100 + [
        (randrange(-3, 4), randrange(-(2**63), 2**63)) for _ in range(200)
    ]
    df = make_df(spark, keys, "major INT, minor BIGINT")
    for k in (1, 150, 300):
        assert find_kth_smallest(df, k, pivots) == sorted(keys)[k - 1]
    for k in (0, 301):
        with pytest.raises(ValueError):
            find_kth_smallest(df, k, pivots)


def test_quickselect_bounds_pass_count_and_result_size(spark, monkeypatch):
    original_census, results = quickselect._census, []
    monkeypatch.setattr(
        quickselect,
        "_census",
        lambda *a: results.append(original_census(*a)) or results[-1],
    )
    assert find_kth_smallest(spark.range(1_000_000), 123_457) == (123_456,)
    assert len(results) <= 8 and max(map(len, results)) <= 33 * 32 + 32
