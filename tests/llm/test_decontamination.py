"""Test benchmark contamination detection against a brute-force search."""

import re

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import decontamination
from tallyhouse.llm.automaton import UNKNOWN, build_automaton
from tallyhouse.llm.decontamination import drop_contaminated, find_contamination
from tallyhouse.llm.duckdb_sql import BENCHMARK_CONTAMINATION
from tallyhouse.llm.queries import benchmark_contamination
from tallyhouse.sources.datasets import table_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    frame_with_clashing_columns,
)
from tests.support import assert_rows_equal, make_df, collect_rows

ITEM_SCHEMA = "item_id BIGINT, text STRING"
PASSAGE = prose(7, 14).split()
ITEMS = [
    (2, " ".join(PASSAGE)),
    (10, " ".join(PASSAGE[2:12]).upper()),
    (10, "Zürich — ΟΔΥΣΣΕΥΣ"),
    (3, "go go"),
    (3, "go go"),
    (None, "twin"),
    (4, None),
    (5, "?!"),
]
DOCS = EDGE_CASE_TEXTS + [
    (20, "so: " + ",\n ".join(PASSAGE) + "."),
    (21, " ".join(PASSAGE[:9])),
    (22, "x" + " ".join(PASSAGE[:10])),
    (23, "GO_go go! stop, go go; ago goes"),
    (24, f"{prose(2, 20_000)} {' '.join(PASSAGE[4:])}"),
]


def split_words(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def brute_force_contamination(text):
    words = split_words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_text in ITEMS:
        item_words = split_words(item_text)
        ngram_size = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[start : start + ngram_size])
            for start in range(len(item_words) - ngram_size + 1)
        }
        for start in range(len(words) if ngram_size else 0):
            if tuple(words[start : start + ngram_size]) in ngrams:
                matched_positions.update(range(start, start + ngram_size))
                matched_item_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(map(str, matched_item_ids - {None})),
    )


@pytest.mark.parametrize("automaton_bytes", [10**6, 200, 60])
def test_contamination_matches_brute_force_with_one_or_more_automata(
    spark, at_scale, automaton_bytes
):
    benchmark_df = frame_with_clashing_columns(spark, ITEMS, ITEM_SCHEMA)
    result_df = find_contamination(
        documents(spark, DOCS), benchmark_df, automaton_bytes=automaton_bytes
    )
    expected = [
        (doc_id, *brute_force_contamination(text), "extra") for doc_id, text in DOCS
    ]
    assert_rows_equal(
        result_df.select("doc_id", "n_words", "n_hit", "item_ids", "key"), expected
    )


@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.text("abc", max_size=9), max_size=6),
    st.text("abcd", max_size=60),
    st.integers(1, 5),
)
def test_automaton_finds_all_ngrams_across_scan_lanes(items, text, ngram_size):
    text *= 7
    automaton, word_ids = build_automaton(enumerate(map(list, items)), ngram_size)
    states = automaton.scan(
        np.array([word_ids.get(word, UNKNOWN) for word in text], np.int32)
    )
    matches = list(automaton.keys_at(states))
    expected = [
        (item_id, (start, start + len(ngram)))
        for item_id, item in enumerate(items)
        for ngram in {
            item[offset : offset + ngram_size]
            for offset in range(max(len(item) - ngram_size, 0) + 1)
        }
        for start in range(len(text))
        if ngram and text.startswith(ngram, start)
    ]
    assert {span for *bounds, _ in matches for span in zip(*bounds)} == {
        span for _, span in expected
    }
    assert {item_id for *_, item_ids in matches for item_id in item_ids} == {
        item_id for item_id, _ in expected
    }


def test_multi_megabyte_benchmark_builds_single_automaton(spark, monkeypatch):
    build_calls = []
    monkeypatch.setattr(
        decontamination,
        "build_automaton",
        lambda *args: build_calls.append(args) or build_automaton(*args),
    )
    benchmark_df = make_df(
        spark, [(n, prose(n, 400)) for n in range(1500)], ITEM_SCHEMA
    )
    result_df = find_contamination(
        documents(spark, [(1, prose(1499, 12)), (2, prose(1500))]), benchmark_df
    )
    assert_rows_equal(
        result_df.select("doc_id", "n_hit", "item_ids"), [(1, 12, ["1499"]), (2, 0, [])]
    )
    assert len(build_calls) == 1


def test_question_and_answer_spans_use_original_text_offsets(spark):
    text = "🙂 é… WHAT,  is\tit? no… Forty-Two!"
    schema = "item_id STRING, question STRING, answer STRING"
    benchmark_df = make_df(spark, [("q", "What is it?", "forty two")], schema)
    result_df = find_contamination(
        documents(spark, [(1, text)]), benchmark_df, 10, ["question", "answer"]
    )
    spans = result_df.first().spans
    assert [text[span.start : span.end] for span in spans] == [
        "WHAT,  is\tit",
        "Forty-Two",
    ]


def test_only_contaminated_documents_are_dropped(spark):
    docs_df = documents(spark, DOCS)
    clean_df = drop_contaminated(docs_df, make_df(spark, ITEMS, ITEM_SCHEMA))
    assert clean_df.columns == docs_df.columns
    assert_rows_equal(
        clean_df.select("doc_id", "text"),
        [doc for doc in DOCS if not brute_force_contamination(doc[1])[1]],
    )


def test_empty_tables(spark):
    assert drop_contaminated(
        documents(spark, DOCS), make_df(spark, [], ITEM_SCHEMA)
    ).count() == len(DOCS)
    assert (
        collect_rows(
            find_contamination(documents(spark, []), make_df(spark, ITEMS, ITEM_SCHEMA))
        )
        == []
    )


def test_query_matches_duckdb(spark, sample_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(table_path(sample_dir, name)).create_view(name)
        expected = connection.sql(BENCHMARK_CONTAMINATION).fetchall()
    assert any(row[-1] for row in expected)
    assert_rows_equal(benchmark_contamination(spark, sample_dir), expected)
