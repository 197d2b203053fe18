"""Test the filter audit against applying the filters in every order. All texts and labels are synthetic."""

import re
from collections import Counter
from itertools import permutations, product

import duckdb
import pytest
from pyspark.sql.functions import col

from tallyhouse.llm import duckdb_sql
from tallyhouse.llm.filter_audit import (
    audit_filters,
    compute_document_metrics,
    standard_filters,
)
from tallyhouse.llm.packed_counters import compute_outcome_totals
from tallyhouse.llm.queries import filter_interactions
from tallyhouse.sources.datasets import table_path
from tests.llm.corpus import EDGE_CASE_TEXTS, frame_with_clashing_columns
from tests.support import assert_rows_equal, make_df

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING, lang STRING"
LABEL_SCHEMA = "doc_id BIGINT, quality INT, toxic INT"


def failures(doc_id, text, docs):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    same_text_ids = [
        other_id
        for other_id, other_text, _ in docs
        if other_id is not None and (other_text or "") == text
    ]
    failed = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        "D": re.search("[#$%&*|]", text),
        "E": doc_id is not None and min(same_text_ids) < doc_id,
    }
    return {name for name in failed if failed[name]}


def brute_force_audit(docs, labels):
    high_quality_ids, toxic_ids = (
        {row[0] for row in labels if row[n] == 1} - {None} for n in (1, 2)
    )
    result = []
    for partition in {lang or "" for *_, lang in docs}:
        partition_docs = [
            (doc_id, failures(doc_id, text, docs))
            for doc_id, text, lang in docs
            if (lang or "") == partition
        ]
        rows, removals_by_filter = [], Counter()
        for order in permutations("ABCDE"):
            remaining, already_removed = partition_docs, []
            for step, name in enumerate(order, start=1):
                removed = [doc for doc in remaining if name in doc[1]]
                remaining = [doc for doc in remaining if name not in doc[1]]
                n_redundant = sum(name in failed for _, failed in already_removed)
                n_unique = sum(failed == {name} for _, failed in partition_docs)
                removals_by_label = (
                    sum(doc_id in ids for doc_id, _ in removed)
                    for ids in (high_quality_ids, toxic_ids)
                )
                counts = (
                    len(remaining),
                    len(removed),
                    n_redundant,
                    n_unique,
                    *removals_by_label,
                )
                rows.append((name, (partition, "".join(order), step, *counts)))
                removals_by_filter[name] += len(removed)
                already_removed += removed
        result += [(*row, removals_by_filter[name], name) for name, row in rows]
    return result


def run_audit(spark, docs, labels):
    metrics_df = compute_document_metrics(
        frame_with_clashing_columns(spark, docs, DOCUMENT_SCHEMA)
    )
    return audit_filters(
        metrics_df,
        standard_filters(),
        frame_with_clashing_columns(spark, labels, LABEL_SCHEMA),
    )


def make_numbered_words(n_words, n_distinct):
    return " ".join(f"w{n % n_distinct}" for n in range(n_words))


def test_query_matches_duckdb(spark, sample_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "labels"):
            connection.read_parquet(table_path(sample_dir, name)).create_view(name)
        expected = connection.sql(duckdb_sql.FILTER_INTERACTIONS)
        result_df = filter_interactions(spark, sample_dir)
        assert result_df.columns == expected.columns
        assert_rows_equal(result_df, expected.fetchall())


def test_all_failure_masks_and_edge_case_rows_match_brute_force(spark, at_scale):
    combinations = product(
        (199, 200), (99, 100), (str.lower, str.upper), ("", "|"), range(2)
    )
    texts = [
        convert_case(make_numbered_words(n_words, n_distinct)) + symbol
        for n_words, n_distinct, convert_case, symbol, _ in combinations
    ]
    texts += [make_numbered_words(n_words, 9) + "#" for n_words in (50, 250)]
    texts += [
        "ABC" + "é" * 97,
        "ABC" + "é" * 96,
        "ÄÖÜ",
        "a\xa0a\x1ca\x85a",
        "a\x0ba\x0ca",
    ]
    docs = [(100 + n, text, ("en", "de", None)[n % 3]) for n, text in enumerate(texts)]
    docs += [
        (doc_id, text, "") for doc_id, text in [*EDGE_CASE_TEXTS, (None, "a twin")]
    ]
    docs += [(1000 + n, "a hot copy", "fr") for n in range(40)]
    labels = [(100 + n, n % 2, n % 5 // 3) for n in range(30)]
    labels += [
        (6, 1, None),
        (6, None, 1),
        (6, 1, 0),
        (None, 1, 1),
        (77, 1, 1),
        (7, 2, -1),
    ]
    assert_rows_equal(run_audit(spark, docs, labels), brute_force_audit(docs, labels))


def test_empty_tables(spark):
    assert_rows_equal(run_audit(spark, [], [(1, 1, 1)]), [])
    passing_docs = [(1, make_numbered_words(200, 200), "en")]
    result_df = run_audit(spark, passing_docs, [])
    assert result_df.count() == 600
    assert_rows_equal(result_df, brute_force_audit(passing_docs, []))


def test_custom_filters(spark):
    metrics_df = make_df(
        spark, [(1, 7, 5), (2, 7, 50), (3, 7, None)], "doc_id INT, part INT, size INT"
    )
    filters = {"big": col("size") > 1, "huge": col("size") > 10}
    report_df = audit_filters(
        metrics_df, filters, make_df(spark, [(1, 1, 0)], LABEL_SCHEMA), separator=">"
    )
    expected = [
        ("7", "big>huge", 1, 1, 2, 0, 1, 1, 0, 3, "big"),
        ("7", "big>huge", 2, 1, 0, 1, 0, 0, 0, 1, "huge"),
        ("7", "huge>big", 1, 2, 1, 0, 0, 0, 0, 1, "huge"),
        ("7", "huge>big", 2, 1, 1, 1, 1, 1, 0, 3, "big"),
    ]
    assert_rows_equal(report_df, expected)
    with pytest.raises(ValueError, match="1 to 7"):
        audit_filters(metrics_df, {}, make_df(spark, [], LABEL_SCHEMA))


def test_large_counts_do_not_overflow_into_adjacent_counters():
    counts_by_mask = {0b1100001: 2**55, 0b0011111: 2**54 + 1, 0: 2**62}
    expected = sum(
        compute_outcome_totals({mask: 1}, 5).astype(object) * count
        for mask, count in counts_by_mask.items()
    )
    assert compute_outcome_totals(counts_by_mask, 5).tolist() == expected.tolist()
    with pytest.raises(OverflowError):
        compute_outcome_totals({1: 2**62}, 5)
