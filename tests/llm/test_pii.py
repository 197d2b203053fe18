"""Tests for PII detection and redaction. All addresses, numbers and identifiers are synthetic."""

import hashlib
import random
import re

from tallyhouse.llm.pii import (
    BootstrapConfig,
    find_personal_data,
    learn_patterns,
    redact_personal_data,
)
from tallyhouse.llm.queries import personal_data_spans
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, read_sample_rows
from tests.support import assert_rows_equal, make_df, get_physical_plan, collect_rows


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    digits = extract_digits(value)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(float, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text):
    spans = [
        {"start": match.start(), "end": match.end(), "kind": kind}
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span["start"])


def test_seed_spans_match_reference_regexes(spark):
    fragments = [
        *"@.-+_ ()a7é🙂\n",
        *[
            "a@b.example",
            "192.0.2.1",
            "0000255.",
            "256.",
            "4111 1111 1111 1111",
            "+1 555 010 0199",
        ],
    ]
    random_texts = [
        "".join(random.Random(n).choices(fragments, k=14)) for n in range(600)
    ]
    rows = EDGE_CASE_TEXTS + list(
        enumerate([*random_texts, "🙂 a@b.example " * 3000], 100)
    )
    result = find_personal_data(
        documents(spark, rows), BootstrapConfig(min_support=10**6)
    )
    expected = [(doc_id, reference_spans(text), "extra") for doc_id, text in rows]
    assert {span["kind"] for row in expected for span in row[1]} == set(REFERENCE_RULES)
    assert_rows_equal(result.select("doc_id", "spans", "key"), expected)


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark, at_scale):
    redactions = {
        "🙂 a@b.example, 192.0.2.1": "🙂 [EMAIL], [IP]",
        "x 192.0.2.1@b.example y +1 555 010 0199": "x [EMAIL] y [PHONE]",
        "é🙂\n4111-1111-1111-1111;" * 1500: "é🙂\n[CARD];" * 1500,
    }
    pathological_texts = [
        "7" * 300_000,
        "1 " * 150_000,
        "a" * 300_000 + "@",
        "a." * 150_000 + "1",
    ]
    rows = EDGE_CASE_TEXTS + list(enumerate([*redactions, *pathological_texts], 100))
    docs = documents(spark, rows)
    redacted = redact_personal_data(docs)
    assert redacted.columns == docs.columns
    expected = [(doc_id, redactions.get(text, text), "extra") for doc_id, text in rows]
    assert_rows_equal(redacted.select("doc_id", "text", "spans"), expected)


def test_bootstrapping_iteratively_learns_patterns_and_identifiers(spark):
    phrases = [
        *(f"reach me user{n}@b.example" for n in range(6)),
        *(
            f"{prefix} AB-100{n}"
            for n in range(3)
            for prefix in ("reach me", "member number")
        ),
        "member number ZX/77/41",
        *(f"the 192.0.2.{n} " + "the end " * 20 for n in range(6)),
        "the 1999-2004",
        *["see here copy@b.example"] * 9,
        "see here ISO-8601",
    ]
    texts = [
        f"{prose(n, 3)} {phrase} {prose(-n - 99, 3)}"
        for n, phrase in enumerate(phrases)
    ]
    docs = documents(spark, list(enumerate(texts)))
    identifiers = {
        text[span["start"] : span["end"]]
        for text, spans in collect_rows(
            find_personal_data(docs).select("text", "spans")
        )
        for span in spans
        if span["kind"] == "identifier"
    }
    assert identifiers == {"AB-1000", "AB-1001", "AB-1002", "ZX/77/41"}
    initial_patterns = learn_patterns(docs, BootstrapConfig(iterations=1)).select(
        "side", "phrase", "confidence"
    )
    assert_rows_equal(
        initial_patterns, [("before", "me", 0.6), ("before", "reach me", 0.6)]
    )


def test_known_values_seed_patterns_and_are_redacted_in_any_context(spark, at_scale):
    phrases = [*(f"policy no PN-4400{n}" for n in range(5)), "PN-44009", "ISO-8601"]
    texts = [
        f"{prose(n, 3)} {phrase} {prose(-n - 99, 3)}"
        for n, phrase in enumerate(phrases)
    ]
    values = [None, "pn-44000", "PN-44000", "PN-44001", "PN-44002", "PN-44009"]
    known_df = make_df(spark, [(value,) for value in values], "value STRING")
    redacted = redact_personal_data(
        documents(spark, list(enumerate(texts))), known=known_df
    )
    expected = [(re.sub(r"PN-\d+", "[IDENTIFIER]", text),) for text in texts]
    assert_rows_equal(redacted.select("text"), expected)


def test_secrets_seed_patterns_that_match_other_secret_formats(spark):
    keys = [hashlib.sha1(bytes([n])).hexdigest() for n in range(6)]
    secrets = [*keys[:5], "p4ss-phrase", "AKIA" + "X7" * 8]
    phrases = [
        *(f'token = "{key}"' for key in secrets[:6]),
        secrets[6],
        f"commit {keys[5]}",
    ]
    texts = [
        f"{prose(n, 3)} {phrase} {prose(-n - 99, 3)}"
        for n, phrase in enumerate(phrases)
    ]
    docs = documents(spark, list(enumerate(texts)))
    expected = [(re.sub("|".join(secrets), "[IDENTIFIER]", text),) for text in texts]
    assert_rows_equal(redact_personal_data(docs).select("text"), expected)

    # The pattern matches five seeds and one learned value, weighted by the previous iteration's confidence.
    confidence = 0
    for _ in range(BootstrapConfig().iterations):
        confidence = (5 + confidence) / (6 + 1)
    assert_rows_equal(
        learn_patterns(docs).select("phrase", "confidence"), [("token", confidence)]
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(redact_personal_data(documents(spark, []))) == []


def test_query_counts_and_lists_spans_without_python_udfs(spark, sample_dir):
    expected = []
    for doc_id, text in read_sample_rows(sample_dir, "documents", "doc_id", "text"):
        spans = reference_spans(text)
        rule_spans_str = ",".join(
            "{kind}:{start}:{end}".format(**span) for span in spans
        )
        counts = [
            sum(span["kind"] == kind for span in spans) for kind in REFERENCE_RULES
        ]
        for secret in re.finditer('(?i)token = "([0-9a-f]{40})"', text):
            spans.append(
                {"start": secret.start(1), "end": secret.end(1), "kind": "identifier"}
            )
        spans.sort(key=lambda span: span["start"])
        all_spans_str = ",".join(
            "{kind}:{start}:{end}".format(**span) for span in spans
        )
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(rule_spans_str.encode()).hexdigest(),
                all_spans_str,
            )
        )
    assert any("identifier" in row[-1] for row in expected)
    result = personal_data_spans(spark, sample_dir)
    assert_rows_equal(result, expected)
    assert "Python" not in get_physical_plan(result)
