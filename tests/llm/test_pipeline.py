"""End-to-end pipeline tests on a synthetic corpus containing each type of defect."""

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tallyhouse.llm.queries import WORD_TOKENIZER
from tallyhouse.llm.vocabulary import pack_ids
from tallyhouse.sources.datasets import table_path
from tests.llm.corpus import prose, read_tokenizer_json, frame_with_clashing_columns
from tests.support import assert_rows_equal, collect_rows, write_parquet

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, key STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "benchmark": "item_id BIGINT, text STRING",
}


def run_pipeline(spark, data_dir, **tables):
    for name, schema in SCHEMAS.items():
        write_parquet(table_path(str(data_dir), name), tables.get(name, []), schema)
    return corpus_pipeline.run(spark, str(data_dir))


def test_pipeline_applies_all_stages_and_retains_clean_documents(spark, tmp_path):
    text_generators = (
        lambda n: prose(n) + " dolt",
        lambda n: prose(n).replace(" ", "#! "),
        prose,
    )
    labeled_texts = {n: text_generators[n % 3](n) for n in range(90)}
    clean_texts = {n: text for n, text in labeled_texts.items() if n % 3 == 2} | {
        100: prose(100, 30_000)
    }
    rejected_texts = {
        101: clean_texts[100] + " again",
        102: f"{prose(102)} {prose(999, 12)} {prose(103)}",
        103: None,
        104: "",
        105: text_generators[0](105),
        106: text_generators[1](106),
    }
    pii_text = prose(107) + " nobody@mail.example"
    rows = [
        *(labeled_texts | clean_texts | rejected_texts).items(),
        (107, pii_text),
        (107, pii_text),
    ]
    result = run_pipeline(
        spark,
        tmp_path,
        documents=[(*row, "extra", None) for row in rows],
        labels=[(n, int(n % 3 != 1), int(n % 3 == 0)) for n in labeled_texts],
        benchmark=[(0, prose(999, 12))],
    )
    reference_tokenizer = Tokenizer.from_str(read_tokenizer_json(WORD_TOKENIZER))
    expected = [
        (
            doc_id,
            text,
            "extra",
            len(text),
            pack_ids(reference_tokenizer.encode(text).ids),
        )
        for doc_id, text in (clean_texts | {107: prose(107) + " [EMAIL]"}).items()
    ]
    assert_rows_equal(
        result.select("doc_id", "text", "key", "n_chars", "token_ids"), expected
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert collect_rows(run_pipeline(spark, tmp_path)) == []


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[1:])
def test_downstream_stages_handle_edge_cases_in_isolation(spark, tmp_path, name, stage):
    write_parquet(
        table_path(str(tmp_path), "benchmark"), [(None, None)], SCHEMAS["benchmark"]
    )
    rows = [
        (1, None, "own"),
        (2, "", "own"),
        (None, prose(0), None),
        *[(3, prose(1), "own")] * 2,
    ]
    docs = frame_with_clashing_columns(
        spark, rows, "doc_id BIGINT, text STRING, decoded STRING"
    )
    expected = [rows[0], *rows[2:4]] if name == "simhash_near_dedup" else rows
    result = stage(spark, docs, str(tmp_path)).select(
        "doc_id", "text", "decoded", "row"
    )
    assert_rows_equal(result, [(*row, "extra") for row in expected])
