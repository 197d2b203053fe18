"""Tests for the ORC token store: lossless round trips and file layout for efficient reads."""

import zlib
from functools import cache
from itertools import accumulate, product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from pyspark.sql.functions import spark_partition_id
from tokenizers import Tokenizer

from tallyhouse.llm.batch_tokenizer import BatchTokenizer
from tallyhouse.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, stored_tokens
from tallyhouse.llm.tables import tokenizer_path
from tallyhouse.llm.token_store import read_token_store, write_token_store
from tallyhouse.llm.vocabulary import pack_ids
from tests import support
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXT_STRATEGY,
    documents,
    prose,
    read_sample_rows,
    read_tokenizer_json,
)
from tests.support import assert_rows_equal, get_physical_plan, collect_rows


@cache
def loaded(name):
    tokenizer_json = read_tokenizer_json(name)
    return BatchTokenizer(tokenizer_json, known_words=64), Tokenizer.from_str(
        tokenizer_json
    )


def encode_token_ids(text, name=BYTE_TOKENIZER):
    return loaded(name)[1].encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
@settings(max_examples=500, deadline=None)
@given(texts=st.lists(TEXT_STRATEGY, max_size=4))
def test_word_cache_preserves_token_ids(name, texts):
    batch = pa.array(["outside the slice", *texts], pa.string())[1:]
    assert loaded(name)[0].encode(batch).to_pylist() == [
        encode_token_ids(text, name) for text in texts
    ]


def test_word_splitting_preserves_token_ids_for_short_texts():
    alphabet = [*" \n\u00a0\u2003s1.'é\0", "<|endoftext|>"]
    texts = [
        "".join(symbols)
        for length in range(6)
        for symbols in product(alphabet, repeat=length)
    ]
    batch_tokenizer, reference_tokenizer = loaded(BYTE_TOKENIZER)
    expected = reference_tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    assert batch_tokenizer.encode(pa.array(texts)).to_pylist() == [
        encoding.ids for encoding in expected
    ]


def test_token_ids_match_reference_across_unicode_scripts():
    texts = [f"a b{char}c {char} {char}," for char in map(chr, range(0x3100))]
    actual = loaded(BYTE_TOKENIZER)[0].encode(pa.array(texts))
    assert actual.to_pylist() == [encode_token_ids(text) for text in texts]


@pytest.mark.parametrize("rows", [EDGE_CASE_TEXTS, []], ids=["odd", "empty"])
def test_round_trip_orders_by_id_with_contiguous_offsets(
    spark, tmp_path, at_scale, rows
):
    path = str(tmp_path / "store")
    write_token_store(
        documents(spark, rows), path, tokenizer_path(BYTE_TOKENIZER), end_id=7
    )
    stored = collect_rows(read_token_store(spark, path).orderBy("start"))
    sorted_rows = sorted(rows, key=lambda row: (row[0] is not None, row[0]))
    token_ids = [encode_token_ids(text) + [7] for _, text in sorted_rows]
    offsets = accumulate(map(len, token_ids), initial=0)
    assert stored == [
        (row[0], offset, len(ids), ids)
        for row, offset, ids in zip(sorted_rows, offsets, token_ids)
    ]


def test_indexed_orc_stripes_support_parallel_reads_and_predicate_pushdown(
    spark, tmp_path
):
    docs = documents(spark, [(n, prose(n)) for n in range(4000)])
    path = tmp_path / "store"
    with support.settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        write_token_store(
            docs, str(path), tokenizer_path(BYTE_TOKENIZER), stripe_bytes=65_536
        )
    [file] = (path / "documents").glob("*.orc")
    orc_file = orc.ORCFile(file)
    assert (orc_file.file_version, orc_file.row_index_stride) == ("0.12", 1000)

    apache = spark._jvm.org.apache
    options = apache.orc.OrcFile.readerOptions(spark._jsc.hadoopConfiguration())
    reader = apache.orc.OrcFile.createReader(apache.hadoop.fs.Path(str(file)), options)
    footer = " ".join(
        reader.rows().readStripeFooter(reader.getStripes()[0]).toString().split()
    )
    assert (
        "kind: BLOOM_FILTER_UTF8 column: 1" in footer
        and "kind: ROW_INDEX column: 1" in footer
    )
    assert footer.count("kind: DIRECT_V2") == 6

    with support.settings(spark, {"spark.sql.files.maxPartitionBytes": "32k"}):
        store = read_token_store(spark, str(path))
        assert (
            store.select(spark_partition_id()).distinct().count()
            == orc_file.nstripes
            > 2
        )
    assert "EqualTo(doc_id,2500)" in get_physical_plan(store.filter("doc_id = 2500"))


def test_query_checksums_match_reference_tokenizer(spark, sample_dir):
    expected, offset = [], 0
    for doc_id, text in sorted(
        read_sample_rows(sample_dir, "documents", "doc_id", "text")
    ):
        ids = encode_token_ids(text) + [0]
        expected.append((doc_id, offset, len(ids), zlib.crc32(pack_ids(ids))))
        offset += len(ids)
    assert_rows_equal(stored_tokens(spark, sample_dir), expected)
