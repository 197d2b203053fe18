"""Test the streaming BPE transducer against the tokenizers library."""

import hashlib
import json
import random
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm.bpe import decode_ids, encode_texts
from tallyhouse.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, bpe_digests
from tallyhouse.llm.tables import tokenizer_path
from tallyhouse.llm.transducer import (
    BpeModel,
    StreamingDecoder,
    StreamingEncoder,
    MergeList,
    compute_lookahead_bound,
)
from tallyhouse.llm.vocabulary import BYTE_ALPHABET, WordCache, pack_ids, unpack_ids
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXT_STRATEGY,
    documents,
    read_sample_rows,
    read_tokenizer_json,
)
from tests.support import assert_rows_equal, make_df, collect_rows

both_tokenizers = pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])


@cache
def loaded(name):
    return BpeModel(read_tokenizer_json(name)), Tokenizer.from_str(
        read_tokenizer_json(name)
    )


def feed_in_chunks(transducer, sequence, chunk_size):
    outputs = [
        transducer.feed(sequence[start : start + chunk_size])
        for start in range(0, len(sequence), chunk_size)
    ]
    return [*outputs, transducer.feed(sequence[:0], last=True)]


@both_tokenizers
@settings(max_examples=500, deadline=None)
@given(text=TEXT_STRATEGY, step=st.integers(1, 30))
def test_encoding_and_decoding_match_reference_for_any_chunk_size(name, text, step):
    model, reference = loaded(name)
    ids = reference.encode(text, add_special_tokens=False).ids
    assert (
        list(unpack_ids(b"".join(feed_in_chunks(StreamingEncoder(model), text, step))))
        == ids
    )
    decoded = reference.decode(ids, skip_special_tokens=False)
    assert "".join(feed_in_chunks(StreamingDecoder(model), ids, step)) == decoded


@both_tokenizers
@settings(deadline=None)
@given(
    ids=st.lists(st.integers(0, 300) | st.integers(0, 60_000)), step=st.integers(1, 4)
)
def test_decoding_invalid_utf8_and_unknown_ids_matches_reference(name, ids, step):
    model, reference = loaded(name)
    decoded = reference.decode(ids, skip_special_tokens=False)
    assert "".join(feed_in_chunks(StreamingDecoder(model), ids, step)) == decoded


@both_tokenizers
@pytest.mark.parametrize("letters", ["a", "theringsand", "漢字é", "!'.", " \n", "0123"])
def test_long_word_is_streamed_in_constant_memory(name, letters):
    model, reference = loaded(name)
    word = "".join(random.Random(0).choices(letters, k=6000))
    encoder, ids = StreamingEncoder(model), b""
    for start in range(0, len(word), 97):
        ids += encoder.feed(word[start : start + 97])
        assert encoder.held < 2 * model.merges.lookahead + 40
    ids += encoder.feed("", last=True)
    assert list(unpack_ids(ids)) == reference.encode(word, add_special_tokens=False).ids


def test_lookahead_bound_follows_longest_merge_chain():
    assert (
        compute_lookahead_bound([("d", "e"), ("c", "d"), ("b", "c"), ("a", "b")]) == 4
    )
    assert (
        compute_lookahead_bound([("a", "b"), ("b", "c"), ("c", "d"), ("d", "e")]) == 1
    )
    with pytest.raises(ValueError):
        compute_lookahead_bound([("ab", "a"), ("a", "b")])


def test_lookahead_is_sufficient_for_random_merge_lists():
    for seed in range(400):
        rng, tokens, merges = random.Random(seed), list("abc"), []
        for _ in range(rng.randint(1, 10)):
            left, right = rng.choices(tokens, k=2)
            if left + right not in tokens:
                tokens.append(left + right)
                merges.append((left, right))
        word = "".join(rng.choices(tokens, k=120))
        segmented = " " + "  ".join(word) + " "
        for left, right in merges:
            segmented = segmented.replace(f" {left}  {right} ", f" {left}{right} ")
        vocab = {token: n for n, token in enumerate([*BYTE_ALPHABET, *tokens[3:]])}
        expected = [vocab[token] for token in segmented.split()]
        assert MergeList(vocab, merges, "").finish(word.encode()) == expected


@pytest.mark.parametrize("part", ["normalizer", "pre_tokenizer", "decoder"])
def test_rejects_unsupported_tokenizer_config(part):
    config = json.loads(read_tokenizer_json(WORD_TOKENIZER)) | {
        part: {"type": "Metaspace"}
    }
    with pytest.raises(ValueError):
        BpeModel(json.dumps(config))


def test_word_cache_is_bounded_and_retains_earliest_entries():
    word_cache = WordCache(str.encode, capacity=8)
    assert [word_cache[str(n)] for n in range(100)] == [
        str(n).encode() for n in range(100)
    ]
    assert len(word_cache) <= 8 and "0" in word_cache


def test_edge_case_documents_round_trip_exactly(spark):
    path = tokenizer_path(BYTE_TOKENIZER)
    decoded_df = decode_ids(encode_texts(documents(spark, EDGE_CASE_TEXTS), path), path)
    expected = [(doc_id, text or "", "extra") for doc_id, text in EDGE_CASE_TEXTS]
    assert_rows_equal(decoded_df.select("doc_id", "decoded", "`a.b`"), expected)
    assert (
        collect_rows(encode_texts(documents(spark, []), path).select("n_tokens")) == []
    )


def test_readable_decoding_replaces_end_of_word_markers_with_spaces(spark):
    ids = StreamingEncoder(loaded(WORD_TOKENIZER)[0]).feed("Grüß  Gott!", last=True)
    encoded_df = make_df(spark, [(ids,), (None,)], "token_ids BINARY")
    decoded_df = decode_ids(
        encoded_df, tokenizer_path(WORD_TOKENIZER), readable=True
    ).select("decoded")
    assert_rows_equal(decoded_df, [("grüß gott ! ",), ("",)])


def test_query_digests_match_reference(spark, sample_dir):
    reference = loaded(WORD_TOKENIZER)[1]
    expected = []
    for doc_id, text in read_sample_rows(sample_dir, "documents", "doc_id", "text"):
        ids = reference.encode(text, add_special_tokens=False).ids
        payloads = (
            pack_ids(ids),
            reference.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert_rows_equal(bpe_digests(spark, sample_dir), expected)
