"""Tokenize Arrow batches with the tokenizers library, encoding each distinct word only once.

The library takes microseconds per word, and most words in a batch are duplicates. Each batch is
therefore split at guaranteed byte-level pre-token boundaries. The library encodes the distinct words
not cached from earlier batches, and Arrow gathers their token ids back into the original order.
"""

import json
import re
from collections.abc import Callable
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallyhouse.llm.vocabulary import (
    BYTE_ALPHABET,
    MAX_CACHED_WORD_LENGTH,
    to_byte_alphabet,
    token_bytes,
)

WORD_CACHE_SIZE = 300_000

# Uncached words are concatenated into chunks of this size to amortize the library's per-text overhead.
WORDS_PER_RUN = 64

# A space followed by these Latin or Cyrillic letters is a single pre-token in every Unicode version.
_SINGLE_PRETOKEN_PATTERN = "^ [A-Za-zÀ-ÖØ-öø-ɏЀ-ҁ]+$"

_TOKEN_IDS_TYPE = pa.large_list(pa.int32())

# Bit flags for byte classes. All non-ASCII whitespace starts with one of four UTF-8 lead bytes.
# "<" is not classed as visible because it may start an added token, which ends the preceding text.
_ALPHANUMERIC, _STOP, _VISIBLE = 1, 2, 4
_PUNCTUATION_CHARS = ".,;:!?"
_WHITESPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
_BYTE_CLASSES = bytes(
    _ALPHANUMERIC * (chr(byte) in ascii_letters + digits)
    + _STOP * (chr(byte) in _PUNCTUATION_CHARS)
    + _VISIBLE * (byte > 0x20 and byte not in (*_WHITESPACE_LEAD_BYTES, ord("<")))
    for byte in range(256)
)


class BatchTokenizer:
    """Batch encoder that matches the library's ids without added special tokens, truncation or padding.

    Caches the ``known_words`` most frequent words. Falls back to encoding whole texts if the
    tokenizer does not use standard byte-level pre-tokenization.
    """

    def __init__(self, description: str, known_words: int = WORD_CACHE_SIZE):
        self._tokenizer = Tokenizer.from_str(description)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _supports_word_splitting(json.loads(description))
        self._merger = Tokenizer(self._tokenizer.model)
        vocab = self._tokenizer.get_vocab()
        self._token_sizes = np.zeros(max(vocab.values()) + 1, np.int64)
        self._token_sizes[list(vocab.values())] = [len(token_bytes(t)) for t in vocab]
        self._capacity = known_words
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)
        self._counts = np.zeros(0, np.int64)

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        """Return the token ids of each text. Texts must not be null."""
        if not self._by_word or not len(texts):
            return _encode_each(self._whole, texts)
        data, offsets = _to_bytes_and_offsets(texts)
        word_starts = _find_word_starts(data, offsets)
        words = pa.concat_arrays(
            [self._words, _to_string_array(data, word_starts)]
        ).dictionary_encode()
        num_cached = len(self._words)
        ids = pa.concat_arrays(
            [self._ids, self._new_words(words.dictionary[num_cached:])]
        )
        gathered_ids = ids.take(words.indices[num_cached:])
        self._remember(words.dictionary, ids, words.indices[num_cached:].to_numpy())
        token_offsets = gathered_ids.offsets.take(np.searchsorted(word_starts, offsets))
        return pa.LargeListArray.from_arrays(token_offsets, gathered_ids.values)

    def _whole(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _unsplit(self, pretokens: str) -> list[int]:
        """Encode concatenated pre-tokens with BPE merges only, since no token spans two words."""
        return self._merger.encode_batch_fast([to_byte_alphabet(pretokens)])[0].ids

    def _new_words(self, words: pa.Array) -> pa.LargeListArray:
        """Encode uncached words, chunking those that start with a space and a letter.

        Such words are pre-tokenized the same way at any position in a chunk.
        """
        masks = (
            pc.match_substring_regex(words, pattern)
            for pattern in (r"^ \pL", _SINGLE_PRETOKEN_PATTERN)
        )
        categories = sum(
            mask.to_numpy(zero_copy_only=False).astype(np.int8) for mask in masks
        )
        other_words, space_prefixed, single_pretokens = (
            words.filter(categories == category) for category in range(3)
        )
        chunked_ids = [
            self._in_runs(self._whole, space_prefixed),
            self._in_runs(self._unsplit, single_pretokens),
        ]
        ids = pa.concat_arrays([_encode_each(self._whole, other_words), *chunked_ids])
        return ids.take(pc.sort_indices(pc.sort_indices(categories)))

    def _in_runs(
        self, encode: Callable[[str], list[int]], words: pa.Array
    ) -> pa.LargeListArray:
        """Encode words in chunks, then split the ids by word using cumulative token byte lengths."""
        data, offsets = _to_bytes_and_offsets(words)
        chunks = _to_string_array(data, np.append(offsets[::WORDS_PER_RUN], len(data)))
        ids = _encode_each(encode, chunks).flatten()
        token_ends = np.cumsum(self._token_sizes[ids.to_numpy()])
        return pa.LargeListArray.from_arrays(
            np.searchsorted(token_ends, offsets, side="right"), ids
        )

    def _remember(
        self, words: pa.Array, ids: pa.Array, word_indices: np.ndarray
    ) -> None:
        counts = np.bincount(word_indices, minlength=len(words))
        counts[: len(self._counts)] += self._counts
        candidates = np.flatnonzero(
            pc.binary_length(words).to_numpy() <= MAX_CACHED_WORD_LENGTH
        )
        if len(candidates) > self._capacity:
            candidates = candidates[
                np.argpartition(-counts[candidates], self._capacity)[: self._capacity]
            ]
        keep_mask = np.zeros(len(words), bool)
        keep_mask[candidates] = True
        self._words, self._ids, self._counts = (
            words.filter(keep_mask),
            ids.filter(keep_mask),
            counts[keep_mask],
        )


def _encode_each(
    encode: Callable[[str], list[int]], texts: pa.Array
) -> pa.LargeListArray:
    return pa.array(map(encode, texts.to_pylist()), _TOKEN_IDS_TYPE, size=len(texts))


def _to_bytes_and_offsets(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    _, offsets_buffer, data = (
        texts.cast(pa.large_string()).take(np.arange(len(texts))).buffers()
    )
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1)
    return data.to_pybytes()[: offsets[-1]], offsets


def _to_string_array(data: bytes, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, *map(pa.py_buffer, (offsets, data))
    )


def _find_word_starts(data: bytes, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which the data can be split without changing any token ids.

    Besides ``text_offsets``, it is safe to split before a space or line feed that precedes a visible
    character, after such a line feed, and between a letter or digit and one of ``_PUNCTUATION_CHARS``.
    """
    values, classes = (
        np.frombuffer(view, np.uint8) for view in (data, data.translate(_BYTE_CLASSES))
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    before_visible = (classes[1:] & _VISIBLE != 0) & ~is_boundary[1:-1]
    line_feed = before_visible & (values[:-1] == ord("\n"))
    is_boundary[:-2] |= line_feed | before_visible & (values[:-1] == ord(" "))
    is_boundary[1:-1] |= line_feed | (classes[:-1] & _ALPHANUMERIC != 0) & (
        classes[1:] & _STOP != 0
    )
    return np.flatnonzero(is_boundary)


def _supports_word_splitting(config: dict) -> bool:
    """Return whether every byte has a token and no pre-token, token or added token spans two words."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    required_options = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    return (
        required_options.items() <= pre_tokenizer.items()
        and not config["normalizer"]
        and model["type"] == "BPE"
        and not any(map(model.get, unsupported_options))
        and all(char in model["vocab"] for char in BYTE_ALPHABET)
        and all(
            token_bytes(token).decode(errors="replace").isspace()
            for token in model["vocab"]
            if to_byte_alphabet(" ") in token[1:]
        )
        and all(
            re.fullmatch(r"<[\w|/-]+>", token["content"], re.ASCII)
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in config["added_tokens"]
        )
    )
