"""Detect benchmark passages in documents with an Aho-Corasick automaton.

Texts are tokenised into words: A-Z are lowercased, and non-alphanumeric ASCII characters are
delimiters. Every window of consecutive words in a benchmark text is a pattern in one automaton, which
scans each document once regardless of the pattern count. Matches are mapped back to the original text.
"""

import math
import re
from array import array
from collections.abc import Iterable, Sequence
from functools import partial
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    explode,
    flatten,
    lit,
    octet_length,
    pmod,
    sha2,
    struct,
    xxhash64,
)

from tallyhouse.llm.automaton import UNKNOWN, WordAutomaton, build_automaton
from tallyhouse.llm.columns import text_or_empty, join_lookup
from tallyhouse.llm.workers import distribute_arrays, with_python_columns_batched
from tallyhouse.operators.routing import union_by_name
from tallyhouse.sources.workspace import materialize

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

_WORDS = re.compile(WORD)
_NORMALISED = bytes(
    byte if _WORDS.match(chr(byte)) else 0x20 for byte in range(256)
).lower()

_SPANS = "ARRAY<STRUCT<first_word INT, end_word INT, start INT, end INT>>"
_FINDINGS = f"n_words BIGINT, n_hit BIGINT, item_ids ARRAY<STRING>, spans {_SPANS}"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    fields: Sequence[str] = ("text",),
    automaton_bytes: int = 64 * 1024 * 1024,
) -> DataFrame:
    """Annotate each document with its benchmark overlap, without shuffling the documents.

    Adds ``n_words``; ``n_hit``, the number of words inside any matched window; ``item_ids``, sorted
    as strings; and ``spans``, the runs of matched words with their word indices and code point
    offsets in the original text, zero-based and end-exclusive.

    Null and empty texts have no words, long texts are not truncated, and duplicate rows each get a
    result. A benchmark text shorter than a window is one window, and one without words is ignored.
    Rows sharing an ``item_id`` are one item; rows with a null id still match but are not listed.

    Args:
        fields: the benchmark's text columns, such as question and answer. Windows never span columns.
        automaton_bytes: the limit on benchmark text collected for one automaton, which uses about
            fifteen times that much memory, once per executor. A larger benchmark is sharded across
            several automata, each with its own pass over the documents, and the results are the same.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    exploded = benchmark.select(
        col("item_id").cast("string"), explode(F.array(*fields))
    )
    items = materialize(
        exploded.toDF("item_id", "text").filter("text != ''").distinct()
    )
    item_bytes = octet_length(concat_ws("", "item_id", "text"))
    n_shards = math.ceil(
        (items.agg(F.sum(item_bytes)).first()[0] or 1) / automaton_bytes
    )
    shard_id = pmod(xxhash64("text", "item_id"), lit(n_shards))
    *prior_shards, last_shard = (
        items.filter(shard_id == index) for index in range(n_shards)
    )
    scan = partial(_scan_documents, window_words)
    if not prior_shards:
        return scan(docs, last_shard)

    join_key = sha2(text_or_empty(), 256)
    texts = docs.select("text", join_key.alias("key"))
    matches = union_by_name(
        materialize(
            scan(texts, shard).filter("n_hit > 0").select("key", "item_ids", "spans")
        )
        for shard in prior_shards
    )
    # Duplicate texts have identical results, so each set has at most one entry per pass.
    aggregations = (
        flatten(collect_set(name)).alias(name) for name in ("item_ids", "spans")
    )
    prior_matches = materialize(matches.groupBy("key").agg(*aggregations))
    return scan(
        join_lookup(docs, join_key, prior_matches), last_shard, "item_ids", "spans"
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return the documents, unchanged, in which ``find_contamination`` finds no match."""
    packed = docs.select(struct("*").alias("row"), "text")
    return (
        find_contamination(packed, benchmark, **options)
        .filter("n_hit = 0")
        .select("row.*")
    )


def _words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALISED).split()


def _scan_documents(
    width: int, docs: DataFrame, items: DataFrame, *known: str
) -> DataFrame:
    spark = docs.sparkSession
    item_ids, texts = (
        items.select("item_id", col("text").cast("binary")).toArrow().columns
    )
    automaton, word_ids = build_automaton(
        enumerate(_words(text.as_py()) for text in texts), width
    )
    load_arrays = distribute_arrays(spark, automaton)
    broadcast_ids = spark.sparkContext.broadcast((word_ids, item_ids.to_pylist()))

    def create_scanner() -> partial:
        return partial(_scan_batch, WordAutomaton(*load_arrays()), *broadcast_ids.value)

    return with_python_columns_batched(
        docs, [text_or_empty().cast("binary"), *known], _FINDINGS, create_scanner
    )


def _scan_batch(
    automaton: WordAutomaton,
    word_ids: dict[bytes, int],
    item_ids: list[str | None],
    batch: pa.Array,
    *known: pa.Array,
) -> list[tuple]:
    """Scan a batch as one token sequence, with an ``UNKNOWN`` token terminating each text."""
    texts = batch.to_pylist()
    token_ids = array("i")
    offsets = [0]
    for text in texts:
        token_ids.extend([*map(word_ids.get, _words(text), repeat(UNKNOWN)), UNKNOWN])
        offsets.append(len(token_ids))
    batch_states = automaton.scan(np.array(token_ids, np.int32))

    def collect_matches(
        text: bytes, states: np.ndarray, known_items=None, known_spans=None
    ) -> tuple:
        items = set(known_items or ())
        matches = [(span["first_word"], span["end_word"]) for span in known_spans or ()]
        for starts, ends, item_indices in automaton.keys_at(states):
            matches += zip(starts.tolist(), ends.tolist())
            items.update(item_ids[index] for index in item_indices)
        word_ranges = _merged(matches)
        spans = (
            _locate_word_spans(text.decode(errors="replace"), word_ranges)
            if word_ranges
            else []
        )
        return (
            len(states),
            sum(end - start for start, end in word_ranges),
            sorted(items - {None}),
            spans,
        )

    states_per_text = (
        batch_states[start : end - 1] for start, end in pairwise(offsets)
    )
    return list(
        map(
            collect_matches,
            texts,
            states_per_text,
            *(column.to_pylist() for column in known),
        )
    )


def _merged(ranges: Iterable[tuple[int, int]]) -> list[list[int]]:
    merged: list[list[int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _locate_word_spans(
    text: str, word_ranges: list[list[int]]
) -> list[tuple[int, int, int, int]]:
    offsets = [
        word.span() for word in islice(_WORDS.finditer(text), word_ranges[-1][1])
    ]
    return [
        (start, end, offsets[start][0], offsets[end - 1][1])
        for start, end in word_ranges
    ]
