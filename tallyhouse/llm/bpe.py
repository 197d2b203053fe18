"""Encode documents as BPE token ids and decode them using the streaming transducer.

Ids are stored in binary columns as little-endian uint32 values, the format that training data
loaders memory-map. Results match the tokenizers library with special tokens neither added nor
skipped. Every row, including duplicates, is processed within its partition, so there is no shuffle.
Texts of any length are streamed through the transducer in chunks.
"""

from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit

from tallyhouse.llm.columns import text_or_empty
from tallyhouse.llm.transducer import BpeModel, StreamingDecoder, StreamingEncoder
from tallyhouse.llm.vocabulary import ID_BYTES, unpack_ids
from tallyhouse.llm.workers import with_python_columns

# Size of each transducer input chunk, in characters for text or bytes for packed ids.
CHUNK_SIZE = 16 * 1024

_ENCODED_SCHEMA = "token_ids BINARY, n_tokens BIGINT"


def encode_texts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens``. Null or empty text produces no tokens."""
    return _apply_model(
        docs, text_or_empty(), _ENCODED_SCHEMA, tokenizer_file, _encode_text
    )


def decode_ids(df: DataFrame, tokenizer_file: str, readable: bool = False) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column. Null or empty ids produce an empty string.

    Args:
        readable: restore bytes and spaces even if the tokenizer file declares no decoder.
    """
    ids = coalesce("token_ids", lit(b""))
    decode_fn = partial(_decode_packed_ids, readable=readable)
    return _apply_model(df, ids, "decoded STRING", tokenizer_file, decode_fn)


def encode_and_decode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Combine ``encode_texts`` and ``decode_ids`` in a single pass through the Python workers."""
    output_schema = f"{_ENCODED_SCHEMA}, decoded STRING"
    return _apply_model(
        docs, text_or_empty(), output_schema, tokenizer_file, _round_trip_text
    )


def _apply_model(
    df: DataFrame,
    input_col: Column,
    output_schema: str,
    tokenizer_file: str,
    row_fn: Callable,
) -> DataFrame:
    sc = df.sparkSession.sparkContext
    tokenizer_broadcast = sc.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))
    return with_python_columns(
        df,
        [input_col],
        output_schema,
        lambda: partial(row_fn, _load_worker_model(tokenizer_broadcast.value)),
    )


@lru_cache(maxsize=1)
def _load_worker_model(description: str) -> BpeModel:
    return BpeModel(description)


def _iter_chunks(data: str | bytes) -> Iterator[tuple[str | bytes, bool]]:
    for start in range(0, len(data), CHUNK_SIZE):
        yield data[start : start + CHUNK_SIZE], start + CHUNK_SIZE >= len(data)


def _encode_text(model: BpeModel, text: str) -> tuple[bytes, int]:
    encoder = StreamingEncoder(model)
    ids = b"".join(
        encoder.feed(chunk, is_last) for chunk, is_last in _iter_chunks(text)
    )
    return ids, len(ids) // ID_BYTES


def _decode_packed_ids(
    model: BpeModel, ids: bytes, readable: bool = False
) -> tuple[str]:
    decoder = StreamingDecoder(model, readable)
    return (
        "".join(
            decoder.feed(unpack_ids(chunk), is_last)
            for chunk, is_last in _iter_chunks(ids)
        ),
    )


def _round_trip_text(model: BpeModel, text: str) -> tuple[bytes, int, str]:
    ids, num_tokens = _encode_text(model, text)
    return ids, num_tokens, *_decode_packed_ids(model, ids)
