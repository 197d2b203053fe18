"""BPE as a streaming transducer with bounded lookahead, and its incremental decoder.

Appending input can change earlier tokens only through a chain of merges of increasing rank, each of
which reaches one token further back. The longest such chain in a merge list bounds the required
lookahead (Berglund and van der Merwe, 2023): tokens that end at least that many bytes before the
end of the input are stable. The encoder emits those and buffers the rest, so its state stays
bounded regardless of text or word length.
"""

import codecs
import json
import re
import sys
import unicodedata
from collections.abc import Iterable, Sequence
from itertools import pairwise, repeat

import regex
from tokenizers import Regex, normalizers, pre_tokenizers

from tallyhouse.llm.vocabulary import BYTE_ALPHABET, WordCache, pack_ids, token_bytes

# Supported pre-tokenizer patterns: the first drops whitespace, the second preserves it.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
SPACE_PREFIXED_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Both patterns need at most this many characters of lookahead to determine a word boundary, and
# this many trailing characters of a long word to resume matching it with the same result.
SPLIT_LOOKAHEAD = 4

WORD_CACHE_SIZE = 300_000

_NO_MERGE = sys.maxsize

# Unicode versions agree on the code points below the combining marks. Any other text is normalised
# and split with the tokenizers library's Unicode tables, which the vocabularies assume.
_NON_LATIN_PATTERN = re.compile(r"[^\x00-\u02ff]")

# Matches the last character that NFC neither composes nor reorders with preceding characters.
_LAST_STARTER_PATTERN = regex.compile(r"(?rV1)[\p{ccc=0}&&\p{NFC_QC=Y}]")


def compute_lookahead_bound(merges: Iterable[Sequence[str]]) -> int:
    """Return how many symbols back new input can change tokens, given merges in priority order.

    A merge can consume an otherwise stable token only if its right operand derives from the new
    input, or from a token that an earlier merge made unstable.
    """
    lookahead_by_token: dict[str, int] = {}
    left_operands: dict[str, str] = {}
    seen_operands = set()
    for left, right in merges:
        if left + right in seen_operands:
            raise ValueError(
                f"{left + right!r} is merged further before the merge that makes it"
            )
        seen_operands.update((left, right))
        right_bound, token = 0, right
        while token:
            right_bound = max(right_bound, lookahead_by_token.get(token, 0))
            token = left_operands.get(token)
        lookahead_by_token[left] = max(
            lookahead_by_token.get(left, 0), right_bound + len(left)
        )
        if left_operands.setdefault(left + right, left) != left:
            raise ValueError(f"{left + right!r} is made by two merges")
    return max(lookahead_by_token.values(), default=1)


class MergeList:
    """The merge rules of a byte-level BPE model, applied to the bytes of one word."""

    def __init__(
        self,
        vocabulary: dict[str, int],
        merges: Sequence[Sequence[str]],
        word_suffix: str,
    ):
        self.lookahead = compute_lookahead_bound(merges)
        self._inner = [vocabulary[char] for char in BYTE_ALPHABET]
        self._final = [vocabulary[char + word_suffix] for char in BYTE_ALPHABET]
        self._ranks = {
            (vocabulary[a], vocabulary[b]): rank for rank, (a, b) in enumerate(merges)
        }
        self._merged = [vocabulary[a + b] for a, b in merges]
        self._lengths = {token_id: len(token) for token, token_id in vocabulary.items()}

    def advance(self, prefix: bytes) -> tuple[list[int], bytes]:
        """Return a partial word's stable ids and remaining bytes (under twice the lookahead)."""
        stable_ids, offset, window_size = [], 0, 2 * self.lookahead
        while len(prefix) - offset >= window_size:
            stable_limit = offset + window_size - self.lookahead
            for token_id in self._merge(
                [self._inner[byte] for byte in prefix[offset : offset + window_size]]
            ):
                # The tokenizations of the window and of the full word share a boundary at or after
                # this limit, and agree up to it.
                if offset >= stable_limit:
                    break
                stable_ids.append(token_id)
                offset += self._lengths[token_id]
        return stable_ids, prefix[offset:]

    def finish(self, word: bytes) -> list[int]:
        """Encode a complete word, or the final bytes of a partially encoded one."""
        stable_ids, remainder = self.advance(word[:-1])
        return stable_ids + self._merge(
            [*map(self._inner.__getitem__, remainder), self._final[word[-1]]]
        )

    def _merge(self, ids: list[int]) -> list[int]:
        get_rank = self._ranks.get
        ranks = list(map(get_rank, pairwise(ids), repeat(_NO_MERGE)))
        while ranks and (min_rank := min(ranks)) != _NO_MERGE:
            index = ranks.index(min_rank)
            ids[index] = self._merged[min_rank]
            del ids[index + 1], ranks[index]
            if index:
                ranks[index - 1] = get_rank((ids[index - 1], ids[index]), _NO_MERGE)
            if index < len(ranks):
                ranks[index] = get_rank((ids[index], ids[index + 1]), _NO_MERGE)
        return ids


class BpeModel:
    """A byte-level BPE tokenizer loaded from the tokenizers library's JSON format.

    Raises:
        ValueError: if the config uses unsupported options that would change the output.
    """

    def __init__(self, description: str):
        config = json.loads(description)
        model = config["model"]
        _validate_tokenizer_config(config)
        pattern = _get_split_pattern(config["pre_tokenizer"])
        self._steps = _get_normalizer_steps(config["normalizer"], pattern)
        self._normalizer = normalizers.Sequence(
            [getattr(normalizers, s)() for s in self._steps]
        )
        self._pattern = regex.compile(pattern)
        self._splitter = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)

        word_suffix = model["end_of_word_suffix"] or ""
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self.merges = MergeList(model["vocab"], pairs, word_suffix)
        self.word_ids = WordCache(self._encode_word, WORD_CACHE_SIZE)
        self.added = {token["content"]: token["id"] for token in config["added_tokens"]}
        self.added_pattern = re.compile(
            f"({'|'.join(map(re.escape, self.added)) or '(?!)'})"
        )

        # Without a decoder, the library joins the raw vocabulary tokens with spaces.
        self.separator, to_bytes = (
            (b"", token_bytes) if config["decoder"] else (b" ", str.encode)
        )
        tokens = (model["vocab"] | self.added).items()
        self.declared_bytes = {token_id: to_bytes(token) for token, token_id in tokens}
        self.readable_bytes = {
            token_id: token_bytes(
                token.replace(word_suffix, BYTE_ALPHABET[0x20])
                if word_suffix
                else token
            )
            for token, token_id in tokens
        }

    def normalise(self, text: str) -> str:
        """Apply the model's normalisation steps to the text."""
        if self._steps and _NON_LATIN_PATTERN.search(text):
            return self._normalizer.normalize_str(text)
        for step in self._steps:
            text = (
                text.lower()
                if step == "Lowercase"
                else unicodedata.normalize(step, text)
            )
        return text

    def settled_length(self, text: str) -> int:
        """Return the prefix length that can't form an added token or compose with later input."""
        limit = max(len(text) - max(map(len, self.added), default=0), 0)
        if "NFC" not in self._steps:
            return limit
        starter = _LAST_STARTER_PATTERN.search(text, 0, limit + 1)
        return starter.start() if starter else 0

    def words(self, text: str) -> list[str]:
        """Pre-tokenize normalised text into words. Merges never cross word boundaries."""
        if _NON_LATIN_PATTERN.search(text):
            return [word for word, _ in self._splitter.pre_tokenize_str(text)]
        return self._pattern.findall(text)

    def _encode_word(self, word: str) -> bytes:
        return pack_ids(self.merges.finish(word.encode()))


class StreamingEncoder:
    """Encodes one text, fed in chunks of any size, into packed token ids.

    Between chunks it buffers a few characters and fewer bytes than twice the lookahead. The
    exception is an unbroken run of combining marks, which normalisation has to sort as a whole.
    """

    def __init__(self, model: BpeModel):
        self._model = model
        self._raw = ""
        self._unsplit = ""
        self._open_word = b""

    @property
    def held(self) -> int:
        """The number of buffered characters and bytes."""
        return len(self._raw) + len(self._unsplit) + len(self._open_word)

    def feed(self, chunk: str, last: bool = False) -> bytes:
        """Consume a chunk and return the newly stable ids. Flush the buffers if ``last`` is set."""
        model, ids = self._model, []
        *segments, tail = model.added_pattern.split(self._raw + chunk)
        for plain_text, added_token in zip(segments[::2], segments[1::2]):
            ids += [
                self._encode(plain_text, True),
                pack_ids([model.added[added_token]]),
            ]
        stable_end = len(tail) if last else model.settled_length(tail)
        self._raw = tail[stable_end:]
        return b"".join([*ids, self._encode(tail[:stable_end], last)])

    def _encode(self, plain_text: str, last: bool) -> bytes:
        model = self._model
        text = self._unsplit + model.normalise(plain_text)
        words = model.words(text)
        stable_end = len(text)
        pending_word = ""
        while words and not last:
            start = text.rfind(words[-1], 0, stable_end)
            if start + len(words[-1]) + SPLIT_LOOKAHEAD <= len(text):
                break
            stable_end, pending_word = start, words.pop()

        leading_ids = []
        if words and self._open_word:
            leading_ids = model.merges.finish(self._open_word + words.pop(0).encode())
            self._open_word = b""
        prefix = pending_word[:-SPLIT_LOOKAHEAD]
        trailing_ids, self._open_word = model.merges.advance(
            self._open_word + prefix.encode()
        )
        self._unsplit = text[stable_end + len(prefix) :]
        packed_word_ids = b"".join(map(model.word_ids.__getitem__, words))
        return pack_ids(leading_ids) + packed_word_ids + pack_ids(trailing_ids)


class StreamingDecoder:
    """Decodes token ids, fed in chunks of any size, into text.

    Tokens are mapped to bytes, and an incremental UTF-8 decoder buffers at most three bytes of an
    incomplete character. Invalid bytes become U+FFFD and unknown ids are skipped. Output follows
    the tokenizer file's decoder config; with ``readable``, tokens are always decoded to their bytes
    and end-of-word suffixes become spaces.
    """

    def __init__(self, model: BpeModel, readable: bool = False):
        self._bytes = model.readable_bytes if readable else model.declared_bytes
        self._separator = b"" if readable else model.separator
        self._lead = b""
        self._characters = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: Iterable[int], last: bool = False) -> str:
        """Consume ids and return the completed characters. Flush the buffer if ``last`` is set."""
        data = self._separator.join(filter(None, map(self._bytes.get, ids)))
        if data:
            data, self._lead = self._lead + data, self._separator
        return self._characters.decode(data, last)


def _validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    added_tokens = config["added_tokens"]
    decoder = config["decoder"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    if model["type"] != "BPE" or any(
        model.get(option) for option in unsupported_options
    ):
        raise ValueError("only plain byte-level BPE models are supported")
    if decoder and decoder["type"] != "ByteLevel":
        raise ValueError(f"the {decoder['type']} decoder is not supported")
    flags = (
        "single_word",
        "lstrip",
        "rstrip",
        *(["normalized"] if config["normalizer"] else []),
    )
    has_prefix_conflict = any(
        b.startswith(a)
        for a, b in pairwise(sorted(token["content"] for token in added_tokens))
    )
    if has_prefix_conflict or any(
        token[flag] for token in added_tokens for flag in flags
    ):
        raise ValueError(
            "added tokens must match literally, and none may begin another"
        )


def _get_split_pattern(pre_tokenizer: dict | None) -> str:
    match (pre_tokenizer or {}).get("pretokenizers", [pre_tokenizer]):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return SPACE_PREFIXED_WORD_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if (
            pattern == WORD_PATTERN
        ):
            return WORD_PATTERN
    raise ValueError("this way of splitting words is not supported")


def _get_normalizer_steps(normalizer: dict | None, pattern: str) -> list[str]:
    steps = normalizer.get("normalizers", [normalizer]) if normalizer else []
    # Collapsing whitespace is a no-op when the split pattern drops it anyway.
    collapse_whitespace = {
        "type": "Replace",
        "pattern": {"Regex": r"\s+"},
        "content": " ",
    }
    names = [
        step["type"]
        for step in steps
        if step != collapse_whitespace or pattern != WORD_PATTERN
    ]
    if names not in ([], ["NFC"], ["Lowercase"], ["NFC", "Lowercase"]):
        raise ValueError(f"the normalizers {names} are not supported")
    return names
