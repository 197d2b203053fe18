"""Shared utilities for byte-level tokenizers: the byte alphabet, id packing and a word cache."""

import struct
from collections.abc import Callable, Sequence

# Vocabularies map these bytes to their Latin-1 characters, and the rest to code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]

BYTE_ALPHABET = "".join(
    chr(byte if byte in _PRINTABLE_BYTES else 0x100 + _NON_PRINTABLE_BYTES.index(byte))
    for byte in range(256)
)
_CHAR_TO_BYTE = {char: byte for byte, char in enumerate(BYTE_ALPHABET)}

ID_BYTES = 4
MAX_CACHED_WORD_LENGTH = 40


def to_byte_alphabet(text: str) -> str:
    """Map the text's UTF-8 bytes to the byte-level alphabet."""
    return text.encode().decode("latin-1").translate(BYTE_ALPHABET)


def token_bytes(token: str) -> bytes:
    """Convert a token to bytes, falling back to UTF-8 if it has characters outside the alphabet."""
    if all(char in _CHAR_TO_BYTE for char in token):
        return bytes(_CHAR_TO_BYTE[char] for char in token)
    return token.encode()


def pack_ids(ids: Sequence[int]) -> bytes:
    """Serialize token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


def unpack_ids(packed: bytes) -> tuple[int, ...]:
    """Deserialize token ids produced by ``pack_ids``."""
    return struct.unpack(f"<{len(packed) // ID_BYTES}I", packed)


class WordCache(dict):
    """A lazily populated cache of packed token ids, holding at most ``capacity`` short words.

    Frequent words tend to appear early, so the newest entries are evicted first.
    """

    def __init__(self, encode: Callable[[str], bytes], capacity: int):
        super().__init__()
        self._encode, self._capacity = encode, capacity

    def __missing__(self, word: str) -> bytes:
        ids = self._encode(word)
        if len(word) <= MAX_CACHED_WORD_LENGTH:
            if len(self) >= self._capacity:
                for _ in range(self._capacity // 4 + 1):
                    self.popitem()
            self[word] = ids
        return ids
