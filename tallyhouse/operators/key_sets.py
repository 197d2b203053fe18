"""Semi and anti joins between a large table and a key set that avoid shuffling most non-matches.

Small key sets are broadcast. Larger ones are summarized in a fixed-size Bloom filter, which rules
out most rows before the shuffle. The remaining candidates go through an exact join, so false
positives never affect the result, even if the filter is saturated.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    isnull,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from tallyhouse.operators.lookups import (
    SaltFactor,
    Lookup,
    enrich,
    fits_broadcast,
    materialize_unless_small,
)
from tallyhouse.sources.workspace import materialize

# Bloom filter size in 64-bit words. Gives a false positive rate of about 1% at five million keys.
BLOOM_WORDS = 2**20

# Bits set per key. They all fall in one word, so probing a row takes a single lookup.
BITS_PER_KEY = 4

_WORD = "_bloom_word"
_BITS = "_bloom_bits"
_FOUND = "_found"


@dataclass(frozen=True)
class KeySet:
    """Distinct ``keys`` of one or more columns, used to filter tables that have those columns.

    Matching is null-safe. ``bloom`` holds the Bloom filter's non-zero words, or is ``None`` if the
    set is small enough to broadcast.
    """

    keys: DataFrame
    bloom: DataFrame | None = None
    words: int = BLOOM_WORDS

    @classmethod
    def of(cls, keys: DataFrame, num_words: int = BLOOM_WORDS) -> "KeySet":
        """Build a reusable key set from the distinct rows of ``keys``."""
        distinct_keys = materialize_unless_small(keys.distinct())
        if fits_broadcast(distinct_keys):
            return cls(distinct_keys)
        word, mask = _bloom_word_and_mask(distinct_keys, num_words)
        bloom = distinct_keys.groupBy(word.alias(_WORD)).agg(bit_or(mask).alias(_BITS))
        return cls(distinct_keys, materialize(bloom), num_words)

    def matching(self, df: DataFrame, copies: SaltFactor | None = None) -> DataFrame:
        """Return the rows whose key is in the set. ``copies`` is the salt factor, as in ``Lookup``."""
        return self._looked_up(df, True, copies).drop(_FOUND)

    def others(self, df: DataFrame, copies: SaltFactor | None = None) -> DataFrame:
        """Return the rows whose key is not in the set."""
        unmatched = (
            self._looked_up(df, False, copies).filter(isnull(_FOUND)).drop(_FOUND)
        )
        return (
            unmatched
            if self.bloom is None
            else self._sifted(df, False).union(unmatched)
        )

    def _sifted(self, df: DataFrame, keep_candidates: bool) -> DataFrame:
        word, mask = _bloom_word_and_mask(self.keys, self.words)
        probed = df.join(broadcast(self.bloom), word == col(_WORD), "left")
        might_contain = col(_BITS).bitwiseAND(mask).eqNullSafe(mask)
        return probed.filter(might_contain if keep_candidates else ~might_contain).drop(
            _WORD, _BITS
        )

    def _looked_up(
        self, df: DataFrame, required: bool, copies: SaltFactor | None
    ) -> DataFrame:
        flagged_keys = self.keys.withColumn(_FOUND, lit(True))
        join_keys = self.keys.columns
        candidates = df if self.bloom is None else self._sifted(df, True)
        return enrich(
            candidates,
            Lookup(flagged_keys, join_keys, required, nulls_match=True, copies=copies),
        )


def _bloom_word_and_mask(keys: DataFrame, num_words: int) -> tuple[Column, Column]:
    """Return the Bloom filter word index and bit mask for a row's key."""
    # Cast so that tables with narrower or wider key types produce the same hash.
    key_hash = xxhash64(*(col(name).try_cast(dtype) for name, dtype in keys.dtypes))
    offsets = (
        shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(BITS_PER_KEY)
    )
    masks = (
        call_function("shiftleft", lit(1).cast("bigint"), offset) for offset in offsets
    )
    return shiftrightunsigned(key_hash, 6 * BITS_PER_KEY) % num_words, reduce(
        Column.bitwiseOR, masks
    )
