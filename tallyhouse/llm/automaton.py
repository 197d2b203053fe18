"""A word-level Aho-Corasick automaton stored in flat arrays.

Its keys are all word n-grams of the input texts. Each state takes 13 bytes, and the arrays can be
memory-mapped so that all workers on a node share one copy.
"""

from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# The initial state, and the id for out-of-vocabulary words.
ROOT = UNKNOWN = 0

# Words per lane in the vectorized scan, and states per batch when computing
# failure links.
LANE_WORDS = 128
_LINK_BATCH_SIZE = 2**18


class WordAutomaton(NamedTuple):
    """Aho-Corasick automaton with states numbered by depth, then by parent and word id.

    Attributes:
        from_root: the transition from the root for each word id.
        edges: each state's incoming edge, encoded as ``parent * vocab_size + word_id``. The state
            numbering keeps this array sorted.
        fallback: each state's failure link, i.e. the state of its longest proper suffix.
        accepts: for each state, whether it or one of its suffixes is a key.
        levels: the first state at each depth, starting at depth 1.
        key_states: sorted terminal states, with one entry per (key, source text) pair.
        key_owners: the source text id for each entry in ``key_states``.
    """

    from_root: np.ndarray
    edges: np.ndarray
    fallback: np.ndarray
    accepts: np.ndarray
    levels: np.ndarray
    key_states: np.ndarray
    key_owners: np.ndarray

    def step(self, states: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Advance each state by its word, following failure links until a transition exists."""
        next_states = self.from_root[word_ids]
        pending = np.flatnonzero((states != ROOT) & (word_ids != UNKNOWN))
        states = states[pending]
        while len(pending):
            target_edges = (
                states.astype(np.int64) * len(self.from_root) + word_ids[pending]
            )
            positions = np.minimum(
                np.searchsorted(self.edges, target_edges), len(self.edges) - 1
            )
            found = self.edges[positions] == target_edges
            states = self.fallback[states]
            next_states[pending[found]] = positions[found]
            retry_mask = ~found & (states != ROOT)
            pending = pending[retry_mask]
            states = states[retry_mask]
        return next_states

    def scan(self, word_ids: np.ndarray) -> np.ndarray:
        """Return the state after each word.

        A state's lookback is bounded by the longest key, so the input is split into lanes that
        overlap by that length, and all lanes advance in one vectorized step.
        """
        overlap = len(self.levels)
        padded = np.pad(word_ids, (overlap, LANE_WORDS - len(word_ids) % LANE_WORDS))
        lanes = sliding_window_view(padded, overlap + LANE_WORDS)[::LANE_WORDS]
        states = np.zeros((overlap + LANE_WORDS + 1, len(lanes)), np.int32)
        for i, column in enumerate(lanes.T.copy()):
            states[i + 1] = self.step(states[i], column)
        return states[overlap + 1 :].T.ravel()[: len(word_ids)]

    def keys_at(
        self, states: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, set[int]]]:
        """Yield start offsets, exclusive end offsets and source text ids of matches in scanned states."""
        positions = np.flatnonzero(self.accepts[states])
        states = states[positions]
        while len(positions):
            lo, hi = (
                self.key_states.searchsorted(states, side) for side in ("left", "right")
            )
            ends, key_ranges = positions[lo < hi] + 1, set(
                zip(lo.tolist(), hi.tolist())
            )
            text_ids = {
                text_id
                for bounds in key_ranges
                for text_id in self.key_owners[slice(*bounds)].tolist()
            }
            yield ends - np.searchsorted(
                self.levels, states[lo < hi], "right"
            ), ends, text_ids
            states = self.fallback[states]
            positions, states = (
                positions[self.accepts[states]],
                states[self.accepts[states]],
            )


def build_automaton(
    texts: Iterable[tuple[int, list[bytes]]], ngram_size: int
) -> tuple[WordAutomaton, dict[bytes, int]]:
    """Build an automaton and its vocabulary from all n-grams of ``(text_id, words)`` pairs.

    A text with fewer than ``ngram_size`` words becomes a single key. Empty texts are skipped.
    """
    vocab, word_ids, lengths, text_ids = (
        defaultdict(count(1).__next__),
        array("i"),
        [],
        [],
    )
    for text_id, words in texts:
        if words:
            word_ids.extend(map(vocab.__getitem__, words))
            lengths.append(len(words))
            text_ids.append(text_id)
    word_ids, lengths, text_ids = (
        np.array(values, np.int32) for values in (word_ids, lengths, text_ids)
    )
    remaining = (
        np.repeat(np.cumsum(lengths), lengths) - np.arange(len(word_ids))
    ).astype(np.int32)
    starts = np.flatnonzero(
        remaining >= np.repeat(np.minimum(lengths, ngram_size), lengths)
    ).astype(np.int32)
    keys = (
        starts,
        np.minimum(remaining[starts], ngram_size),
        np.repeat(text_ids, lengths)[starts],
    )
    return _build_automaton_by_depth(word_ids, len(vocab) + 1, *keys), dict(vocab)


def _build_automaton_by_depth(
    word_ids: np.ndarray,
    vocab_size: int,
    starts: np.ndarray,
    key_lengths: np.ndarray,
    text_ids: np.ndarray,
) -> WordAutomaton:
    """Build the trie breadth-first, computing each level's failure links from the previous levels."""
    capacity, num_states = int(key_lengths.sum()) + 1, 1
    state_arrays = [np.zeros(capacity, dtype) for dtype in (np.int64, np.int32, bool)]
    (edges, fallback, accepts), from_root = state_arrays, np.zeros(vocab_size, np.int32)
    states, levels, outputs = (
        np.zeros(len(starts), np.int64),
        [],
        np.zeros((2, 0), np.int32),
    )

    def get_current_automaton() -> WordAutomaton:
        populated = (values[:num_states] for values in state_arrays)
        return WordAutomaton(
            from_root, *populated, np.array(levels, np.int32), *outputs
        )

    while len(starts):
        level_edges, states = np.unique(
            states * vocab_size + word_ids[starts + len(levels)], return_inverse=True
        )
        states += num_states
        edges[num_states : num_states + len(level_edges)], partial_automaton = (
            level_edges,
            get_current_automaton(),
        )
        for offset in range(0, len(level_edges), _LINK_BATCH_SIZE):
            parents, edge_word_ids = np.divmod(
                level_edges[offset : offset + _LINK_BATCH_SIZE], vocab_size
            )
            new_states = np.arange(len(edge_word_ids)) + num_states + offset
            if levels:
                fallback[new_states] = partial_automaton.step(
                    fallback[parents], edge_word_ids
                )
                accepts[new_states] = accepts[fallback[new_states]]
            else:
                from_root[edge_word_ids] = new_states
        levels.append(num_states)
        num_states += len(level_edges)
        if (is_terminal := key_lengths == len(levels)).any():
            accepts[states[is_terminal]] = True
            state_text_pairs = np.divmod(
                np.unique(states[is_terminal] << 32 | text_ids[is_terminal]), 2**32
            )
            outputs = np.concatenate(
                [outputs, np.array(state_text_pairs, np.int32)], axis=1
            )
            starts = starts[~is_terminal]
            key_lengths = key_lengths[~is_terminal]
            text_ids = text_ids[~is_terminal]
            states = states[~is_terminal]
    return get_current_automaton()
