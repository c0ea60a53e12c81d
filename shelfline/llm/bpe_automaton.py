"""A deterministic finite automaton (DFA) that accepts exactly the token sequences BPE produces.

Construction starts from one state with a self-loop for every byte. For each merge (u, v), wherever
transition u is followed by transition v, a new transition uv spans both, and the u transitions are
redirected to a copy of their target state without v (Berglund, Martens and van der Merwe,
"Constructing a BPE Tokenization DFA"). Each word has exactly one path, whose labels are its tokens.

Two properties keep the transition table small. All transitions with the same label share a target,
so a state is identified by its incoming label. A state has transition uv only if it had u, so with
labels numbered depth first by left token, each merge removes one contiguous range from a state.
"""

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

Merge = tuple[bytes, bytes]
_SINGLE_BYTES = [bytes([value]) for value in range(256)]
# Longer words are tokenized individually so they don't prolong the vectorised loop for the batch.
_LONG_WORD_THRESHOLD = 200


@dataclass(frozen=True)
class TokenAutomaton:
    """Lookup tables for the DFA. Labels and states share ids, and the start state comes last."""

    labels: list[bytes]
    lengths: np.ndarray
    # Ranges of state * len(labels) + label with no transition, stored as start, stop, start, ...
    gaps: np.ndarray
    # Trie of the labels as sorted (node << 8 | byte) keys; entry n leads to node n + 1.
    trie: np.ndarray
    # The longest label that is a prefix of each node, and a proper prefix of each label; or -1.
    longest: np.ndarray
    shorter: np.ndarray

    def paths(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the label of the token ending at each byte, or -1. ``bounds`` delimits the words.

        The search is vectorised across words. It tries the longest token first and backtracks one
        token at a dead end. Only one path reaches any position, so none is visited twice.
        """
        path = np.full(len(data), -1)
        num_labels = len(self.labels)
        starts = bounds[:-1]
        ends = bounds[1:]
        is_short = np.diff(bounds) <= _LONG_WORD_THRESHOLD
        for start, end in zip(starts[~is_short], ends[~is_short]):
            path[start:end] = self._one_path(data[start:end])

        starts, ends = starts[is_short], ends[is_short]
        pos = starts.copy()
        labels = self._longest_at(data, starts, ends)
        while len(pos):
            states = np.where(pos > starts, path[pos - 1], num_labels)
            backtrack = labels < 0
            advance = ~backtrack & (
                self.gaps.searchsorted(states * num_labels + labels, "right") % 2 == 0
            )

            path[pos[backtrack] - 1], labels[backtrack] = -1, states[backtrack]
            pos[backtrack] -= self.lengths[labels[backtrack]]
            pos[advance] += self.lengths[labels[advance]]
            path[pos[advance] - 1] = labels[advance]

            active = pos < ends
            starts = starts[active]
            ends = ends[active]
            pos = pos[active]
            advance = advance[active]
            labels = self.shorter[labels[active]]
            labels[advance] = self._longest_at(data, pos[advance], ends[advance])
        return path

    def _one_path(self, word: np.ndarray) -> list[int]:
        size = len(word)
        num_labels = len(self.labels)
        gaps = memoryview(self.gaps)
        longest = [
            *self._longest_at(word, np.arange(size), np.full(size, size)).tolist(),
            -1,
        ]
        path, pos, label = [-1] * size, 0, longest[0]
        while pos < size:
            state = path[pos - 1] if pos else num_labels
            if label >= 0 and bisect_right(gaps, state * num_labels + label) % 2 == 0:
                pos += len(self.labels[label])
                path[pos - 1], label = label, longest[pos]
                continue
            if label < 0:
                path[pos - 1], label = -1, state
                pos -= len(self.labels[label])
            label = int(self.shorter[label])
        return path

    def _longest_at(
        self, data: np.ndarray, positions: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the label of the longest prefix match for each slice of ``data``."""
        nodes = np.zeros(len(positions), np.int64)
        rows = np.arange(len(positions))
        while len(rows):
            keys = nodes[rows] << 8 | data[positions]
            entries = self.trie.searchsorted(keys)
            found = self.trie.take(entries, mode="clip") == keys
            nodes[rows[found]] = entries[found] + 1
            active = found & (positions + 1 < ends[rows])
            rows = rows[active]
            positions = positions[active] + 1
        return self.longest[nodes]


def _assign_label_ranges(merges: Sequence[Merge]) -> dict[bytes, tuple[int, int]]:
    """Map each token to the label range of its subtree: the token and all its right extensions.

    The token itself comes first, then its extensions from the latest merge to the earliest.
    """
    subtree_size = dict.fromkeys(_SINGLE_BYTES, 1)
    for left, right in merges:
        if (
            left not in subtree_size
            or right not in subtree_size
            or left + right in subtree_size
        ):
            raise ValueError(
                f"Merge {left!r} {right!r} must make a new token of two earlier ones"
            )
        subtree_size[left + right] = 1
    for left, right in reversed(merges):
        subtree_size[left] += subtree_size[left + right]
    ranges, free_end = {}, {b"": len(subtree_size)}
    for left, right in [*((b"", byte) for byte in _SINGLE_BYTES), *merges]:
        token = left + right
        ranges[token] = free_end[left] - subtree_size[token], free_end[left]
        free_end[left], free_end[token] = ranges[token]
    return ranges


def _exclude_label_range(gaps: array, start: int, stop: int) -> array:
    """Return a copy of a state's ``gaps`` that also excludes the labels in ``[start, stop)``."""
    low = bisect_left(gaps, start)
    high = bisect_right(gaps, stop)
    bounds = [bound for bound, index in ((start, low), (stop, high)) if index % 2 == 0]
    return gaps[:low] + array("i", bounds) + gaps[high:]


def _build_trie(labels: list[bytes], unused: set[int]) -> list[np.ndarray]:
    label_ids = {
        token: label for label, token in enumerate(labels) if label not in unused
    }
    prefixes = {token[:size] for token in labels for size in range(1, len(token) + 1)}
    nodes, trie, longest = {b"": 0}, [], [-1]
    for prefix in sorted(sorted(prefixes), key=len):
        parent, nodes[prefix] = nodes[prefix[:-1]], len(nodes)
        trie.append(parent << 8 | prefix[-1])
        longest.append(label_ids.get(prefix, longest[parent]))
    shorter = [longest[nodes[token[:-1]]] for token in labels]
    return [np.array(table) for table in (trie, longest, shorter)]


def compile_merges(merges: Sequence[Merge]) -> TokenAutomaton:
    """Build the DFA from ``merges``, which must be in priority order."""
    ranges = _assign_label_ranges(merges)
    state_gaps = dict.fromkeys(_SINGLE_BYTES, array("i"))
    # End of the label range covering each token and its extensions from pending merges.
    pending_end = {token: end for token, (_, end) in ranges.items()}
    # Tokens that label no transition, because their parts are never adjacent.
    unused = set()
    for left, right in merges:
        token, right_label = left + right, ranges[right][0]
        if right_label in unused or bisect_right(state_gaps[left], right_label) & 1:
            unused.update(range(*ranges[token]))
        state_gaps[token] = state_gaps[right]
        state_gaps[left] = _exclude_label_range(
            state_gaps[left], right_label, pending_end[right]
        )
        pending_end[left] = ranges[token][0]

    labels = sorted(ranges, key=ranges.get)
    rows = (
        np.array(state_gaps[token], np.int64) + n * len(labels)
        for n, token in enumerate(labels)
    )
    gaps = np.concatenate(list(rows))
    lengths = np.array([len(token) for token in labels])
    return TokenAutomaton(labels, lengths, gaps, *_build_trie(labels, unused))
