"""A generalised suffix automaton over the words of test items (Blumer et al., 1987)."""

from collections import defaultdict
from collections.abc import Hashable, Iterable, Sequence
from typing import NamedTuple


class Matches(NamedTuple):
    """Overlap between a text and the indexed items. ``spans`` are half-open word ranges."""

    n_words: int
    longest: int
    spans: list[tuple[int, int]]
    item_ids: set


class SuffixAutomaton:
    """Matches any contiguous word sequence in any item, using space linear in the total item size.

    A *window* is an n-gram of ``window_words`` words from an item, or the whole item if shorter.
    """

    def __init__(
        self, items: Sequence[tuple[Hashable, Sequence[bytes]]], window_words: int
    ):
        # Indexed by state: transitions, suffix link and length of the longest substring.
        self._edges: list[dict[bytes, int]] = [{}]
        self._link = [-1]
        self._length = [0]
        for _, words in items:
            state = 0
            for word in words:
                state = self._extend(state, word)
        self._windows = self._index_windows(items, window_words)

    def scan(self, words: Iterable[bytes]) -> Matches:
        """Match a stream of words against the items, tracking the longest match ending at each word.

        A window ends at a word if and only if it belongs to the current state and fits in that
        match.
        """
        edges = self._edges
        link = self._link
        length = self._length
        windows = self._windows
        state = match_length = longest = end = 0
        spans, matched_id_sets = [], set()
        for end, word in enumerate(words, 1):
            while state and word not in edges[state]:
                state = link[state]
                match_length = length[state]
            if not (state := edges[state].get(word, 0)):
                continue
            match_length += 1
            if match_length > longest:
                longest = match_length
            for size, item_ids in windows[state]:
                if size <= match_length:
                    matched_id_sets.add(item_ids)
                    start = end - size
                    while spans and spans[-1][1] >= start:
                        start = min(start, spans.pop()[0])
                    spans.append((start, end))
        return Matches(end, longest, spans, set().union(*matched_id_sets))

    def _extend(self, last_state: int, word: bytes) -> int:
        """Extend the item prefix at ``last_state`` with ``word`` and return the resulting state."""
        if word in self._edges[last_state]:
            return self._follow_exactly(last_state, word)
        new_state = self._add_state({}, 0, self._length[last_state] + 1)
        state = last_state
        while state >= 0 and word not in self._edges[state]:
            self._edges[state][word] = new_state
            state = self._link[state]
        if state >= 0:
            self._link[new_state] = self._follow_exactly(state, word)
        return new_state

    def _follow_exactly(self, state: int, word: bytes) -> int:
        """Follow a transition, first cloning its target if it also represents longer substrings."""
        target = self._edges[state][word]
        length = self._length[state] + 1
        if self._length[target] == length:
            return target
        clone = self._add_state(dict(self._edges[target]), self._link[target], length)
        self._link[target] = clone
        while state >= 0 and self._edges[state].get(word) == target:
            self._edges[state][word] = clone
            state = self._link[state]
        return clone

    def _add_state(self, edges: dict[bytes, int], link: int, length: int) -> int:
        self._edges.append(edges)
        self._link.append(link)
        self._length.append(length)
        return len(self._length) - 1

    def _index_windows(self, items: Sequence, window_words: int) -> list[tuple]:
        """For each state, list the size and item ids of windows that end its longest substring."""
        direct_windows = defaultdict(lambda: defaultdict(set))
        for item_id, words in items:
            state, size = 0, min(window_words, len(words))
            for end, word in enumerate(words, 1):
                state = self._edges[state][word]
                while self._length[self._link[state]] >= size:
                    state = self._link[state]
                if end >= size:
                    direct_windows[state][size].add(item_id)
        windows, interned = [()] * len(self._length), {}
        for state in sorted(range(1, len(windows)), key=self._length.__getitem__):
            entries = tuple(
                (size, frozenset(ids))
                for size, ids in direct_windows.pop(state, {}).items()
            )
            windows[state] = windows[self._link[state]] + interned.setdefault(
                entries, entries
            )
        return windows
