"""A generalised suffix automaton over words (Blumer et al., "Complete inverted files", 1987)."""

from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator, Sequence
from typing import NamedTuple

ROOT = 0


class SearchItem(NamedTuple):
    """A text to search for. Any `window` consecutive words of it count as a match."""

    name: Hashable
    words: Sequence[bytes]
    window: int


class SuffixAutomaton:
    """Recognises every word n-gram of every item, using at most two states per word."""

    def __init__(self, items: Sequence[SearchItem]):
        self._arcs: list[dict[bytes, int]] = [{}]
        # A state represents the suffixes of its longest n-gram that are longer than those of its suffix link.
        self._links, self._longest = [ROOT], [0]
        for item in items:
            state = ROOT
            for word in item.words:
                state = self._extend(state, word)
        self._shortest_window = min((item.window for item in items), default=1)
        self._windows = self._mark_windows(items)
        # For each state, the nearest state on its suffix-link path (including itself) that matches a window.
        self._marked = [ROOT] * len(self._arcs)
        for state in sorted(range(len(self._arcs)), key=self._longest.__getitem__):
            self._marked[state] = (
                state if state in self._windows else self._marked[self._links[state]]
            )

    def search(self, words: Iterable[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Return the maximal `(start, end)` spans covered by matching windows, and the names of the matched items."""
        spans, matched_windows = [], set()
        for end, state, match_length in self._longest_matches(words):
            start = end
            while state := self._marked[state]:
                for length in self._windows[state]:
                    if length <= match_length:
                        matched_windows.add((state, length))
                        start = min(start, end - length)
                state = self._links[state]
            if start < end:
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append((start, end))
        return spans, set().union(
            *(self._windows[state][length] for state, length in matched_windows)
        )

    def _longest_matches(
        self, words: Iterable[bytes]
    ) -> Iterator[tuple[int, int, int]]:
        """Yield `(end, state, length)` for the longest match ending at each word, unless too short for any window."""
        transitions = self._arcs
        suffix_links = self._links
        max_lengths = self._longest
        min_length = self._shortest_window
        state = match_length = 0
        for end, word in enumerate(words, start=1):
            while state and word not in transitions[state]:
                state = suffix_links[state]
                match_length = max_lengths[state]
            if state := transitions[state].get(word, ROOT):
                match_length += 1
                if match_length >= min_length:
                    yield end, state, match_length

    def _mark_windows(self, items: Sequence[SearchItem]) -> dict[int, dict[int, set]]:
        windows = defaultdict(lambda: defaultdict(set))
        for item in items:
            state = ROOT
            for end, word in enumerate(item.words, start=1):
                state = self._arcs[state][word]
                while self._longest[self._links[state]] >= item.window:
                    state = self._links[state]
                if end >= item.window:
                    windows[state][item.window].add(item.name)
        return dict(windows)

    def _extend(self, last_state: int, word: bytes) -> int:
        if word in self._arcs[last_state]:
            return self._solid_target(last_state, word)
        new_state = self._add_state({}, ROOT, self._longest[last_state] + 1)
        state = last_state
        while word not in self._arcs[state]:
            self._arcs[state][word] = new_state
            state = self._links[state]
        if self._arcs[state][word] != new_state:
            self._links[new_state] = self._solid_target(state, word)
        return new_state

    def _solid_target(self, state: int, word: bytes) -> int:
        """Return the state whose longest n-gram is that of `state` plus `word`, cloning the target if needed."""
        target = self._arcs[state][word]
        if self._longest[target] == self._longest[state] + 1:
            return target
        clone = self._add_state(
            dict(self._arcs[target]), self._links[target], self._longest[state] + 1
        )
        self._links[target] = clone
        while self._arcs[state][word] == target:
            self._arcs[state][word] = clone
            state = self._links[state]
        return clone

    def _add_state(
        self, transitions: dict[bytes, int], suffix_link: int, max_length: int
    ) -> int:
        self._arcs.append(transitions)
        self._links.append(suffix_link)
        self._longest.append(max_length)
        return len(self._arcs) - 1
