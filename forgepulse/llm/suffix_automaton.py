"""A generalised suffix automaton (Blumer et al., 1987) that accepts every substring of a set of symbol sequences."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

_ROOT = 0


class Window(NamedTuple):
    """An n-gram of symbols, identified by its accepting state and its length."""

    state: int
    width: int


class SuffixAutomaton:
    """Finds windows (n-grams) of the indexed items in a stream. Item ``i`` uses a window size of ``widths[i]``.

    Each state represents substrings that share the same end positions in the items. Its suffix link points to
    the state of their longest suffix that also ends elsewhere, so following links shortens a match from the left.
    """

    def __init__(self, items: Sequence[Sequence[int]], widths: Sequence[int]) -> None:
        self._arcs: list[dict[int, int]] = [{}]
        self._links = [-1]
        self._lengths = [0]
        for item in items:
            state = _ROOT
            for symbol in item:
                state = self._extend(state, symbol)
        self._items_of: dict[Window, list[int]] = defaultdict(list)
        for item_index, (item, width) in enumerate(zip(items, widths)):
            for state in set(self._window_states(item, width)):
                self._items_of[Window(state, width)].append(item_index)
        self._windows = self._windows_along_links()

    def scan(self, symbols: Iterable[int]) -> Iterator[tuple[int, int, Window]]:
        """Yield (exclusive end position, length of the longest match ending there, window) for each window found."""
        transitions = self._arcs
        links = self._links
        lengths = self._lengths
        windows = self._windows
        state = match_length = 0
        for end, symbol in enumerate(symbols, 1):
            while state != _ROOT and symbol not in transitions[state]:
                state = links[state]
                match_length = lengths[state]
            state = transitions[state].get(symbol, _ROOT)
            match_length = match_length + 1 if state != _ROOT else 0
            for window in windows[state]:
                if window.width <= match_length:
                    yield end, match_length, window

    def items_with(self, window: Window) -> list[int]:
        return self._items_of[window]

    def _add_state(self, length: int, link: int, transitions: dict[int, int]) -> int:
        self._arcs.append(transitions)
        self._links.append(link)
        self._lengths.append(length)
        return len(self._arcs) - 1

    def _extend(self, state: int, symbol: int) -> int:
        if symbol in self._arcs[state]:
            return self._exact_successor(state, symbol)
        new_state = self._add_state(self._lengths[state] + 1, _ROOT, {})
        while state >= 0 and symbol not in self._arcs[state]:
            self._arcs[state][symbol] = new_state
            state = self._links[state]
        if state >= 0:
            self._links[new_state] = self._exact_successor(state, symbol)
        return new_state

    def _exact_successor(self, state: int, symbol: int) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``symbol``, cloning one if needed."""
        target = self._arcs[state][symbol]
        length = self._lengths[state] + 1
        if self._lengths[target] == length:
            return target
        clone = self._add_state(length, self._links[target], dict(self._arcs[target]))
        self._links[target] = clone
        while state >= 0 and self._arcs[state].get(symbol) == target:
            self._arcs[state][symbol] = clone
            state = self._links[state]
        return clone

    def _window_states(self, item: Sequence[int], width: int) -> Iterator[int]:
        state = _ROOT
        for end, symbol in enumerate(item, 1):
            state = self._arcs[state][symbol]
            while self._lengths[self._links[state]] >= width:
                state = self._links[state]
            if end >= width:
                yield state

    def _windows_along_links(self) -> list[tuple[Window, ...]]:
        """For each state, return the windows that are suffixes of its longest substring (at most one per width)."""
        windows: list[tuple] = [()] * len(self._arcs)
        for window in self._items_of:
            windows[window.state] += (window,)
        for state in sorted(range(1, len(windows)), key=self._lengths.__getitem__):
            windows[state] += windows[self._links[state]]
        return windows
