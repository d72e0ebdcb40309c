"""Suffix automaton of several sequences: the smallest automaton that accepts all their substrings."""

from __future__ import annotations

from collections.abc import Hashable, Iterable


class SuffixAutomaton:
    """States are numbers; state 0 is the empty string.

    ``edges[s]`` maps a symbol to the next state, ``lengths[s]`` is the length
    of the longest string of state ``s``, and ``links[s]`` the state of its
    longest proper suffix that occurs in other places too.
    """

    def __init__(self) -> None:
        self.edges: list[dict[Hashable, int]] = [{}]
        self.lengths = [0]
        self.links = [-1]

    def add(self, sequence: Iterable[Hashable]) -> int:
        """Add one sequence; returns the state of the whole sequence."""
        last = 0
        for symbol in sequence:
            last = self._extend(last, symbol)
        return last

    def _state(self, edges: dict, length: int, link: int) -> int:
        self.edges.append(edges)
        self.lengths.append(length)
        self.links.append(link)
        return len(self.edges) - 1

    def _extend(self, last: int, symbol: Hashable) -> int:
        if symbol in self.edges[last]:
            return self._exact(last, symbol)
        new = self._state({}, self.lengths[last] + 1, 0)
        at = last
        while at >= 0 and symbol not in self.edges[at]:
            self.edges[at][symbol] = new
            at = self.links[at]
        if at >= 0:
            self.links[new] = self._exact(at, symbol)
        return new

    def _exact(self, at: int, symbol: Hashable) -> int:
        """The state whose longest string is that of ``at`` plus ``symbol``; split off if need be."""
        target = self.edges[at][symbol]
        if self.lengths[target] == self.lengths[at] + 1:
            return target
        split = self._state(dict(self.edges[target]), self.lengths[at] + 1, self.links[target])
        self.links[target] = split
        while at >= 0 and self.edges[at].get(symbol) == target:
            self.edges[at][symbol] = split
            at = self.links[at]
        return split
