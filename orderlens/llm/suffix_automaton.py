"""Generalised suffix automaton of token sequences, with matching statistics."""

from __future__ import annotations

from collections.abc import Hashable, Sequence


class SuffixAutomaton:
    """Accepts every substring of the sequences added so far; grows by about one state per token."""

    def __init__(self) -> None:
        self.next: list[dict[Hashable, int]] = [{}]
        self.link = [-1]
        self.length = [0]

    def _split(self, state: int, token: Hashable, target: int) -> int:
        """A copy of target for the strings that end at state and token, no longer."""
        clone = len(self.next)
        self.next.append(dict(self.next[target]))
        self.link.append(self.link[target])
        self.length.append(self.length[state] + 1)
        self.link[target] = clone
        while state >= 0 and self.next[state].get(token) == target:
            self.next[state][token] = clone
            state = self.link[state]
        return clone

    def add(self, tokens: Sequence[Hashable]) -> list[int]:
        """Add a sequence; returns the state of each of its prefixes."""
        last, path = 0, []
        for token in tokens:
            target = self.next[last].get(token)
            if target is not None:  # already known from another sequence
                last = target if self.length[target] == self.length[last] + 1 else self._split(last, token, target)
                path.append(last)
                continue
            new, state = len(self.next), last
            self.next.append({})
            self.link.append(0)
            self.length.append(self.length[last] + 1)
            while state >= 0 and token not in self.next[state]:
                self.next[state][token] = new
                state = self.link[state]
            if state >= 0:
                target = self.next[state][token]
                self.link[new] = target if self.length[target] == self.length[state] + 1 else self._split(state, token, target)
            last = new
            path.append(last)
        return path

    def matches(self, tokens: Sequence[Hashable]) -> list[tuple[int, int]]:
        """Matching statistics: for each token the (state, length) of the longest known string ending there."""
        state, size, out = 0, 0, []
        moves, link, length = self.next, self.link, self.length
        for token in tokens:
            while state and token not in moves[state]:
                state = link[state]
                size = length[state]
            target = moves[state].get(token)
            if target is None:
                state = size = 0
            else:
                state, size = target, size + 1
            out.append((state, size))
        return out
