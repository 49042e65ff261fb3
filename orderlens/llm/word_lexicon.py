"""A minimal acyclic transducer from words to token ids, stored in flat arrays that can be memory-mapped.

Words with common endings share the states that accept them. Each edge also counts the words that sort
before it, so walking a word yields its rank among all words, and with it the place of its ids.
"""

from __future__ import annotations

import os

import numpy as np

ARRAYS = ("edges", "targets", "skips", "final", "starts", "ids")


def compile_lexicon(words: dict[bytes, list[int]]) -> dict[str, np.ndarray]:
    """Build the arrays from non-empty words and their ids.

    Incremental construction over the sorted words: once no later word can reach a state, it is replaced
    by an equal one built before, if there is one. State 0 is the start.
    """
    ordered = sorted(words)
    register: dict[tuple, int] = {}
    states: list[tuple[bool, tuple[tuple[int, int], ...]]] = []
    counts: list[int] = []

    def settle(final: bool, edges: list[tuple[int, int]]) -> int:
        key = (final, tuple(edges))
        if key not in register:
            register[key] = len(states)
            states.append(key)
            counts.append(final + sum(counts[to] for _, to in edges))
        return register[key]

    path: list[list] = [[False, []]]  # open states of the last word: final, settled edges
    last = b""
    for word in [*ordered, b""]:
        shared = len(os.path.commonprefix([last, word]))
        while len(path) > shared + 1:
            state = settle(*path.pop())
            path[-1][1].append((last[len(path) - 1], state))
        path += [[False, []] for _ in word[shared:]]
        if word:
            path[-1][0] = True
        last = word
    root = settle(*path[0])

    number = lambda state: 0 if state == root else state + 1  # the start first, the rest in order of building
    edges, targets, skips = [], [], []
    final = np.zeros(len(states) + 1, bool)
    for state, (accepts, out) in enumerate(states):
        final[number(state)] = accepts
        before = int(accepts)
        for byte, to in out:
            edges.append(number(state) << 8 | byte)
            targets.append(number(to))
            skips.append(before)
            before += counts[to]
    order = np.argsort(np.array(edges, np.int64))
    sizes = [len(words[w]) for w in ordered]
    return {
        "edges": np.array(edges, np.int64)[order],
        "targets": np.array(targets, np.int32)[order],
        "skips": np.array(skips, np.int32)[order],
        "final": final,
        "starts": np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]).astype(np.int64),
        "ids": np.array([i for w in ordered for i in words[w]], np.int32),
    }


def save_lexicon(arrays: dict[str, np.ndarray], folder: str) -> list[str]:
    """Write one .npy file per array into an existing folder; returns their paths."""
    paths = [os.path.join(folder, f"{name}.npy") for name in ARRAYS]
    for name, path in zip(ARRAYS, paths):
        np.save(path, arrays[name])
    return paths


class WordLexicon:
    """Looks up many words at once."""

    def __init__(self, arrays: dict[str, np.ndarray]):
        self.edges, self.targets, self.skips, self.final, self.starts, self.ids = (arrays[name] for name in ARRAYS)

    @classmethod
    def mapped(cls, paths: list[str]) -> WordLexicon:
        """Over files of `save_lexicon`, which all processes of a machine share in memory."""
        return cls({name: np.load(path, mmap_mode="r") for name, path in zip(ARRAYS, paths)})

    def find(self, words: list[bytes]) -> np.ndarray:
        """Rank of each word in the lexicon, -1 if it isn't there."""
        rank = np.zeros(len(words), np.int64)
        if not len(self.edges):
            return rank - 1
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        data = np.frombuffer(b"".join(words), np.uint8).astype(np.int64)
        begin = np.cumsum(sizes) - sizes
        state = np.zeros(len(words), np.int64)
        open_words = np.flatnonzero(sizes > 0)
        rank[sizes == 0] = -1
        step = 0
        while len(open_words):
            key = state[open_words] << 8 | data[begin[open_words] + step]
            at = np.minimum(np.searchsorted(self.edges, key), len(self.edges) - 1)
            known = self.edges[at] == key
            rank[open_words[~known]] = -1
            open_words, at = open_words[known], at[known]
            state[open_words] = self.targets[at]
            rank[open_words] += self.skips[at]
            step += 1
            done = sizes[open_words] == step
            ended = open_words[done]
            rank[ended[~self.final[state[ended]]]] = -1
            open_words = open_words[~done]
        return rank
