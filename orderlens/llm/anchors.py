"""Content-defined anchors: cut the windows of a sequence into runs that equal windows share.

A window of `width` units (bytes or words) is filed under its anchor: the smallest hash among the
`gram`-unit grams inside it, leftmost on ties. Equal windows have equal anchors at equal distance,
wherever they stand, so only windows under the same anchor can be equal. Consecutive windows that
share one anchor occurrence form a run; a sequence has about 2 / (width - gram) runs per unit.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Odd multiplier of the polynomial hash modulo 2**64, and its inverse.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
#: Units hashed at once; longer sequences are cut into overlapping pieces, which bounds memory.
PIECE = 1 << 19
#: Random code of each byte value.
BYTE_CODE = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)

_powers: dict[int, np.ndarray] = {}


def powers(base: int, count: int) -> np.ndarray:
    """base**0 .. base**(count - 1) modulo 2**64, kept for the process."""
    have = _powers.get(base)
    if have is None or len(have) < count:
        factors = np.full(max(count, PIECE + 1024), base, np.uint64)
        factors[0] = 1
        have = _powers[base] = np.multiply.accumulate(factors)
    return have[:count]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread a hash over all 64 bits."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Prefix:
    """Hashes of any stretch of a sequence of 64-bit unit codes."""

    def __init__(self, codes: np.ndarray):
        self.size = len(codes)
        self.sums = np.zeros(self.size + 1, np.uint64)
        np.cumsum(codes * powers(BASE, self.size), out=self.sums[1:])

    def windows(self, width: int) -> np.ndarray:
        """Hash of the `width` units from each start that leaves room for them."""
        count = max(0, self.size - width + 1)
        return mix((self.sums[width:] - self.sums[:count]) * powers(INVERSE, count))

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of the units [start, end)."""
        return mix((self.sums[end] - self.sums[start]) * powers(INVERSE, self.size + 1)[start])


@dataclass
class Runs:
    """Runs of windows: sequence number, first window start, windows, anchor and content hash."""

    seq: np.ndarray
    start: np.ndarray
    count: np.ndarray
    anchor: np.ndarray
    content: np.ndarray


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each `width` consecutive values, by doubling."""
    reach, least = 1, values
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    return np.minimum(least[: len(least) - (width - reach)], least[width - reach :]) if reach < width else least


def find_runs(codes: np.ndarray, bounds: np.ndarray, width: int, gram: int, split: np.ndarray | None = None) -> Runs:
    """Runs of all windows of the sequences codes[bounds[i]:bounds[i + 1]].

    split: sorted anchors whose runs are cut into single windows, each filed under its own hash, so
    that an anchor shared by very many different runs doesn't gather them in one place.
    """
    parts = [_runs_of_piece(codes, lo, hi, b, width, gram, split) for lo, hi, b in _pieces(bounds, width)]
    columns = zip(*parts) if parts else [np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64)]
    return Runs(*(np.concatenate(c) if parts else c for c in columns))


def _pieces(bounds: np.ndarray, width: int):
    """Cut the sequences into pieces of at most PIECE units: (from, to, [(sequence, offset, from, to)])."""
    group: list[tuple[int, int, int, int]] = []
    lo = 0
    for seq, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
        if b - a < width:
            continue
        if group and b - lo > PIECE:
            yield lo, group[-1][3], group
            group = []
        if b - a > PIECE:
            step = PIECE - width + 1
            for at in range(a, b - width + 1, step):
                yield at, min(b, at + PIECE), [(seq, at - a, at, min(b, at + PIECE))]
            continue
        if not group:
            lo = a
        group.append((seq, 0, a, b))
    if group:
        yield lo, group[-1][3], group


def _runs_of_piece(codes, lo, hi, members, width, gram, split):
    prefix = Prefix(codes[lo:hi])
    grams = prefix.windows(gram)
    low = np.uint64((1 << 20) - 1)
    packed = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
    at = (sliding_min(packed, width - gram + 1) & low).astype(np.int64)
    seqs, offsets, starts, ends = (np.array(x, np.int64) for x in zip(*members))
    starts, ends = starts - lo, ends - lo - width + 1  # window starts of each member
    new = np.zeros(len(at) + 1, bool)
    new[1:-1] = at[1:] != at[:-1]
    new[starts] = True
    new[ends] = True
    first = np.flatnonzero(new)
    owner = np.searchsorted(starts, first, "right") - 1
    inside = (owner >= 0) & (first < ends[owner])
    count = np.diff(np.append(first, len(at)))[inside]
    first, owner = first[inside], owner[inside]
    anchor = grams[at[first]]
    if split is not None and len(split):
        found = split[np.minimum(np.searchsorted(split, anchor), len(split) - 1)] == anchor
        if found.any():
            repeat = np.where(found, count, 1)
            step = np.arange(repeat.sum()) - np.repeat(np.cumsum(repeat) - repeat, repeat)
            single = np.repeat(found, repeat)
            first, owner, anchor = np.repeat(first, repeat) + step, np.repeat(owner, repeat), np.repeat(anchor, repeat)
            count = np.where(single, 1, np.repeat(count, repeat))
            anchor = np.where(single, ~prefix.spans(first, first + width), anchor)
    content = prefix.spans(first, first + count + width - 1)
    return seqs[owner], first - starts[owner] + offsets[owner], count, anchor, content
