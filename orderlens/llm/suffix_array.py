"""Suffix-array removal of byte strings that occur more than once in a corpus.

Suffixes are sorted to the depth of the repeat length, one bucket (shared anchor, see `repeats`) at a
time, by difference-cover construction: first by their leading 32 bytes; longer ties are resolved by
the precomputed ranks of a sample of positions. For any two suffixes the sample holds two positions at
the same small distance from both, so one rank comparison decides a tie however long it is. Memory is
bounded by one block of buckets, about 1 MB of text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.repeats import Windows, united, with_repeated_spans
from orderlens.llm.tables import id_or_null, merge_spans

#: Positions modulo PERIOD in the sample: every difference modulo PERIOD occurs between two of them.
PERIOD, COVER = 31, (0, 1, 3, 8, 12, 18)
#: Leading bytes by which suffixes are sorted before ranks are used; at least PERIOD.
HEAD = 32


def _shifts() -> np.ndarray:
    """[a, b]: the distance that takes positions a and b (modulo PERIOD) into the cover together."""
    table = np.full((PERIOD, PERIOD), -1, np.int64)
    for first in COVER:
        for second in COVER:
            for shift in range(PERIOD):
                a, b = (first - shift) % PERIOD, (second - shift) % PERIOD
                if table[a, b] < 0 or shift < table[a, b]:
                    table[a, b] = shift
    return table


SHIFT = _shifts()


def _ranks(*keys: np.ndarray) -> np.ndarray:
    """Dense order-preserving ranks of the tuples formed by the keys (each key a rank below 2**32)."""
    rank = keys[0]
    for key in keys[1:]:
        rank = np.unique((rank.astype(np.uint64) << np.uint64(32)) | key.astype(np.uint64), return_inverse=True)[1]
    return rank


class BlockSuffixes:
    """Suffixes of one block of text, compared to a fixed depth."""

    def __init__(self, text: np.ndarray, depth: int):
        if depth < 2 * HEAD:
            raise ValueError(f"the repeat length must be at least {2 * HEAD} bytes")
        padded = np.zeros(len(text) + depth + PERIOD + HEAD, np.uint64)
        padded[: len(text)] = text
        size = len(text) + depth + PERIOD
        word = padded[:size].copy()
        for at in range(1, 8):
            word = (word << np.uint64(8)) | padded[at : at + size]
        rank = np.unique(word, return_inverse=True)[1]
        for step in (8, 16):  # ranks of 16, then 32 leading bytes
            rank = _ranks(rank, np.append(rank[step:], np.zeros(step, rank.dtype)))
        self.depth, self.head = depth, rank
        self.reach = depth - HEAD  # depth of the sample's ranks
        sample = np.flatnonzero(np.isin(np.arange(len(text) + PERIOD) % PERIOD, COVER))
        steps = [*range(0, self.reach - HEAD, HEAD), self.reach - HEAD]
        self.cover = np.zeros(size, np.int64)
        self.cover[sample] = _ranks(*(rank[sample + s] for s in steps))

    def compare(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Sign of the order of suffixes a and b, whose leading HEAD bytes are equal; 0: equal to the full depth."""
        shift = SHIFT[a % PERIOD, b % PERIOD]
        order = np.sign(self.cover[a + shift] - self.cover[b + shift])
        even = order == 0
        tail = self.depth - HEAD
        order[even] = np.sign(self.head[a[even] + tail] - self.head[b[even] + tail])
        return order

    def repeated(self, starts: np.ndarray) -> np.ndarray:
        """Which of the suffixes equal another one to the full depth: ternary quicksort of all ties at once."""
        found = np.zeros(len(starts), bool)
        order = np.argsort(self.head[starts], kind="stable")
        tie = self.head[starts[order]]
        while len(order):
            first = np.flatnonzero(np.append(True, tie[1:] != tie[:-1]))
            sizes = np.diff(np.append(first, len(tie)))
            more = np.repeat(sizes > 1, sizes)
            order, sizes = order[more], sizes[sizes > 1]
            if not len(order):
                break
            first = np.cumsum(sizes) - sizes
            pivot = np.repeat(order[first + sizes // 2], sizes)
            side = self.compare(starts[order], starts[pivot])
            group = np.repeat(np.arange(len(sizes)), sizes)
            equal = side == 0
            twice = np.bincount(group[equal], minlength=len(sizes)) > 1
            found[order[equal]] = twice[group[equal]]
            tie = 2 * group[~equal] + (side[~equal] > 0)
            order = order[~equal]
            again = np.argsort(tie, kind="stable")
            order, tie = order[again], tie[again]
        return found


def repeated_in_buckets(length: int):
    """The comparison of `repeats.repeated_spans`: strings of `length` bytes that start twice in a bucket."""

    def compare(bucket, ids, start, still, runs):
        text = np.frombuffer(b"".join(runs), np.uint8)
        sizes = np.fromiter(map(len, runs), np.int64, len(runs))
        counts = sizes - length + 1
        row = np.repeat(np.arange(len(runs)), counts)
        inner = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        starts = inner + np.repeat(np.cumsum(sizes) - sizes, counts)
        found = BlockSuffixes(text, length).repeated(starts) & still[row]
        return merge_spans(row[found], inner[found], inner[found] + length)

    return compare


def remove_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200) -> DataFrame:
    """Remove every byte covered by a string of `length` bytes that also starts anywhere else.

    Returns one row per document: id, n_bytes, removed (array of start, end in bytes, maximal runs),
    kept (the remaining bytes). Strings are judged on the input, across and within documents, and
    never cross a document's end. A null text counts as empty and keeps nothing; a text shorter than
    `length` stays whole. Every row is a document of its own, also where ids repeat or are missing.
    Other columns are ignored.
    """
    windows = Windows(length, gram=length // 4, words=False, first_stays=False)
    texts = with_repeated_spans(docs, id_col, text_col, windows, repeated_in_buckets(length))

    def cut(batches):
        for batch in batches:
            removed, kept = [], []
            for text, (starts, ends) in zip(batch.column("text").cast(pa.binary()).to_pylist(), united(batch.column("spans"))):
                removed.append([{"start": a, "end": b} for a, b in zip(starts.tolist(), ends.tolist())])
                kept.append(b"".join(text[a:b] for a, b in zip([0, *ends.tolist()], [*starts.tolist(), len(text)])))
            size = pa.compute.binary_length(batch.column("text")).cast(pa.int64())
            spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column("id"), size, pa.array(removed, spans_type), pa.array(kept, pa.binary())], ["id", "n_bytes", "removed", "kept"])

    out = texts.mapInArrow(cut, "id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary")
    return out.withColumn("id", id_or_null())


def repeated_strings_report(spark, sf_dir: str) -> DataFrame:
    """Per document of the `documents` table: bytes, bytes and runs removed as repeated 200-byte strings, digest of the rest."""
    out = remove_repeated_strings(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return out.select(
        F.col("id").alias("doc_id"),
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
