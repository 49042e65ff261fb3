"""Find text that repeats across a corpus without comparing documents pairwise.

Every window of `width` units (bytes or words) belongs to a run filed under a content-defined anchor
(`anchors`). Equal windows share their anchor, so the corpus is compared one anchor bucket at a time:

1. Each task cuts its documents into runs and collapses equal runs before the shuffle, so thousands
   of copies send one row per task. Runs go to the bucket of their anchor as hashes, without text.
2. In a bucket, equal runs repeat as a whole. Runs that share the anchor but differ (the edges of a
   repeated passage) need a closer look, and only they fetch their text.
3. A suffix structure chosen by the caller compares the differing runs of each bucket exactly.

Anchors shared by very many different runs are found first and filed window by window under the
windows' own hashes, so no bucket gathers a fixed share of the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm import anchors
from orderlens.llm.tables import ROW, cut_lineage, keyed_texts, merge_spans, text_buffers, with_row_keys

RUNS = "anchor long, content long, id long, start long, size int, copies int"
FOUND = "id long, start long, size int, anchor long, open boolean"
SPANS = "id long, start long, size int"
#: An anchor with more differing runs than this is filed window by window.
CROWD = 1500
#: Most crowded anchors sent to the tasks (8 bytes each); the rest keep ordinary buckets.
CROWDED_MOST = 1 << 20
#: Runs that a task holds before it collapses and sends them.
HELD = 1 << 21
#: Bytes from which a word is told apart by a digest.
LONG_WORD = 256


@dataclass(frozen=True)
class Windows:
    """What repeats: `width` consecutive units, bytes or (words=True) words between white space.

    first_stays: a window counts as repeated only if an equal one starts earlier (smaller id, or
    same id and smaller start); otherwise if an equal one starts anywhere else.
    """

    width: int
    gram: int
    words: bool
    first_stays: bool


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte starts and ends of the words between ASCII white space; no word crosses a text's end."""
    word = np.zeros(len(data) + 2, bool)
    word[1:-1] = (data != 32) & ((data < 9) | (data > 13))
    begins = word[1:] & ~word[:-1]
    ends = word[:-1] & ~word[1:]
    inner = offsets[1:-1]
    both = word[inner] & word[inner + 1]
    begins[inner[both]] = True
    ends[inner[both]] = True
    return np.flatnonzero(begins), np.flatnonzero(ends)


def word_codes(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each word.

    Sums modulo 2**64 can't tell some long words apart, so those of LONG_WORD bytes or more get a digest.
    """
    codes, at = np.empty(len(begins), np.uint64), 0
    while at < len(begins):
        to = max(at + 1, int(np.searchsorted(ends, begins[at] + anchors.PIECE, "right")))
        prefix = anchors.Prefix(anchors.BYTE_CODE[data[begins[at] : ends[to - 1]]])
        codes[at:to] = prefix.spans(begins[at:to] - begins[at], ends[at:to] - begins[at])
        at = to
    for word in np.flatnonzero(ends - begins >= LONG_WORD):
        codes[word] = int.from_bytes(blake2b(data[begins[word] : ends[word]].tobytes(), digest_size=8).digest(), "little")
    return codes


def _runs(batches: Iterator[pa.RecordBatch], windows: Windows, split) -> Iterator[list[np.ndarray]]:
    """Runs of a task's documents as columns anchor, content, id, byte start, byte size; about HELD at a time."""
    held, count = [], 0
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        for row, data, offsets in text_buffers(batch.column(1)):
            if windows.words:
                begins, ends = word_bounds(data, offsets)
                codes, bounds = word_codes(data, begins, ends), np.searchsorted(begins, offsets)
            else:
                codes, bounds = anchors.BYTE_CODE[data], offsets
            runs = anchors.find_runs(codes, bounds, windows.width, windows.gram, split)
            first = bounds[runs.seq] + runs.start
            last = first + runs.count + windows.width - 2
            begin, end = (begins[first], ends[last]) if windows.words else (first, last + 1)
            held.append([runs.anchor.view(np.int64), runs.content.view(np.int64), ids[row + runs.seq], begin - offsets[runs.seq], end - begin])
            count += len(first)
            if count >= HELD:
                yield [np.concatenate(c) for c in zip(*held)]
                held, count = [], 0
    if count:
        yield [np.concatenate(c) for c in zip(*held)]


def _heads(*columns: np.ndarray) -> np.ndarray:
    """Where any of the sorted columns changes, the first row included."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return new


def _batch(schema: list[str], columns: list[np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], schema)


def crowded_anchors(texts: DataFrame, windows: Windows, crowd: int) -> np.ndarray:
    """Anchors with more than `crowd` differing runs, counted where a task sees two or more; sorted."""

    def count(batches):
        for anchor, content, *_ in _runs(batches, windows, None):
            order = np.lexsort((content, anchor))
            anchor, content = anchor[order], content[order]
            anchor = anchor[_heads(anchor, content)]
            first = np.flatnonzero(_heads(anchor))
            n = np.diff(np.append(first, len(anchor)))
            yield _batch(["anchor", "n"], [anchor[first[n > 1]], n[n > 1]])

    counts = texts.mapInArrow(count, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n"))
    rows = counts.where(F.col("n") > crowd).orderBy(F.desc("n"), "anchor").limit(CROWDED_MOST).select("anchor").toArrow()
    return np.sort(rows.column("anchor").to_numpy().astype(np.int64).view(np.uint64))


def _collapse(columns: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """One row per content, its earliest run, with copies > 1 where the task holds more; the later runs as settled spans."""
    anchor, content, ids, start, size = columns
    order = np.lexsort((start, ids, content))
    anchor, content, ids, start, size = (c[order] for c in (anchor, content, ids, start, size))
    head = _heads(content)
    first = np.flatnonzero(head)
    copies = np.diff(np.append(first, len(content)))
    names = ["anchor", "content", "id", "start", "size", "copies"]
    yield _batch(names, [anchor[first], content[first], ids[first], start[first], size[first].astype(np.int32), np.minimum(copies, 2).astype(np.int32)])
    later = ~head
    ids, start, end = merge_spans(ids[later], start[later], start[later] + size[later])
    spread = anchors.mix(ids.view(np.uint64) + start.astype(np.uint64)).view(np.int64)
    yield _batch(names, [spread, np.zeros_like(ids), ids, start, (end - start).astype(np.int32), np.zeros(len(ids), np.int32)])


def _sort_out(columns: list[np.ndarray], first_stays: bool) -> list[np.ndarray]:
    """Settle a partition of whole buckets: spans that repeat (anchor 0), and differing runs that share an anchor."""
    anchor, content, ids, start, size, copies = columns
    settled = copies == 0
    done = [ids[settled], start[settled], size[settled]]
    anchor, content, ids, start, size, copies = (c[~settled] for c in columns)
    order = np.lexsort((start, ids, content, anchor))
    anchor, content, ids, start, size, copies = (c[order] for c in (anchor, content, ids, start, size, copies))
    if not len(anchor):
        return [*done, np.zeros(len(done[0]), np.int64), np.zeros(len(done[0]), bool)]
    head = _heads(anchor, content)
    first = np.flatnonzero(head)
    total = np.add.reduceat(copies, first)
    repeated = ~head if first_stays else np.repeat(total > 1, np.diff(np.append(first, len(anchor))))
    # Runs of one anchor that differ: each is compared with the others, if any of them is still open.
    unsure = np.ones(len(first), bool) if first_stays else total == 1
    bucket = np.flatnonzero(_heads(anchor[first]))
    sizes = np.diff(np.append(bucket, len(first)))
    look = first[np.repeat((sizes > 1) & (np.add.reduceat(unsure.astype(np.int64), bucket) > 0), sizes)]
    still = look if first_stays else look[~repeated[look]]
    return [
        np.concatenate([done[0], ids[repeated], ids[look]]),
        np.concatenate([done[1], start[repeated], start[look]]),
        np.concatenate([done[2], size[repeated], size[look]]),
        np.concatenate([np.zeros(len(done[0]) + repeated.sum(), np.int64), anchor[look] | 1]),
        np.concatenate([np.zeros(len(done[0]) + repeated.sum(), bool), np.isin(look, still)]),
    ]


Compare = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, list[bytes]], tuple[np.ndarray, np.ndarray, np.ndarray]]


def repeated_spans(texts: DataFrame, windows: Windows, compare: Compare, crowd: int = CROWD) -> DataFrame:
    """Byte spans (id, start, size) covered by repeated windows of texts(id, text) with unique ids; spans may overlap.

    compare(bucket, id, start, open, run texts) gets whole buckets sorted by bucket, id and start, and
    returns the spans (row, start, end) of the open runs that repeat in another run of their bucket.
    """
    split = texts.sparkSession.sparkContext.broadcast(crowded_anchors(texts, windows, crowd))

    def cut(batches):
        for columns in _runs(batches, windows, split.value):
            yield from _collapse(columns)

    def settle(batches):
        columns = [[c.to_numpy(zero_copy_only=False) for c in b.columns] for b in batches]
        if columns:
            yield _batch(["id", "start", "size", "anchor", "open"], _sort_out([np.concatenate(c) for c in zip(*columns)], windows.first_stays))

    def look(batches):
        rows = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if rows is None or not rows.num_rows:
            return
        rows = rows.sort_by([("anchor", "ascending"), ("id", "ascending"), ("start", "ascending")]).combine_chunks()
        bucket, ids, start = (rows.column(c).to_numpy() for c in ("anchor", "id", "start"))
        still = rows.column("open").to_numpy()
        heads = np.append(np.flatnonzero(_heads(bucket)), len(bucket))
        length = np.concatenate([[0], np.cumsum(pa.compute.binary_length(rows.column("run")).to_numpy())])
        at = 0
        while at < len(heads) - 1:  # whole buckets, about 1 MB at a time
            to = max(at + 1, int(np.searchsorted(length[heads], length[heads[at]] + (1 << 20), "right")) - 1)
            part = slice(heads[at], heads[to])
            row, begin, end = compare(bucket[part], ids[part], start[part], still[part], rows.column("run")[part.start : part.stop].to_pylist())
            yield _batch(["id", "start", "size"], [ids[part][row], start[part][row] + begin, (end - begin).astype(np.int32)])
            at = to

    found = cut_lineage(texts.mapInArrow(cut, RUNS).repartition("anchor").mapInArrow(settle, FOUND))
    runs = (
        texts.join(found.where("anchor != 0").hint("shuffle_hash"), "id")
        .select("anchor", "id", "start", "open", F.expr("substring(cast(text as binary), cast(start as int) + 1, size)").alias("run"))
        .repartition("anchor")
        .mapInArrow(look, SPANS)
    )
    return found.where("anchor = 0").select("id", "start", "size").unionByName(runs)


def with_repeated_spans(docs: DataFrame, id_col: str, text_col: str, windows: Windows, compare: Compare) -> DataFrame:
    """(id, text, spans) of every row, spans being the list of its own repeated_spans; null where it has none."""
    rows = with_row_keys(keyed_texts(docs, id_col, text_col), "id")
    spans = repeated_spans(rows.select(F.col(ROW).alias("id"), "text"), windows, compare)
    lists = spans.groupBy(F.col("id").alias(ROW)).agg(F.collect_list(F.struct("start", "size")).alias("spans"))
    return rows.join(lists.hint("shuffle_hash"), ROW, "left").select("id", "text", "spans")


def united(column: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """The spans of each row of a list column, united and sorted, as starts and ends."""
    parts = column.flatten()
    counts = pa.compute.fill_null(pa.compute.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    owner = np.repeat(np.arange(len(column)), counts)
    start = parts.field("start").to_numpy(zero_copy_only=False).astype(np.int64)
    owner, start, end = merge_spans(owner, start, start + parts.field("size").to_numpy(zero_copy_only=False))
    cut = np.searchsorted(owner, np.arange(len(column) + 1))
    return [(start[a:b], end[a:b]) for a, b in zip(cut[:-1], cut[1:])]
