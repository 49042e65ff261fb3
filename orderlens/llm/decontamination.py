"""Benchmark decontamination: find the passages of test items in training texts.

The normalised test items form one generalised suffix automaton. Training words stream through it; the
longest match ending at each word tells which item windows end there. Only stretches of words that all
occur in some item can match, so the rest of a text is skipped.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.suffix_automaton import SuffixAutomaton
from orderlens.llm.tables import NULL_ID, ROW, cut_lineage, id_or_null, keyed_texts, only, with_row_keys

#: Bytes that separate words become spaces, A-Z become a-z; digits, a-z and non-ASCII letters stay.
NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
#: Item words in one broadcast automaton (about 1 KB each); larger benchmarks are scanned in several.
MOST_WORDS = 500_000

HITS = "hits array<struct<start: int, end: int>>, items array<string>"


def words_of(text: str) -> list[bytes]:
    """Words of a text as compared: maximal runs of ASCII letters and digits (in lower case) and non-ASCII characters."""
    return text.encode().translate(NORMAL).split()


class ItemWindows:
    """All windows of `width` words of the items; an item with fewer words is one window."""

    def __init__(self, items: Iterable[tuple[str, list[bytes]]], width: int):
        items = [(name, words) for name, words in items if words]
        self.automaton = SuffixAutomaton()
        for _, words in items:
            self.automaton.add(words)
        self.owners: dict[tuple[int, int], set[str]] = {}
        for name, words in items:
            size = min(width, len(words))
            for state, length in self.automaton.matches(words):
                if length >= size:
                    self.owners.setdefault((self._ending(state, size), size), set()).add(name)
        self.sizes = sorted({size for _, size in self.owners}, reverse=True)
        known = set(b"".join(b" " + b" ".join(words) for _, words in items).split())
        self.known = known.__contains__
        self.stretch = re.compile(b"\x01{%d,}" % min(self.sizes, default=1))

    def _ending(self, state: int, size: int) -> int:
        """The state of the last `size` words of a string that ends in state."""
        link, length = self.automaton.link, self.automaton.length
        while length[link[state]] >= size:
            state = link[state]
        return state

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Stretches of words covered by item windows, as united (start, end), and the items they come from."""
        spans, found = [], set()
        for part in self.stretch.finditer(bytes(map(self.known, words))):
            for end, (state, length) in enumerate(self.automaton.matches(words[part.start() : part.end()]), part.start() + 1):
                longest = 0
                for size in self.sizes:
                    if size <= length:
                        state = self._ending(state, size)
                        if (state, size) in self.owners:
                            found |= self.owners[state, size]
                            longest = longest or size
                if longest:
                    start = end - longest
                    while spans and spans[-1][1] >= start:
                        start = min(start, spans.pop()[0])
                    spans.append((start, end))
        return spans, found


def _covered(spans: Column) -> Column:
    """Number of words in the union of spans."""
    step = lambda acc, s: F.struct(
        (acc["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["start"], acc["reach"]))).alias("n"),
        F.greatest(acc["reach"], s["end"]).alias("reach"),
    )
    return F.aggregate(F.array_sort(spans), F.struct(F.lit(0).alias("n"), F.lit(0).alias("reach")), step, lambda acc: acc["n"].cast("long"))


def _shards(benchmark: DataFrame, item_col: str, text_col: str, width: int, most: int):
    """ItemWindows over at most `most` words each (more only if one item is longer), read item by item."""
    held, size = [], 0
    for name, text in benchmark.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")), F.coalesce(F.col(text_col), F.lit(""))).toLocalIterator():
        words = words_of(text)
        if held and size + len(words) > most:
            yield ItemWindows(held, width)
            held, size = [], 0
        held.append((name, words))
        size += len(words)
    yield ItemWindows(held, width)


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    width: int = 13,
    one_in: int = 20,
    most_words: int = MOST_WORDS,
) -> DataFrame:
    """Mark the words of each document that stand in a passage of `width` words of a benchmark item.

    An item with fewer words counts as one passage; one without words is ignored. Returns one row per
    document: id, n_words, hits (word positions, end exclusive), items (ids as strings, sorted, each
    once), n_hit, contaminated (at least one word in `one_in` is hit). A null text has no
    words; an item without an id goes under the empty string; an empty benchmark hits nothing. Repeated
    rows are judged each on its own; columns other than id and text are ignored.
    """
    texts = keyed_texts(docs, id_col, text_col)

    def scan(shard, all_rows: bool):
        def run(batches):
            windows = shard.value
            for batch in batches:
                rows = []
                for number, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                    words = words_of(text)
                    spans, items = windows.find(words)
                    if all_rows or spans:
                        rows.append((number, len(words), [{"start": a, "end": b} for a, b in spans], sorted(items)))
                columns = list(zip(*rows)) or [[]] * 4
                types = [pa.int64(), pa.int64(), pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])), pa.list_(pa.string())]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["id", "n_words", "hits", "items"])

        return run

    context = texts.sparkSession.sparkContext
    shards = [context.broadcast(s) for s in _shards(benchmark, item_col, item_text_col, width, most_words)]
    found = texts.mapInArrow(scan(shards[0], True), f"id long, n_words long, {HITS}")
    if len(shards) > 1:
        # Rows that share an id are told apart by their text, so the text's digest joins the key.
        keyed = texts.withColumn("digest", F.sha2("text", 256))

        def marked(shard, all_rows):
            run = scan(shard, all_rows)

            def keep_digest(batches):
                for batch in batches:
                    for row in range(batch.num_rows):
                        for out in run([batch.slice(row, 1)]):
                            yield out.append_column("digest", batch.column("digest").slice(row, out.num_rows))

            return keyed.mapInArrow(keep_digest, f"id long, n_words long, {HITS}, digest string")

        more = marked(shards[1], False)
        for shard in shards[2:]:
            more = more.unionByName(marked(shard, False))
        more = more.dropDuplicates(["id", "digest", "hits", "items"]).groupBy("id", "digest").agg(F.flatten(F.collect_list("hits")).alias("more_hits"), F.flatten(F.collect_list("items")).alias("more_items"))
        found = marked(shards[0], True).join(more, ["id", "digest"], "left").select(
            "id",
            "n_words",
            F.concat("hits", F.coalesce("more_hits", F.array().cast("array<struct<start: int, end: int>>"))).alias("hits"),
            F.array_sort(F.array_distinct(F.concat("items", F.coalesce("more_items", F.array().cast("array<string>"))))).alias("items"),
        )
    hit = found.withColumn("n_hit", _covered(F.col("hits")))
    return hit.select(id_or_null().alias("id"), "n_words", "hits", "items", "n_hit", ((F.col("n_hit") > 0) & (F.col("n_hit") * one_in >= F.col("n_words"))).alias("contaminated"))


def benchmark_passages_report(spark, sf_dir: str) -> DataFrame:
    """Per row of `documents`: words, words inside 13-word passages of `benchmark` items, those items, and the verdict."""
    found = find_benchmark_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.select(
        F.col("id").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def without_benchmark_texts(spark, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that are not contaminated, unchanged; every row is judged on its own, whatever its id."""
    rows = with_row_keys(docs)
    found = find_benchmark_passages(rows, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), id_col=ROW)
    hit = cut_lineage(found.where("contaminated").select(F.coalesce("id", F.lit(NULL_ID)).alias(ROW)))
    return only(rows, hit, "left_anti").drop(ROW)
