"""Ranked lexical search over whole texts with sketches that bound each document's score.

A document's impact for a term grows with the term's frequency and shrinks with the length of the document. Its
impacts are folded into a short sketch: terms are hashed to coordinates, and each keeps the greatest impact.
Looking up a query's terms in the sketch gives an upper bound of the score, for a whole batch of documents and
queries in one matrix product. Documents are then scored exactly by descending bound, until the bounds fall
below the last of the best scores found.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.tables import id_or_null, keyed_texts

#: Letters and digits, A-Z in lower case, and all bytes of non-ASCII characters; anything else separates terms.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
#: Coordinates of a sketch, documents sketched at once, and documents scored at once for a query.
COORDINATES, BATCH, STEP = 512, 512, 32
#: Queries and their distinct terms searched in one pass over the documents.
MOST_QUERIES, MOST_TERMS = 2_000, 200_000


def term_counts(text: str) -> Counter[bytes]:
    """Terms of a text with their occurrences; long texts are split a megabyte at a time."""
    data = text.encode().translate(TERM_BYTES)
    counts: Counter[bytes] = Counter()
    start = 0
    while start < len(data):
        end = data.find(b" ", start + (1 << 20))
        end = len(data) if end < 0 else end
        counts.update(data[start:end].split())
        start = end
    return counts


@dataclass
class Queries:
    """Queries searched in one pass: their ids, the number of each distinct term, and each query's terms."""

    ids: list = field(default_factory=list)
    number: dict[bytes, int] = field(default_factory=dict)
    terms: list[np.ndarray] = field(default_factory=list)

    def add(self, query_id, text: str) -> None:
        self.ids.append(query_id)
        self.terms.append(np.array([self.number.setdefault(term, len(self.number)) for term in term_counts(text)], np.int64))

    def full(self) -> bool:
        return len(self.ids) >= MOST_QUERIES or len(self.number) >= MOST_TERMS

    def found_in(self, text: str) -> tuple[list[int], list[int], int]:
        """Numbers and occurrences of the query terms in a text, and the text's length in terms."""
        counts = term_counts(text)
        found = [(self.number[term], n) for term, n in counts.items() if term in self.number]
        return [t for t, _ in found], [n for _, n in found], counts.total()


def query_blocks(queries: DataFrame, id_col: str, text_col: str) -> Iterator[Queries]:
    """The queries in blocks of bounded size; those without a term find nothing and are left out."""
    block = Queries()
    for row in queries.select(id_col, text_col).where(F.col(text_col).isNotNull()).toLocalIterator():
        block.add(*row)
        if block.full():
            yield block
            block = Queries()
    if block.ids:
        yield block


def collection_statistics(texts: DataFrame, shared) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms with repeats, and the documents that hold each query term."""

    def count(batches):
        queries = shared.value
        holding, documents, length = np.zeros(len(queries.number), np.int64), 0, 0
        for batch in batches:
            for text in batch.column(0):
                terms, _, n = queries.found_in(text.as_py())
                holding[terms] += 1
                documents, length = documents + (n > 0), length + n
        found = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array([-2, -1, *found.tolist()], pa.int64()), pa.array([documents, length, *holding[found].tolist()], pa.int64())], ["term", "n"])

    sums = texts.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(len(shared.value.number) + 2, np.int64)
    counts[sums.column("term").to_numpy() + 2] = sums.column("n").to_numpy()
    return int(counts[0]), int(counts[1]), counts[2:]


class Search:
    """Best documents of every query among those seen so far."""

    def __init__(self, queries: Queries, documents: int, length: int, holding: np.ndarray, most: int):
        self.queries, self.documents, self.length, self.most = queries, documents, length, most
        self.weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
        self.lookup = np.zeros((COORDINATES, len(queries.ids)))
        for at, terms in enumerate(queries.terms):
            np.add.at(self.lookup[:, at], terms % COORDINATES, self.weights[terms])
        self.own = np.zeros(len(self.weights), np.int64)
        self.best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries.ids]

    def add(self, ids: np.ndarray, texts: list[str]) -> None:
        """Search a batch of documents."""
        found = [self.queries.found_in(text) for text in texts]
        sizes = np.array([len(terms) for terms, _, _ in found])
        starts = np.concatenate([[0], np.cumsum(sizes)])
        terms = np.array([t for part, _, _ in found for t in part], np.int64)
        times = np.array([n for _, part, _ in found for n in part], np.int64)
        lengths = np.array([n for _, _, n in found], np.int64)
        damping = 100 - 90 + 90 * lengths * self.documents // max(self.length, 1)
        impacts = 1_000_000_000 * times // (1000 * times + 8 * np.repeat(damping, sizes))
        sketches = np.zeros((len(texts), COORDINATES))
        np.maximum.at(sketches, (np.repeat(np.arange(len(texts)), sizes), terms % COORDINATES), impacts)
        bounds = sketches @ self.lookup
        for query, wanted in enumerate(self.queries.terms):
            self._rescore(query, wanted, bounds[:, query], ids, starts, terms, impacts)

    def _rescore(self, query: int, wanted: np.ndarray, bounds: np.ndarray, ids: np.ndarray, starts: np.ndarray, terms: np.ndarray, impacts: np.ndarray) -> None:
        scores, docs = self.best[query]
        last = scores[-1] if len(scores) == self.most else 1
        order = np.flatnonzero(bounds >= last)
        order = order[np.argsort(-bounds[order])]
        self.own[wanted] = self.weights[wanted]
        for first in range(0, len(order), STEP):
            some = order[first : first + STEP]
            some = some[bounds[some] >= last]
            if not len(some):
                break
            sizes = starts[some + 1] - starts[some]
            ends = np.cumsum(sizes)
            at = np.repeat(starts[some] - ends + sizes, sizes) + np.arange(ends[-1])
            exact = np.add.reduceat(self.own[terms[at]] * impacts[at], ends - sizes)
            scores, docs = np.append(scores, exact[exact > 0]), np.append(docs, ids[some[exact > 0]])
            top = np.lexsort((docs, -scores))[: self.most]
            scores, docs = scores[top], docs[top]
            last = scores[-1] if len(scores) == self.most else 1
        self.own[wanted] = 0
        self.best[query] = scores, docs

    def results(self) -> pa.RecordBatch:
        """(query, id, score) of the best documents."""
        sizes = [len(scores) for scores, _ in self.best]
        scores, docs = (np.concatenate(c) for c in zip(*self.best))
        return pa.RecordBatch.from_arrays([pa.array(np.repeat(np.arange(len(sizes)), sizes)), pa.array(docs), pa.array(scores)], ["query", "id", "score"])


def search(docs: DataFrame, queries: DataFrame, most: int = 10, id_col: str = "doc_id", text_col: str = "text", query_id: str = "item_id", query_text: str = "text") -> DataFrame:
    """Returns the `most` best documents of each query, fewer if fewer share a term: query_id, rank, id, score.

    Equal scores rank by ascending id, a missing one first. Repeated documents are documents of their own, and
    repeated queries are each answered. Null and empty texts have no terms: such documents are never found, and
    such queries find nothing. Queries are searched in blocks, each in two passes over all documents: one
    for the statistics, one for the scores. Other columns are ignored.
    """
    spark, texts = docs.sparkSession, keyed_texts(docs, id_col, text_col)
    key = queries.schema[query_id].dataType.simpleString()
    answers = spark.createDataFrame([], f"query_id {key}, rank int, id long, score long")
    for block in query_blocks(queries, query_id, query_text):
        shared = spark.sparkContext.broadcast(block)
        documents, length, holding = collection_statistics(texts, shared)

        def run(batches, shared=shared, documents=documents, length=length, holding=holding):
            found = Search(shared.value, documents, length, holding, most)
            for batch in batches:
                for row in range(0, batch.num_rows, BATCH):
                    part = batch.slice(row, BATCH)
                    found.add(part.column(0).to_numpy(), part.column(1).to_pylist())
            yield found.results()

        best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
        ranked = texts.mapInArrow(run, "query long, id long, score long").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
        names = spark.createDataFrame(list(enumerate(block.ids)), f"query long, query_id {key}")
        answers = answers.unionByName(ranked.join(F.broadcast(names), "query").select("query_id", "rank", id_or_null().alias("id"), "score"))
    return answers


def benchmark_search_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents closest in words to each `benchmark` item."""
    docs, items = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return search(docs, items).select(F.col("query_id").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")
