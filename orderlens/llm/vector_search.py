"""Approximate nearest neighbours with a hierarchical k-means tree.

The tree is fitted on a bounded sample and then files every vector under a leaf. A query walks it best
bin first: a priority queue holds the branches seen so far by distance to their centre, and the nearest
is opened next. How many leaves a query visits is calibrated on the sample, against brute force, until
the wanted recall is reached. Vectors and queries then meet in bins: neighbouring leaves share one, which
answers a query once for all its leaves there, and a crowded leaf is dealt out over several.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors on which the tree is fitted and calibrated.
SAMPLE = 20_000
BRANCHES, LEAF = 8, 40
#: Bins of vectors; there are more where one would hold over FULL vectors.
BINS, FULL = 64, 50_000


def nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Index of the nearest centre of each row."""
    return (np.square(centres).sum(1) - 2 * rows @ centres.T).argmin(1)


@dataclass
class Tree:
    """Nodes in order of creation: centre, and children or a leaf number."""

    centres: list[np.ndarray]
    children: list[list[int]]
    leaves: dict[int, int]

    @classmethod
    def fit(cls, rows: np.ndarray, rng: np.random.Generator) -> Tree:
        """Split by k-means until a node holds at most LEAF distinct sample rows."""
        tree = cls([rows.mean(0) if len(rows) else np.zeros(rows.shape[1])], [[]], {})
        todo = [(0, np.unique(rows, axis=0))]
        while todo:
            node, own = todo.pop()
            if len(own) <= LEAF:
                tree.leaves[node] = len(tree.leaves)
                continue
            centres = own[rng.choice(len(own), BRANCHES, replace=False)]
            for _ in range(8):
                side = nearest(own, centres)
                centres = np.stack([own[side == c].mean(0) if (side == c).any() else centres[c] for c in range(BRANCHES)])
            side = nearest(own, centres)
            used = np.unique(side)
            if len(used) < 2:
                tree.leaves[node] = len(tree.leaves)
                continue
            for c in used:
                tree.children[node].append(len(tree.centres))
                todo.append((len(tree.centres), own[side == c]))
                tree.centres.append(centres[c])
                tree.children.append([])
        return tree

    def file(self, rows: np.ndarray) -> np.ndarray:
        """Leaf of each row: the nearest child at every level."""
        out = np.zeros(len(rows), np.int64)
        todo = [(0, np.arange(len(rows)))]
        while todo:
            node, own = todo.pop()
            if not self.children[node]:
                out[own] = self.leaves[node]
            elif len(own):
                side = nearest(rows[own], np.stack([self.centres[c] for c in self.children[node]]))
                todo += [(child, own[side == at]) for at, child in enumerate(self.children[node])]
        return out

    def visit(self, query: np.ndarray):
        """Leaves in best-bin-first order."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if not self.children[node]:
                yield self.leaves[node]
                continue
            for child in self.children[node]:
                heapq.heappush(queue, (float(np.square(query - self.centres[child]).sum()), child))


def distances(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Euclidean distances in double precision."""
    return np.stack([np.sqrt(np.square(rows - q).sum(1)) for q in queries]) if len(queries) else np.zeros((0, len(rows)))


def calibrate(tree: Tree, rows: np.ndarray, k: int, recall: float, rng: np.random.Generator) -> int:
    """Fewest leaves to visit so that the sample's own k nearest rows are found at the wanted recall."""
    leaf, needed = tree.file(rows), []
    for at in rng.choice(len(rows), min(len(rows), 300), replace=False):
        apart = distances(rows[at : at + 1], rows)[0]
        apart[at] = np.inf
        best = np.argsort(apart, kind="stable")[: min(k, len(rows) - 1)]
        place = {number: visit for visit, number in enumerate(tree.visit(rows[at]), 1)}
        needed += [place[n] for n in leaf[best].tolist()]
    return int(np.quantile(needed, recall, method="higher")) if needed else 1


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector) of the rows with an id and finite, non-zero vectors without nulls, in double precision."""
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return rows.where(F.col("id").isNotNull() & F.col("vector").isNotNull() & finite & F.exists("vector", lambda x: x != 0))


def _matrix(column: pa.Array) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.zeros((0, 0))


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 10, recall: float = 0.98, sample: int = SAMPLE
) -> DataFrame:
    """The k nearest of all vectors for each query: query_id, rank (from 1), id, score (Euclidean distance).

    Ties go to the smaller id; rows with the query's own id are no candidates. Vectors that are null, zero or
    hold null or non-finite parts take no part, nor do rows without an id or with another length than the
    sample's first vector. If there are fewer than k candidates, all are returned; repeated rows count each.
    """
    context, rng = vectors.sparkSession.sparkContext, np.random.default_rng(11)
    rows, asked = usable(vectors, id_col, vector_col), usable(queries, id_col, vector_col)
    drawn = rows.orderBy(F.xxhash64("id"), "id").limit(sample).select("vector").toArrow().column(0)
    size = len(drawn[0]) if len(drawn) else 0
    drawn = _matrix(drawn.filter(pa.compute.equal(pa.compute.list_value_length(drawn), size))) if size else np.zeros((0, 1))
    rows, asked = (df.where(F.size("vector") == size) for df in (rows, asked))
    tree = Tree.fit(drawn, rng)
    visits, shared = calibrate(tree, drawn, k, recall, rng), context.broadcast(tree)

    def file(batches):
        for batch in batches:
            if batch.num_rows:
                yield batch.append_column("leaf", pa.array(shared.value.file(_matrix(batch.column("vector")))))

    filed = rows.mapInArrow(file, "id long, vector array<double>, leaf long")
    counts = {r.leaf: r["count"] for r in filed.groupBy("leaf").count().toLocalIterator()}  # one row per leaf of the tree
    # All vectors stand in one line, leaf after leaf, which is cut into bins of about `most`.
    most = min(max(sum(counts.values()) // BINS, 1), FULL)
    places = context.broadcast({leaf: (end - counts[leaf], counts[leaf]) for leaf, end in zip(sorted(counts), accumulate(counts[leaf] for leaf in sorted(counts)))})

    def route(batches):
        for batch in batches:
            at, bins, leaves = [], [], []
            for row, query in enumerate(_matrix(batch.column("vector"))):
                found, met = 0, {}
                for number, leaf in enumerate(shared.value.visit(query), 1):
                    start, count = places.value.get(leaf, (0, 0))
                    for place in range(start // most, -(-(start + count) // most)):
                        met.setdefault(place, []).append(leaf)
                    found += count
                    if number >= visits and found > 2 * k:
                        break
                at += [row] * len(met)
                bins += met.keys()
                leaves += met.values()
            yield pa.RecordBatch.from_arrays([*(batch.take(pa.array(at, pa.int64())).columns), pa.array(leaves, pa.list_(pa.int64())), pa.array(bins, pa.int64())], ["query_id", "query", "leaves", "bin"])

    def deal(batches):
        for batch in batches:
            start, count = np.array([places.value[leaf] for leaf in batch.column("leaf").to_pylist()], np.int64).reshape(-1, 2).T
            yield batch.append_column("bin", pa.array((start + batch.column("spread").to_numpy() % count) // most))

    dealt = filed.withColumn("spread", F.xxhash64("id", "vector")).mapInArrow(deal, "id long, vector array<double>, leaf long, spread long, bin long")

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        out = []
        if left.num_rows and right.num_rows:
            ids, leaf, rows = left.column("id").to_numpy(), left.column("leaf").to_numpy(), _matrix(left.column("vector"))
            for query, vector, leaves in zip(right.column("query_id").to_pylist(), _matrix(right.column("query")), right.column("leaves").to_pylist()):
                near = np.flatnonzero(np.isin(leaf, leaves) & (ids != query))
                apart = distances(vector[None], rows[near])[0]
                out += [(query, int(ids[near[b]]), float(apart[b])) for b in np.lexsort((ids[near], apart))[:k]]
        columns = list(zip(*out)) or [[]] * 3
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], ["query_id", "id", "score"])

    routed = asked.mapInArrow(route, "query_id long, query array<double>, leaves array<long>, bin long")
    found = dealt.groupBy("bin").cogroup(routed.groupBy("bin")).applyInArrow(search, "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def neighbours_report(spark, sf_dir: str) -> DataFrame:
    """The ten nearest `embeddings` of every hundredth vector, by id."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0")).withColumnRenamed("id", "vec_id")
