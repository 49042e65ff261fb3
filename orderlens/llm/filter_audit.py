"""Audit of how document filters overlap, for every order in which they could run.

Each document is reduced to a mask of the filters that it fails, and the masks are counted per part. A part's
counts form a decision diagram with one level per filter. Swapping adjacent levels turns the diagram of one
order into that of the next, and the path of documents that pass everything so far gives the order's steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.tables import NULL_ID, stored

#: Counts of documents, of those with good quality and of toxic ones.
COUNTS = ("documents", "good", "toxic")
AUDIT_SCHEMA = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
                "good_lost long, toxic_lost long, shapley long")


class Node:
    """Documents that pass and that fail the filter of a level; `total` counts both. Leaves have no branches."""

    __slots__ = ("passed", "failed", "total")

    def __init__(self, passed: Node | None, failed: Node | None, total: tuple[int, ...]):
        self.passed, self.failed, self.total = passed, failed, total


class Diagram:
    """A count-weighted decision diagram; equal subdiagrams are one node."""

    def __init__(self, filters: str, masks: dict[int, tuple[int, ...]]):
        """masks: counts by mask; bit i is set in the masks of documents that fail filters[i]."""
        self.order = list(filters)
        self.nodes: dict[tuple, Node] = {}
        zero = (0,) * len(COUNTS)
        level = [self._leaf(masks.get(mask, zero)) for mask in range(1 << len(filters))]
        while len(level) > 1:  # from the last filter, the highest bit, to the first
            half = len(level) // 2
            level = [self._node(level[i], level[i + half]) for i in range(half)]
        self.root = level[0]

    def _leaf(self, total: tuple[int, ...]) -> Node:
        return self.nodes.setdefault(total, Node(None, None, total))

    def _node(self, passed: Node, failed: Node) -> Node:
        key = (id(passed), id(failed))
        if key not in self.nodes:
            self.nodes[key] = Node(passed, failed, tuple(a + b for a, b in zip(passed.total, failed.total)))
        return self.nodes[key]

    def swap(self, at: int) -> None:
        """Exchange the levels `at` and `at` + 1; the levels below stay as they are."""
        done: dict[int, Node] = {}

        def turned(node: Node, depth: int) -> Node:
            if id(node) not in done:
                a, b = node.passed, node.failed
                done[id(node)] = (self._node(turned(a, depth - 1), turned(b, depth - 1)) if depth else
                                  self._node(self._node(a.passed, b.passed), self._node(a.failed, b.failed)))
            return done[id(node)]

        self.root = turned(self.root, at)
        self.order[at], self.order[at + 1] = self.order[at + 1], self.order[at]

    def steps(self) -> Iterator[tuple[str, tuple[int, ...], tuple[int, ...]]]:
        """(filter, counts kept, counts removed) along the path of documents that pass."""
        node = self.root
        for name in self.order:
            yield name, node.passed.total, node.failed.total
            node = node.passed


def adjacent_swaps(n: int) -> list[int]:
    """Positions to exchange with the next one, in turn, so that n items run through all their orders once.

    The last item sweeps through the others to and fro; after each sweep the others take their own next swap.
    """
    if n < 2:
        return []
    swaps: list[int] = []
    for at, other in enumerate([*adjacent_swaps(n - 1), None]):
        swaps += range(n - 1) if at % 2 else reversed(range(n - 1))
        if other is not None:
            swaps.append(other if at % 2 else other + 1)
    return swaps


def audit_part(part: str, filters: str, masks: dict[int, tuple[int, ...]]) -> pd.DataFrame:
    """Rows of AUDIT_SCHEMA for one part: every order of the filters, every step."""
    diagram = Diagram(filters, masks)
    alone = {name: masks.get(1 << bit, (0,))[0] for bit, name in enumerate(filters)}
    failing = {name: sum(n[0] for mask, n in masks.items() if mask >> bit & 1) for bit, name in enumerate(filters)}
    rows = []
    for swap in [None, *adjacent_swaps(len(filters))]:
        if swap is not None:
            diagram.swap(swap)
        order = "".join(diagram.order)
        for step, (name, kept, removed) in enumerate(diagram.steps(), 1):
            rows.append((part, order, step, kept[0], removed[0], failing[name] - removed[0], alone[name], removed[1], removed[2], name))
    out = pd.DataFrame(rows, columns=["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "name"])
    out["shapley"] = out.groupby("name")["removed"].transform("sum")
    return out.drop(columns="name")


def audit_filters(masks: DataFrame, filters: str) -> DataFrame:
    """Steps of every order of `filters` (a letter each) in every part, from masks(part, mask, documents, good, toxic).

    Bit i of a mask is set if the documents fail filters[i]; each part has at most 2 ** len(filters) masks.
    redundant counts documents that fail the step's filter but were removed earlier, unique_fails those that
    fail no other filter, shapley what the filter removes over all orders together. No masks give no rows.
    """

    def audit(rows: pd.DataFrame) -> pd.DataFrame:
        counts = zip(*(rows[name].tolist() for name in COUNTS))
        return audit_part(rows["part"].iloc[0], filters, dict(zip(rows["mask"].tolist(), counts)))

    return masks.groupBy("part").applyInPandas(audit, AUDIT_SCHEMA)


def text_failures() -> dict[str, Column]:
    """Conditions under which a text is removed: few words, repeated words, capitals, symbols of markup and tables."""
    words = F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))
    return {
        "A": F.size(words) < 100,
        "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        "C": 100 * F.regexp_count("text", F.lit("[A-Z]")) > 10 * F.char_length("text"),
        "D": F.col("text").rlike("[#$%&*|]"),
    }


def failure_masks(docs: DataFrame, labels: DataFrame, part_col: str = "lang") -> DataFrame:
    """(part, mask, documents, good, toxic) of docs(doc_id, text, part_col) under text_failures and E, copied texts.

    A text fails E if a document with a smaller id has the same one; a missing id counts as smaller than all
    others. A null text counts as empty, a null part as the empty string. labels(doc_id, quality, toxic) may
    lack documents or repeat them; one label of 1 is enough. Other columns are ignored.
    """
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID)).alias("id"), F.coalesce("text", F.lit("")).alias("text"),
                        F.coalesce(part_col, F.lit("")).alias("part"))
    mask = sum((F.when(fails, 1 << bit).otherwise(0) for bit, fails in enumerate(text_failures().values())), F.lit(0))
    facts = stored(texts.select("id", "part", mask.alias("mask"), F.sha2("text", 256).alias("digest")))
    # A text's first document is found by text and id together, so copies of one text don't meet in one task.
    first = facts.groupBy("digest").agg(F.min("id").alias("id")).withColumn("first", F.lit(True))
    marks = labels.where("doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    copied = F.when(F.col("first").isNull(), 1 << len(text_failures())).otherwise(0)
    return (facts.join(first, ["digest", "id"], "left").join(marks, "id", "left")
            .groupBy("part", (F.col("mask") + copied).alias("mask"))
            .agg(F.count("*").alias("documents"), *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in COUNTS[1:])))


def filters_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each filter removes from `documents`, by language, in every order of the filters."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "labels"))
    return audit_filters(failure_masks(docs, labels), "ABCDE")
