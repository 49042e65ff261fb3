"""Filter steps of every order against a plain loop over the documents."""

import re
from itertools import permutations

from orderlens.llm.filter_audit import Diagram, adjacent_swaps, audit_filters, failure_masks, filters_report


def plain_audit(docs, labels):
    """docs: (doc_id, text, part); labels: {doc_id: (quality, toxic)}. Applies all orders one document at a time."""
    first = {}
    for doc, text, _ in docs:
        first[text or ""] = min(doc, first.get(text or "", doc))
    failed = []
    for doc, text, part in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
                 "D": bool(re.search("[#$%&*|]", text)), "E": first[text] < doc}
        failed.append((part or "", {f for f in fails if fails[f]}, labels.get(doc, (0, 0))))
    rows, removed_by = {}, {}
    for part in {p for p, _, _ in failed}:
        for order in permutations("ABCDE"):
            left = [(f, mark) for p, f, mark in failed if p == part]
            for step, name in enumerate(order, 1):
                gone = [(f, mark) for f, mark in left if name in f]
                left = [(f, mark) for f, mark in left if name not in f]
                failing = [f for p, f, _ in failed if p == part and name in f]
                rows[part, "".join(order), step] = [len(left), len(gone), len(failing) - len(gone), failing.count({name}),
                                                    sum(m[0] == 1 for _, m in gone), sum(m[1] == 1 for _, m in gone)]
                removed_by[part, name] = removed_by.get((part, name), 0) + len(gone)
    return {(*key, *row, removed_by[key[0], key[1][key[2] - 1]]) for key, row in rows.items()}


def test_every_order_once():
    diagram, seen = Diagram("ABCDE", {}), ["ABCDE"]
    for at in adjacent_swaps(5):
        diagram.swap(at)
        seen.append("".join(diagram.order))
    assert sorted(seen) == ["".join(p) for p in permutations("ABCDE")]


def test_documents(spark, sf001):
    docs = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang").collect()]
    labels = {r.doc_id: (r.quality, r.toxic) for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    got = filters_report(spark, sf001).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == plain_audit(docs, labels)


def test_odd_rows(spark):
    plain = " ".join(f"word{n}" for n in range(100))
    rows = [(1, plain, "en"), (2, plain, None), (2, plain, None), (3, None, ""), (4, "", "en"), (5, plain + " #", "en"), (6, "ALL CAPITALS " * 60, "en"), (7, plain.replace(" ", "\x0b"), "en")]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, lang string, mask int, digest string")
    labels = spark.createDataFrame([(1, 1, 0), (2, 1, 1), (2, 0, 1), (None, 1, 1), (9, 1, 1), (4, None, None)], "doc_id long, quality int, toxic int")
    masks = failure_masks(docs, labels)
    assert set(map(tuple, audit_filters(masks, "ABCDE").collect())) == plain_audit(rows, {1: (1, 0), 2: (1, 1)})
    assert audit_filters(failure_masks(docs.limit(0), labels), "ABCDE").count() == 0
    nameless = failure_masks(docs.selectExpr("cast(null as long) as doc_id", "text", "lang"), labels.limit(0))
    assert nameless.where("mask >= 16").isEmpty() and nameless.agg({"documents": "sum"}).first()[0] == len(rows)
