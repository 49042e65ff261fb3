"""The best documents of each query against scoring every document in a plain loop."""

import math
import re
from collections import Counter

from orderlens.llm import ranked_search
from orderlens.llm.ranked_search import benchmark_search_report, search, term_counts


def plain_terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]


def plain_search(docs, queries):
    counts = [(doc, Counter(plain_terms(text))) for doc, text in docs]
    counts = [(doc, c) for doc, c in counts if c]
    total, length = len(counts), sum(c.total() for _, c in counts)
    df = Counter(term for _, c in counts for term in c)
    out = set()
    for query, text in queries:
        scores = []
        for doc, c in counts:
            m = 100 - 90 + (90 * c.total() * total) // length
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * df[t] + 1))) * ((10**9 * c[t]) // (1000 * c[t] + 8 * m)) for t in set(plain_terms(text)) if c[t])
            scores += [(-score, doc)] if score > 0 else []
        out |= {(query, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:10], 1)}
    return out


def test_all_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    items = spark.read.parquet(f"{sf001}/benchmark.parquet").select("item_id", "text").collect()
    got = benchmark_search_report(spark, sf001).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == plain_search(docs, items)


def test_odd_rows_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "MOST_QUERIES", 2)
    texts = [(1, "The cat"), (2, "the CAT, the dog"), (3, None), (4, ""), (5, "ÄPFEL äpfel a1"), (6, "cat " * 400_000), (7, "the cat")] + [(n, "a mouse") for n in range(20, 35)]
    docs = spark.createDataFrame([(*t, 0, 0) for t in texts], "doc_id long, text string, score int, query int")
    queries = [("a", "cat"), ("b", None), ("c", "...") , ("d", "Äpfel the"), ("e", "mouse mouse"), ("f", "nothing here")]
    got = search(docs, spark.createDataFrame(queries, "item_id string, text string"))
    assert set(map(tuple, got.collect())) == plain_search(texts, queries)
    assert search(docs.limit(0), spark.createDataFrame(queries, "item_id string, text string")).count() == 0
    assert search(docs, spark.createDataFrame([], "item_id string, text string")).count() == 0
    nameless = search(spark.createDataFrame([(None, "x"), (None, "x"), (1, "x"), (2, "y")], "doc_id long, text string"), spark.createDataFrame([(1, "x"), (1, "x")], "item_id long, text string"))
    assert sorted((r.query_id, r.rank, r.id is None) for r in nameless.collect()) == sorted(2 * [(1, 1, True), (1, 2, True), (1, 3, False)])


def test_terms_of_long_texts():
    assert term_counts("Ab1-x " * 700_000) == Counter({b"ab1": 700_000, b"x": 700_000})
