"""Nearest neighbours against brute force; token counts against the tokenizers library."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer, models

from orderlens.llm.token_counts import START, count_tokens, read_pieces
from orderlens.llm.vector_search import nearest_neighbours


def brute_force(rows, queries, k):
    ids = np.array([i for i, _ in rows])
    table = np.array([v for _, v in rows], float)
    out = {}
    for query, vector in queries:
        apart = np.sqrt(np.square(table - np.array(vector, float)).sum(1))
        keep = ids != query
        order = np.lexsort((ids[keep], apart[keep]))[:k]
        out[query] = [(int(i), float(d)) for i, d in zip(ids[keep][order], apart[keep][order])]
    return out


def test_recall_and_order(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 16))
    table = centres[rng.integers(0, 12, 5000)] + 0.4 * rng.normal(size=(5000, 16))
    table[1000:1900] = table[1000]  # one very common vector
    rows = [(i, v.tolist()) for i, v in enumerate(table)]
    odd = [(5001, None), (5002, [0.0] * 16), (5003, [float("nan")] * 16), (5004, [None] * 16), (None, [1.0] * 16), (5005, [float("inf")] * 16), (5006, [1.0])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").selectExpr("*", "1 as leaf", "2 as id").repartition(4)
    found = {}
    for r in nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.id, r.score))
    exact = brute_force(rows, [r for r in rows if r[0] % 100 == 0], 10)
    assert found.keys() == exact.keys() and all(len(f) == 10 for f in found.values())
    assert np.mean([len({i for i, _ in found[q]} & {i for i, _ in exact[q]}) / 10 for q in exact]) > 0.9
    assert [i for i, _ in found[1000]] == [i for i, _ in exact[1000]]


def test_few_and_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    few = spark.createDataFrame([(0, [1.0, 0.0]), (7, [0.0, 1.0]), (5, [0.0, 1.0])], schema)
    rows = nearest_neighbours(few, few.where("vec_id = 0")).collect()
    assert sorted((r["rank"], r.id) for r in rows) == [(1, 5), (2, 7)]
    assert nearest_neighbours(few.limit(0), few.limit(0)).count() == 0


def test_counts_equal_the_library(spark):
    path = os.path.join(os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set"), "piece_bpe_32k.model")
    pieces = read_pieces(path)
    assert START * 16 in dict(pieces)
    coded = [("<unk>", 0.0), *((f"<0x{b:02X}>", 0.0) for b in range(256))]
    low = min(s for _, s in pieces)
    library = Tokenizer(models.Unigram([(t, low) for t, _ in coded] + pieces, unk_id=0, byte_fallback=True))
    rng = random.Random(1)
    parts = ["the", "tion", " ", "  ", " " * 7, " " * 16, " " * 37, "Zug", "été", "中", "\U0001f642", "க", "\n", "1", "zzq", ".", "under"]
    texts = [None, "", " "] + ["".join(rng.choice(parts) for _ in range(rng.randint(1, 40))) for _ in range(800)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as id")
    got = {r.id: r.n_tokens for r in count_tokens(docs, pieces).collect()}
    for number, text in enumerate(texts):
        want = len(library.encode(START + text.replace(" ", START), add_special_tokens=False).ids) if text else 0
        assert got[number] == want, repr(text)
    assert count_tokens(docs.limit(0), pieces).count() == 0
