"""Benchmark passages against plain enumeration of item windows."""

import random
import re

import pytest

from orderlens.llm.decontamination import find_benchmark_passages

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def plain(texts, items, width):
    lower = lambda t: WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = {}
    for name, text in items:
        words = lower(text)
        size = min(width, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            windows.setdefault(tuple(words[i : i + size]), set()).add("" if name is None else str(name))
    out = []
    for text in texts:
        words, hit, found = lower(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if tuple(words[i : i + size]) in windows:
                    found |= windows[tuple(words[i : i + size])]
                    hit |= set(range(i, i + size))
        out.append((len(words), len(hit), sorted(found), len(hit) > 0 and 20 * len(hit) >= len(words)))
    return out


@pytest.mark.parametrize("most_words", [500_000, 40])
def test_matches_enumeration(spark, most_words):
    rng = random.Random(4)
    words = lambda n: " ".join(rng.choice(["a", "b", "Été", "c3", "the"]) for _ in range(n))
    items = [(i, words(n)) for i, n in enumerate([30, 14, 13, 20, 9, 0, 40, 13])] + [(None, words(15)), (3, None), (77, "!! --"), (6, words(25))]
    texts = [None, "", "...", words(8), items[4][1].upper()]
    for _ in range(40):
        part = rng.choice(items)[1] or ""
        texts.append(f"{words(rng.randint(0, 400))}, {part.replace(' ', '-')}! {words(rng.randint(0, 30))}")
    texts += texts[-3:]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as id", "2 as items", "3 as digest").repartition(3)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r.id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in find_benchmark_passages(docs, benchmark, most_words=most_words).collect()}
    assert [got[i] for i in range(len(texts))] == plain(texts, items, 13)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (None, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [r.n_hit for r in find_benchmark_passages(docs, none).collect()] == [0, 0, 0]
    assert find_benchmark_passages(docs.limit(0), spark.createDataFrame([(1, "a")], none.schema)).count() == 0
