"""Connected components against a plain search, and the work that long chains take."""

import random

import numpy as np

from orderlens.llm import components as module
from orderlens.llm.repeats import word_bounds, word_codes


def plain(links):
    label = {node: node for link in links for node in link}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_components_match_a_plain_search(spark):
    draw = random.Random(3)
    links = [(draw.randint(-300, 300), draw.randint(-300, 300)) for _ in range(250)] + [(1000, n) for n in range(1001, 1200)] + [(5, 5), (-(1 << 63), 7)]
    links += links[:20]
    got = {r.id: r.component for r in module.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == plain([link for link in links if link[0] != link[1]])
    assert module.components(spark.createDataFrame([(1, 1)], "a long, b long")).count() == 0


def test_a_chain_of_a_thousand_links_takes_few_rounds(spark, monkeypatch):
    tables, store = [], module.stored
    monkeypatch.setattr(module, "stored", lambda df: tables.append(1) or store(df))
    chain = spark.range(1000).selectExpr("id as a", "id + 1 as b")
    got = module.components(chain)
    assert got.count() == 1001 and got.where("component != 0").isEmpty()
    assert (len(tables) - 3) // 2 <= 20


def test_long_words_that_differ_have_different_codes():
    word = b"a"
    while len(word) < 2048:  # a Thue-Morse word and its opposite have equal polynomial sums modulo 2**64
        word += word.translate(bytes.maketrans(b"ab", b"ba"))
    text = np.frombuffer(word + b" " + word.translate(bytes.maketrans(b"ab", b"ba")) + b" " + word, np.uint8)
    codes = word_codes(text, *word_bounds(text, np.array([0, len(text)])))
    assert codes[0] == codes[2] != codes[1]
