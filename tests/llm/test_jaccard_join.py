"""Near-duplicate groups against comparison of all pairs."""

import random
import re

from orderlens.llm.jaccard_join import Threshold, near_duplicate_components


def plain(texts):
    sets = []
    for text in texts:
        words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            shared = len(a & sets[j])
            if a and sets[j] and 100 * shared >= 75 * len(a | sets[j]):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return [(len(s), c) for s, c in zip(sets, label)]


def test_groups_match_all_pairs(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdeÉ") for _ in range(4))
    text = lambda n: [word() for _ in range(n)]
    passage, texts = text(40), [None, "", " \n", "one", "ONE", "one two", "\x0bone  two"]
    for size in (6, 8, 9, 11, 12, 13, 16, 30, 80, 200):
        base = text(size)
        for _ in range(14):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, size // 25))):
                copy[rng.randrange(len(copy))] = word()
            copy = copy[: len(copy) - rng.randint(0, 2)] + text(rng.randint(0, 1))
            texts.append(" ".join(copy))
        texts.append(" ".join(text(size) + passage))
        texts += [" ".join(base).upper().replace("É", "É")] * 3
    rng.shuffle(texts)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as id", "0 as n", "2 as component").repartition(4)
    got = {r.id: (r.n_shingles, r.component_id) for r in near_duplicate_components(docs).collect()}
    assert [got[i] for i in range(len(texts))] == plain(texts)


def test_empty_table_and_repeated_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicate_components(empty).count() == 0
    rows = spark.createDataFrame([(5, "a b c d e f"), (5, "a b c d e f"), (None, None), (7, "A b c d e f")], empty.schema)
    assert sorted((r.id or 0, r.component_id or 0) for r in near_duplicate_components(rows).collect()) == [(0, 0), (5, 5), (5, 5), (7, 5)]


def test_an_id_on_several_texts_has_the_links_of_all(spark):
    one, two, three = "a b c d e f", "g h i j k l", "m n o p q r s"
    rows = [(4, one), (9, two), (9, one), (9, two), (6, two), (3, three), (None, three), (8, "x y"), (8, None)]
    groups = near_duplicate_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    ranked = sorted((r.id or 0, r.n_shingles, r.component_id or 0) for r in groups)
    assert ranked == [(0, 3, 0), (3, 3, 0), (4, 2, 4), (6, 2, 4), (8, 0, 8), (8, 1, 8), (9, 2, 4), (9, 2, 4), (9, 2, 4)]


def test_linked_sets_share_a_prefix():
    limit = Threshold(75)
    for a in range(1, 60):
        for b in range(a, 80):
            shared = next((s for s in range(a + 1) if limit.linked(a, b, s)), None)
            if shared is not None:
                assert shared >= limit.least(a) and shared >= limit.least(b)
                assert limit.prefix(b) + shared > b
