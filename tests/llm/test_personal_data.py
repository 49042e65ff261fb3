"""Personal data against the plain patterns, the added spans, and the boosted trees."""

import random
import re

import numpy as np

from orderlens.llm.boosting import BoostedTrees
from orderlens.llm.personal_data import Selector, find_personal_data, fit_selector, luhn, pattern_spans, redact, train_selector

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain(text):
    digits = lambda s: re.sub("[^0-9]", "", s)
    ok = {
        "email": lambda s: True,
        "ip": lambda s: all(int(p) <= 255 for p in s.split(".")),
        "card": lambda s: 13 <= len(digits(s)) <= 19 and luhn(digits(s)),
        "phone": lambda s: 9 <= len(digits(s)) <= 15,
    }
    return {kind: [m.span() for m in re.finditer(p, text) if ok[kind](m[0])] for kind, p in PLAIN.items()}


def test_patterns_match_the_plain_ones():
    rng = random.Random(6)
    pieces = ["a", "b.c", "@", "@x", ".com", "4111111111111111", "1.2.3.4", "256", ".", "+1", " (269) 555-3296", " ", "-", "é", "0", "77", "_"]
    for _ in range(4000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randint(0, 14)))
        assert pattern_spans(text) == plain(text), text


def made_up_numbers(seed, count):
    """Invented texts with made-up phone numbers, cards and addresses."""
    rng = random.Random(seed)
    out = []
    for _ in range(count):
        start = f"4{rng.randrange(10**14):014}"
        card = next(start + str(d) for d in range(10) if luhn(start + str(d)))
        phone = f"+1 ({rng.randint(200, 999)}) 555-{rng.randint(0, 9999):04}"
        ip = ".".join(str(rng.randint(1, 255)) for _ in range(4))
        out.append(f"call {phone} now, version {rng.randint(1, 9)}.0 of {rng.randint(1990, 2030)}, card {card} from {ip} today, or write to {rng.choice(['jo', 'kim.lee', 'sam_7'])}{rng.randint(1, 99)}@mail{rng.randint(1, 9)}.example.com soon")
    return out


def test_selector_adds_what_patterns_swallow(spark):
    selector = fit_selector(made_up_numbers(1, 200))
    text = "reach me at +1 (269) 555-3296 4524132264652876 any time"
    assert pattern_spans(text)["phone"] == []
    assert text[slice(*selector.add(text, pattern_spans(text))["phone"][0])] == "+1 (269) 555-3296"
    assert redact(text, selector.add(text, {k: [] for k in PLAIN})).startswith("reach me at <phone>")
    clean = "released in 2019 under version 3.0, see pages 120-134 and 7 of 12"
    assert not any(selector.add(clean, pattern_spans(clean)).values())


def test_selector_adds_other_formats():
    # Made-up numbers and addresses.
    selector = fit_selector(made_up_numbers(3, 300))
    for data in ("(269) 555-3296", "269-555-3296", "ann@localhost", "ann @ example.com", "ann@ex\u00e4mple.com", "+49 (0) 30 12 34 56 78"):
        for text in (f"reach me at {data} any time", data):
            found = pattern_spans(text)
            added = selector.add(text, found)
            assert [text[slice(*s)] for k in PLAIN for s in found[k] + added[k]] == [data]
    text = "reach me at +49 (0) 30 12 34 56 78 4524132264652876 any time"
    assert "+49 (0) 30 12 34 56 78" in [text[slice(*s)] for s in selector.add(text, pattern_spans(text))["phone"]]
    for clean in ("we meet @ noon", "sold 12 @ 3.50 each", "on 2019-05-12 and 12.05.2020", "from 1990-2030", "order 2695553296", "about 1 250 000 people"):
        assert not any(selector.add(clean, pattern_spans(clean)).values()), clean


def test_every_text_is_learned_from(spark):
    # Made-up numbers and addresses; the order and the number of tasks don't matter.
    texts = [part for text in made_up_numbers(5, 700) for part in text.replace(" now, version", "|").replace(" from ", "|").split("|")]
    whole = fit_selector(texts)
    found = train_selector(spark.createDataFrame([(n, text) for n, text in enumerate(texts + texts[:100])], "doc_id long, text string").repartition(5))
    assert found.thresholds == whole.thresholds and set(found.trees) == set(PLAIN) == set(whole.trees)
    for kind in PLAIN:
        assert found.trees[kind].base == whole.trees[kind].base
        assert all(np.array_equal(a, b) for ours, theirs in zip(found.trees[kind].trees, whole.trees[kind].trees, strict=True) for a, b in zip(ours, theirs))


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (None, ""), (2, "a@b.co " * 2), (2, "a@b.co " * 2), (3, "9" * 20_000 + "." * 9)], "doc_id long, text string").selectExpr("*", "1 as id", "2 as added")
    rows = find_personal_data(docs, train_selector(docs)).collect()
    assert sorted((r.id or 0, len(r.patterns), len(r.added)) for r in rows) == [(0, 0, 0), (1, 0, 0), (2, 2, 0), (2, 2, 0), (3, 0, 0)]
    assert find_personal_data(docs.limit(0), Selector({}, {})).count() == 0


def test_trees_learn_an_interaction():
    rng = np.random.default_rng(0)
    rows = rng.random((4000, 3))
    labels = ((rows[:, 0] > 0.5) ^ (rows[:, 1] > 0.3)).astype(float)
    trees = BoostedTrees().fit(rows[:3000], labels[:3000])
    assert ((trees.predict(rows[3000:]) > 0.5) == labels[3000:]).mean() > 0.95
