"""Repeated strings and passages against plain enumeration of all windows."""

import random

import numpy as np
import pytest

from orderlens.llm import repeats
from orderlens.llm.anchors import find_runs
from orderlens.llm.substring_dedup import remove_earlier_passages
from orderlens.llm.suffix_array import COVER, PERIOD, BlockSuffixes, remove_repeated_strings
from orderlens.llm.suffix_automaton import SuffixAutomaton


def made_up_texts(seed: int) -> list:
    """Invented rows: copies, edited copies, shared passages, periodic, short, empty and missing texts."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7)))
    text = lambda n: " ".join(word() for _ in range(n))
    passage, base = text(60), text(150)
    rows = [None, "", " ", "x", text(19), "ab " * 150, "z" * 450, base, base, base]
    for _ in range(12):
        words = base.split()
        for _ in range(3):
            words[rng.randrange(len(words))] = word()
        rows.append(" ".join(words))
        rows.append(text(rng.randint(5, 60)) + "\n" + passage + "\t" + text(rng.randint(0, 60)))
    rows.append(text(400) + " " + passage + " " + passage)
    rng.shuffle(rows)
    return rows


def plain_strings(texts, length):
    seen, out = {}, []
    raw = [(t or "").encode() for t in texts]
    for t in raw:
        for i in range(len(t) - length + 1):
            seen[t[i : i + length]] = seen.get(t[i : i + length], 0) + 1
    for t in raw:
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = True
        out.append((len(t), int(gone.sum()), int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum()), bytes(np.frombuffer(t, np.uint8)[~gone])))
    return out


def plain_passages(texts, width):
    seen, out = set(), []
    for t in texts:
        words = (t or "").encode().split()
        gone = np.zeros(len(words), bool)
        for i in range(len(words) - width + 1):
            key = tuple(words[i : i + width])
            if key in seen:
                gone[i : i + width] = True
            seen.add(key)
        out.append((len(words), int(gone.sum()), b" ".join(w for w, g in zip(words, gone) if not g).decode()))
    return out


@pytest.fixture(params=[repeats.CROWD, 2])
def crowd(request, monkeypatch):
    """Ordinary buckets, and buckets so small that nearly all runs are filed window by window."""
    monkeypatch.setattr(repeats.repeated_spans, "__defaults__", (request.param,))


@pytest.mark.parametrize("seed", [1, 2])
def test_strings_and_passages_match_enumeration(spark, crowd, seed):
    texts = made_up_texts(seed)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    docs = docs.selectExpr("doc_id", "text", "1 as id", "'x' as spans", "2 as start")
    got = {r.id: (r.n_bytes, sum(s.end - s.start for s in r.removed), len(r.removed), bytes(r.kept)) for r in remove_repeated_strings(docs).collect()}
    assert [got[i] for i in range(len(texts))] == plain_strings(texts, 200)
    got = {r.id: (r.n_words, r.n_removed, r.kept) for r in remove_earlier_passages(docs).collect()}
    assert [got[i] for i in range(len(texts))] == plain_passages(texts, 20)


def test_empty_table_and_rows_without_ids(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_strings(empty).count() == 0
    assert remove_earlier_passages(empty).count() == 0
    rows = spark.createDataFrame([(None, "a " * 150), (None, "a " * 150), (3, None)], "doc_id long, text string")
    assert sorted((r.id is None, r.n_bytes, len(r.kept)) for r in remove_repeated_strings(rows).collect()) == [(False, 0, 0), (True, 300, 0), (True, 300, 0)]
    assert remove_earlier_passages(rows).count() == 3


def test_cover_holds_every_difference():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


def test_suffix_order_and_repeats():
    rng = np.random.default_rng(3)
    text = np.concatenate([rng.integers(97, 99, 700), np.tile(rng.integers(97, 100, 90), 4)]).astype(np.uint8)
    block, depth, raw = BlockSuffixes(text, 70), 70, text.tobytes()
    starts = np.arange(len(text) - depth + 1)
    seen = [raw[i : i + depth] for i in starts]
    assert block.repeated(starts).tolist() == [seen.count(s) > 1 for s in seen]
    a, b = rng.choice(starts, 3000), rng.choice(starts, 3000)
    same = block.head[a] == block.head[b]
    want = [(seen[i] > seen[j]) - (seen[i] < seen[j]) for i, j in zip(a[same], b[same])]
    assert block.compare(a[same], b[same]).tolist() == want


def test_automaton_matches_every_substring():
    rng = random.Random(5)
    texts = ["".join(rng.choice("abc") for _ in range(rng.randint(0, 25))) for _ in range(20)]
    automaton = SuffixAutomaton()
    for text in texts:
        automaton.add(text)
    probe = "".join(rng.choice("abcd") for _ in range(300))
    for end, (_, size) in enumerate(automaton.matches(probe), 1):
        longest = max(n for n in range(end + 1) if any(probe[end - n : end] in t for t in texts))
        assert size == longest


def test_long_sequences_are_cut_into_pieces(monkeypatch):
    codes = np.random.default_rng(1).integers(1, 5, 5000).astype(np.uint64)
    whole = find_runs(codes, np.array([0, 5000]), 20, 5)
    monkeypatch.setattr("orderlens.llm.anchors.PIECE", 700)
    pieces = find_runs(codes, np.array([0, 5000]), 20, 5)
    assert pieces.count.sum() == whole.count.sum() == 4981
    assert set(pieces.anchor) == set(whole.anchor)


def test_rows_that_share_an_id_lose_only_their_own_repeats(spark):
    rng = random.Random(9)
    text = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    passage = text(60)
    texts = [text(90), passage, text(30) + " " + passage, "short", text(70), text(10) + " " + passage + " end", passage]
    for ids in ([None] * 7, [4] * 7, [None, None, 4, 4, 4, 5, 5]):
        docs = spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string").repartition(3)
        got = sorted((r.n_bytes, sum(s.end - s.start for s in r.removed), len(r.removed), bytes(r.kept)) for r in remove_repeated_strings(docs).collect())
        assert got == sorted(plain_strings(texts, 200))
        rows = remove_earlier_passages(docs).collect()
        assert sorted((r.id or 0) for r in rows) == sorted((i or 0) for i in ids)
        assert sum(r.n_removed for r in rows) == 3 * 60
        kept = " ".join(r.kept for r in rows).split()
        assert set(kept) == set(" ".join(texts).split())
