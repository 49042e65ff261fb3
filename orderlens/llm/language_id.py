"""Language identification by prediction by partial matching (PPM).

Each language has a context tree over bytes: how often each byte followed the last two, the last one and
none. A byte unseen in a context costs an escape to the shorter one. The statistics are frozen after
training, so the code length of every three-byte string is fixed; a text's language is the one whose
tree codes it in the fewest bits.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.tables import id_or_null, keyed_texts, text_buffers

UNKNOWN = "und"
#: Bytes as symbols: A-Z as a-z, non-ASCII bytes as they are, all others as one separator.
SYMBOL = np.zeros(256, np.uint32)
SYMBOL[97:123] = SYMBOL[65:91] = np.arange(1, 27)
SYMBOL[128:] = np.arange(27, 155)
SYMBOLS = 155
#: Counts of strings that a task gathers before it unites those of equal ones, whatever the number of languages.
HELD = 1 << 20


def strings(symbols: np.ndarray, offsets: np.ndarray, base: int) -> np.ndarray:
    """Code of each symbol with the two before it; a text starts after two separators."""
    before = np.zeros((2, len(symbols)), np.uint32)
    before[0, 1:] = symbols[:-1]
    before[1, 2:] = symbols[:-2]
    first = offsets[:-1][np.diff(offsets) > 0]
    before[:, first] = 0
    before[1, first[np.diff(np.append(first, len(symbols))) > 1] + 1] = 0
    return (before[1] * np.uint32(base) + before[0]) * np.uint32(base) + symbols


def code_lengths(counts: np.ndarray) -> np.ndarray:
    """Bits of each symbol after each two symbols, from counts[older, last, symbol].

    A context that saw n symbols of q kinds gives one seen c times c / (n + q), and q / (n + q) to an
    escape into the context one symbol shorter; below the shortest all symbols are equally likely.
    """
    size = counts.shape[-1]
    share = np.full(size, 1 / size)
    for seen in (counts.sum((0, 1)), counts.sum(0), counts):
        kinds = (seen > 0).sum(-1, keepdims=True)
        total = np.maximum(seen.sum(-1, keepdims=True) + kinds, 1)
        escape = np.where(kinds > 0, kinds / total, 1)
        share = np.where(seen > 0, seen / total, escape * share)
    return -np.log2(share)


def with_letters(texts: pa.Array) -> np.ndarray:
    """Which of the texts have a letter of any script."""
    found = [np.zeros(0, bool)]
    for row, data, offsets in text_buffers(texts):
        latin = np.concatenate([[0], np.cumsum((SYMBOL[data] > 0) & (data < 128))])
        letters = latin[offsets[1:]] > latin[offsets[:-1]]
        for at in np.flatnonzero(~letters):
            letters[at] = any(map(str.isalpha, texts[row + int(at)].as_py()))
        found.append(letters)
    return np.concatenate(found)


@dataclass(frozen=True)
class Languages:
    """Names, the model's symbol for each byte, and bits[string, language]."""

    names: list[str]
    symbol: np.ndarray
    bits: np.ndarray

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Code length in bits of each text under each language."""
        out = np.zeros((len(offsets) - 1, len(self.names)))
        if len(data):
            filled = np.diff(offsets) > 0
            size = int(self.symbol.max()) + 1
            costs = self.bits[strings(self.symbol[data], offsets, size)]
            out[filled] = np.add.reduceat(costs, offsets[:-1][filled], axis=0, dtype=np.float64)
        return out

    def label(self, texts: pa.Array) -> tuple[list[str], list[float]]:
        """Language and its share of the probability for each text."""
        if not self.names:
            return [UNKNOWN] * len(texts), [0.0] * len(texts)
        names: list[str] = []
        scores: list[float] = []
        known = with_letters(texts)
        for row, data, offsets in text_buffers(texts):
            letters = known[row : row + len(offsets) - 1]
            bits = self.score(data, offsets)
            best = bits.argmin(axis=1)
            share = 1 / np.exp2(np.clip(bits.min(axis=1, keepdims=True) - bits, -1000, 0)).sum(axis=1)
            names += [self.names[b] if ok else UNKNOWN for b, ok in zip(best, letters)]
            scores += np.where(letters, share, 0.0).tolist()
        return names, scores


def train_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> Languages:
    """Count the byte contexts of every document with a language and freeze them.

    Only the counts of distinct three-byte strings per language reach the driver.
    """

    def count(batches):
        names: dict[str, int] = {}
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def united() -> tuple[np.ndarray, np.ndarray]:
            keys, n = (np.concatenate(c) for c in zip(*held))
            keys, at = np.unique(keys, return_inverse=True)
            return keys, np.bincount(at, n).astype(np.int64)

        def send():
            keys, n = united()
            own = pa.array(list(names), pa.string()).take(pa.array(keys // SYMBOLS**3))
            return pa.RecordBatch.from_arrays([own, pa.array(keys % SYMBOLS**3), pa.array(n)], ["lang", "code", "n"])

        for batch in batches:
            number = np.array([names.setdefault(name, len(names)) for name in batch.column(0).to_pylist()], np.int64)
            for row, data, offsets in text_buffers(batch.column(1)):
                owner = np.repeat(number[row : row + len(offsets) - 1], np.diff(offsets))
                held.append(np.unique(owner * SYMBOLS**3 + strings(SYMBOL[data], offsets, SYMBOLS), return_counts=True))
            if sum(len(keys) for keys, _ in held) > HELD:
                held = [united()]
                if len(held[0][0]) > HELD // 2:
                    yield send()
                    held = []
        if held:
            yield send()

    known = docs.select(F.col(lang_col).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).where("lang is not null")
    rows = known.mapInArrow(count, "lang string, code long, n long").groupBy("lang", "code").agg(F.sum("n").alias("n")).toArrow()
    lang, code, n = (rows.column(c).to_pylist() if c == "lang" else rows.column(c).to_numpy() for c in ("lang", "code", "n"))
    names = sorted(set(lang))
    # Symbols never seen in training share one number, so the table stays small.
    seen = np.zeros(SYMBOLS, bool)
    seen[0] = True
    seen[code.astype(np.int64) % SYMBOLS] = True
    number = np.where(seen, np.cumsum(seen) - 1, seen.sum())
    size = int(seen.sum()) + 1
    parts = code // SYMBOLS**2, code // SYMBOLS % SYMBOLS, code % SYMBOLS
    which = np.array([names.index(x) for x in lang], np.int64)
    bits = np.zeros((size**3, len(names)), np.float32)
    for at in range(len(names)):
        counts = np.zeros((size, size, size))
        own = which == at
        counts[tuple(number[p[own]] for p in parts)] = n[own]
        bits[:, at] = code_lengths(counts).reshape(-1)
    return Languages(names, number[SYMBOL].astype(np.uint32), bits)


def identify_languages(docs: DataFrame, languages: Languages, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Returns one row per document: id, lang, score.

    score is the language's share of the probability of the text, all languages being equally likely
    beforehand. A text that is null or has no letter gets `und` and 0, as does every text if no language
    was trained; ties go to the first name in order. Other columns are ignored.
    """
    texts = keyed_texts(docs, id_col, text_col)
    shared = texts.sparkSession.sparkContext.broadcast(languages)

    def run(batches):
        for batch in batches:
            names, scores = shared.value.label(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["id", "lang", "score"])

    return texts.mapInArrow(run, "id long, lang string, score double").withColumn("id", id_or_null())


def fold(id_col: str, folds: int) -> Column:
    """Fold of a document: crc32 of its id as text, modulo folds."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def languages_report(spark, sf_dir: str) -> DataFrame:
    """Language of every row of `documents`, learned from the labelled three quarters that are not held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = identify_languages(docs, train_languages(docs.where(fold("doc_id", 4) != 2)))
    return found.select(F.col("id").alias("doc_id"), (fold("id", 4) == 2).alias("held_out"), F.col("lang").alias("lang_pred"), "score")


def with_known_language(spark, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents whose language can be told, with a missing `lang` filled in; texts without a letter go.

    If no document names its language, none can be learned: every text with a letter stays, without a `lang`.
    """
    shared = spark.sparkContext.broadcast(train_languages(docs.where(fold("doc_id", 4) != 2)))
    at = docs.columns.index("lang")

    def keep(batches):
        for batch in batches:
            texts = pc.fill_null(batch.column("text"), "")
            told = pa.array(with_letters(texts), pa.bool_())
            if shared.value.names:
                guess = pa.array(shared.value.label(texts)[0], pa.string())
                batch = batch.set_column(at, "lang", pc.coalesce(batch.column("lang"), guess))
            yield batch.filter(told)

    return docs.mapInArrow(keep, docs.schema)
