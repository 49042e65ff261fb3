"""Byte-pair encoding of texts with a word vocabulary, and decoding.

The corpus's frequent words are encoded once and compiled into a transducer (`word_lexicon`) that every
executor memory-maps. Other words are merged exactly, many at a time. The tokenizer file says how texts
are normalised (NFC, white space, lower case), split into words and merged; its results are reproduced.
"""

from __future__ import annotations

import heapq
import json
import os
import tempfile
import unicodedata
from collections import Counter, defaultdict
from itertools import count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from orderlens.llm.tables import id_or_null, keyed_texts
from orderlens.llm.word_lexicon import WordLexicon, compile_lexicon, save_lexicon

#: White space as Unicode defines it.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORDS = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{SPACE}\p{{L}}\p{{N}}]+")
#: Words of more bytes are merged one by one with a heap.
LONG = 48
#: Distinct words that a process remembers, and their characters.
REMEMBERED, CHARACTERS = 1 << 18, 1 << 24
#: Distinct words whose ids are found at once.
TOGETHER = 1 << 13


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = iter(range(256, 512))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


class Vocabulary:
    """Tokens, merges and special tokens of a tokenizer file with word ends."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        vocab, end = model["vocab"], model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = [""] * (max([*vocab.values(), *self.special.values()]) + 1)
        for token, number in [*vocab.items(), *self.special.items()]:
            self.tokens[number] = token
        letters = byte_letters()
        self.inner = np.array([vocab[c] for c in letters])
        self.last = np.array([vocab[c + end] for c in letters])
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.pairs, self.ranks = keys[order], order
        self.merged = np.array([vocab[a + b] for a, b in pairs])[order]
        self.split = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None

    def words(self, text: str) -> list[str]:
        """Normalised words of a text; special tokens stand as they are, behind a blank."""
        if not text.isascii():
            text = text.replace("Σ", "σ")  # capital sigma becomes the same letter everywhere
        if self.split is None or "<|" not in text:
            return WORDS.findall(unicodedata.normalize("NFC", text).lower())
        out = []
        for at, part in enumerate(self.split.split(text)):
            out += [f" {part}"] if at % 2 else WORDS.findall(unicodedata.normalize("NFC", part).lower())
        return out

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of the words, one after another, and the number of each word's ids."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        data = np.frombuffer(b"".join(words), np.uint8)
        ids = self.inner[data]
        ends = np.cumsum(sizes)
        ids[ends - 1] = self.last[data[ends - 1]]
        owner = np.repeat(np.arange(len(words)), sizes)
        long = (sizes > LONG)[owner]
        done = [(owner[long], np.flatnonzero(long), ids[long])]
        if long.any():
            slow = [(w, self._merge_long(ids[ends[w] - sizes[w] : ends[w]].tolist())) for w in np.flatnonzero(sizes > LONG)]
            done = [(np.full(len(t), w), np.arange(len(t)), np.array(t)) for w, t in slow]
        owner, ids = owner[~long], ids[~long]
        place = np.arange(len(ids))
        while len(ids):
            # Each word merges its best pair, the leftmost of equal ones, until none is left.
            at, rank = self._rank(ids[:-1], ids[1:])
            rank = np.append(np.where(owner[1:] == owner[:-1], rank, len(self.pairs)), len(self.pairs))
            first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            order = rank * (len(ids) + 1) + np.arange(len(ids))
            best = np.minimum.reduceat(order, first)
            more = best < len(self.pairs) * (len(ids) + 1)
            open_word = np.repeat(more, np.diff(np.append(first, len(ids))))
            done.append((owner[~open_word], place[~open_word], ids[~open_word]))
            left = best[more] % (len(ids) + 1)
            ids[left] = self.merged[at[left]]
            open_word[left + 1] = False
            owner, place, ids = owner[open_word], place[open_word], ids[open_word]
        owner, place, ids = (np.concatenate(c) for c in zip(*done))
        return ids[np.lexsort((place, owner))].astype(np.int32), np.bincount(owner, minlength=len(words))

    def _rank(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index and rank of each pair among the merges; the number of merges as rank of others."""
        key = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return at, np.where(self.pairs[at] == key, self.ranks[at], len(self.pairs))

    def _merge_long(self, ids: list[int]) -> list[int]:
        """Merges of one long word in order of rank, then position."""
        if not hasattr(self, "table"):
            self.table = {k: (r, m) for k, r, m in zip(self.pairs.tolist(), self.ranks.tolist(), self.merged.tolist())}
        after, before = [*range(1, len(ids)), -1], [*range(-1, len(ids) - 1)]
        heap: list[tuple[int, int, int, int]] = []

        def offer(at: int) -> None:
            if at >= 0 and after[at] >= 0 and (pair := self.table.get(ids[at] << 32 | ids[after[at]])):
                heap.append((pair[0], at, ids[at], ids[after[at]])) if not heap else heapq.heappush(heap, (pair[0], at, ids[at], ids[after[at]]))

        for at in range(len(ids)):
            offer(at)
        while heap:
            _, at, left, right = heapq.heappop(heap)
            to = after[at]
            if ids[at] != left or to < 0 or ids[to] != right:
                continue  # one of the two has been merged since
            ids[at], ids[to] = self.table[left << 32 | right][1], -1
            after[at] = after[to]
            if after[to] >= 0:
                before[after[to]] = at
            offer(before[at])
            offer(at)
        return [i for i in ids if i >= 0]


class Encoder:
    """Encodes texts with the lexicon, merges the words it lacks, and remembers both."""

    def __init__(self, vocabulary: Vocabulary, lexicon: WordLexicon | None):
        self.vocabulary, self.lexicon = vocabulary, lexicon
        self._forget()

    def _forget(self) -> None:
        self.number: defaultdict[str, int] = defaultdict(count().__next__)
        self.known, self.starts, self.ids = 0, np.zeros(1, np.int64), np.zeros(0, np.int32)
        self.characters = 0

    def _learn(self) -> None:
        """Find the ids of the words that have got a number since the last call."""
        fresh = list(islice(self.number, self.known, None))
        for first in range(0, len(fresh), TOGETHER):
            self._find(fresh[first : first + TOGETHER])

    def _find(self, fresh: list[str]) -> None:
        raw = [w.encode() for w in fresh]
        sizes, found = np.zeros(len(raw), np.int64), np.full(len(raw), -1)
        parts: list[tuple[np.ndarray, np.ndarray]] = []
        special = [at for at, w in enumerate(fresh) if w[0] == " "]
        for at in special:
            sizes[at] = 1
            parts.append((np.array([at]), np.array([self.vocabulary.special[fresh[at][1:]]], np.int32)))
        if self.lexicon is not None:
            found = self.lexicon.find(raw)
            hit = np.flatnonzero(found >= 0)
            begin = self.lexicon.starts[found[hit]]
            sizes[hit] = self.lexicon.starts[found[hit] + 1] - begin
            at = np.repeat(begin - np.cumsum(sizes[hit]) + sizes[hit], sizes[hit]) + np.arange(sizes[hit].sum())
            parts.append((np.repeat(hit, sizes[hit]), self.lexicon.ids[at]))
        rest = np.setdiff1d(np.flatnonzero(found < 0), special)
        if len(rest):
            ids, counts = self.vocabulary.encode([raw[at] for at in rest])
            sizes[rest] = counts
            parts.append((np.repeat(rest, counts), ids))
        owner, ids = (np.concatenate(c) for c in zip(*parts))
        self.ids = np.concatenate([self.ids, ids[np.argsort(owner, kind="stable")]])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes)])
        self.known += len(fresh)
        self.characters += sum(map(len, fresh))

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Token ids of each text."""
        if len(self.number) > REMEMBERED or self.characters > CHARACTERS:
            self._forget()
        words = [self.vocabulary.words(text) for text in texts]
        codes = np.fromiter((self.number[w] for part in words for w in part), np.int64)
        self._learn()
        sizes = self.starts[codes + 1] - self.starts[codes]
        total = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.repeat(self.starts[codes] - total[:-1], sizes) + np.arange(total[-1])]
        ends = np.concatenate([[0], np.cumsum([len(part) for part in words], dtype=np.int64)])
        return pa.ListArray.from_arrays(pa.array(total[ends].astype(np.int32)), pa.array(ids))


def slices(column: pa.Array, most: int = 1 << 20):
    """Lists of texts of about `most` characters."""
    held, size = [], 0
    for text in column:
        held.append(text.as_py())
        size += len(held[-1])
        if size >= most:
            yield held
            held, size = [], 0
    if held:
        yield held


def build_lexicon(texts: DataFrame, vocabulary: Vocabulary, most: int = 50_000) -> list[str]:
    """Compile the most frequent words of texts(text), at most `most`, and ship the files to all executors.

    Words are counted over all texts; one that no task sees twice can't be frequent and isn't sent.
    Returns the files' names for SparkFiles.
    """
    shared = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def tally(batches):
        counts: Counter[str] = Counter()
        size = 0
        send = lambda: pa.RecordBatch.from_arrays([pa.array([w for w, n in counts.items() if n > 1], pa.string()), pa.array([n for n in counts.values() if n > 1], pa.int64())], ["word", "n"])
        for batch in batches:
            for text in map(pa.StringScalar.as_py, batch.column(0)):
                counts.update(shared.value.words(text))
                size += len(text)
                if len(counts) > REMEMBERED or size > 4 * CHARACTERS:
                    yield send()
                    counts.clear()
                    size = 0
        yield send()

    totals = texts.select("text").mapInArrow(tally, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    words = [r.word for r in totals.where("word not like ' %'").orderBy(F.desc("n"), "word").limit(most).toLocalIterator()]
    ids, sizes = vocabulary.encode([w.encode() for w in words]) if words else (np.zeros(0, np.int32), [])
    ends = np.cumsum(sizes, dtype=np.int64)
    entries = {w.encode(): ids[b - n : b].tolist() for w, b, n in zip(words, ends, sizes)}
    folder = tempfile.mkdtemp(prefix="lexicon-")  # on the driver; Spark copies the files to each executor
    paths = []
    for path in save_lexicon(compile_lexicon(entries), folder):
        own = os.path.join(folder, f"{os.path.basename(folder)}-{os.path.basename(path)}")
        os.rename(path, own)
        texts.sparkSession.sparkContext.addFile(own)
        paths.append(os.path.basename(own))
    return paths


def encode_texts(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", lexicon_size: int = 50_000) -> DataFrame:
    """Returns one row per document: id and ids, the token ids of its whole text, without added specials.

    A null text counts as empty and has no ids. Repeated rows are encoded each; other columns are ignored.
    """
    texts = keyed_texts(docs, id_col, text_col)
    vocabulary = Vocabulary(tokenizer_file)
    names = build_lexicon(texts, vocabulary, lexicon_size)
    shared = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches):
        encoder = Encoder(shared.value, WordLexicon.mapped([SparkFiles.get(name) for name in names]))
        for batch in batches:
            row = 0
            for part in slices(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(part)), encoder.encode(part)], ["id", "ids"])
                row += len(part)

    return texts.mapInArrow(run, "id long, ids array<int>").withColumn("id", id_or_null())


def decode_ids(encoded: DataFrame, tokenizer_file: str, ids_col: str = "ids") -> DataFrame:
    """Adds `decoded`: the tokens of each row's ids joined by spaces, word-end marks and specials included.

    Null ids give null, no ids the empty text.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(Vocabulary(tokenizer_file).tokens)
    schema = StructType([*encoded.schema.fields, StructField("decoded", StringType())])

    def run(batches):
        tokens = pa.array(shared.value, pa.large_string())
        for batch in batches:
            for row in range(0, batch.num_rows, 500):
                part = batch.slice(row, 500)
                lists = part.column(ids_col)
                ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(lists), 0).to_pylist()])
                texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), tokens.take(lists.flatten())), pa.scalar(" ", pa.large_string()))
                yield part.append_column("decoded", pc.if_else(lists.is_valid(), texts, pa.scalar(None, pa.large_string())).cast(pa.string()))

    return encoded.mapInArrow(run, schema)


def _digests(docs: DataFrame, tokenizer_file: str | None) -> DataFrame:
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    decoded = decode_ids(encode_texts(docs, path), path)
    return decoded.select(
        F.col("id").alias("doc_id"),
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def word_tokens_report(spark, sf_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Tokens of every row of `documents`: number, digest of the ids, digest of the decoded text."""
    return _digests(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer_file)


def with_tokens(spark, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document, ready for training: doc_id, ids."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).withColumnRenamed("id", "doc_id")
