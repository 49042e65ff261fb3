"""Token counts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton lists all vocabulary pieces inside a word; dynamic programming carries the best
score and the number of pieces up to each character. Pieces hold word starts only at their beginning, one or
several, so each distinct word is segmented once, together with all spaces before it.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from itertools import count

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from orderlens.llm.tables import id_or_null, keyed_texts
from orderlens.llm.word_bpe import slices

#: Marks the start of a word in the vocabulary; spaces become it.
START = "▁"
#: A word with the spaces before it.
WORD = re.compile(" +[^ ]*")
#: An unknown character scores this much less than the worst piece.
PENALTY = 10.0
#: Distinct words that a process remembers, and their characters.
REMEMBERED, CHARACTERS = 1 << 19, 1 << 24


def read_pieces(model_file: str) -> list[tuple[str, float]]:
    """Ordinary pieces and scores of a sentencepiece model: no control, unknown or byte pieces."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    normal = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    return [(model.id_to_piece(i), model.get_score(i)) for i in normal]


def words_of(text: str) -> list[str]:
    """The words of a text, each with the spaces before it but one; a text's first word has a start mark, too."""
    if not text:
        return []
    if "  " in text or text[0] == " ":
        return [word[1:] for word in WORD.findall(" " + text)]
    return text.split(" ")


class Counter:
    """Counts the pieces of the best segmentation.

    Of equal scores the one whose last piece is longest wins, as in the unigram tokenizers. A character that
    no single-character piece matches may also stand as unknown and then counts as its UTF-8 bytes.
    """

    def __init__(self, pieces: list[tuple[str, float]]):
        self.matches = ahocorasick.Automaton()
        for piece, score in pieces:
            if START in piece.lstrip(START):
                raise ValueError(f"a piece has a word start after another character: {piece!r}")
            self.matches.add_word(piece, (len(piece), score))
        self.matches.make_automaton()
        self.unknown = min((score for _, score in pieces), default=0.0) - PENALTY
        self._forget()

    def _forget(self) -> None:
        self.number: defaultdict[str, int] = defaultdict(count().__next__)
        self.counts, self.characters = np.zeros(0, np.int64), 0

    def segment(self, text: str) -> list[int]:
        """Number of pieces up to each character of a text, from 0."""
        single = [False] * len(text)
        found: list[list[tuple[int, float]]] = [[] for _ in text]
        if len(self.matches):
            for end, match in self.matches.iter(text):
                found[end].append(match)
                if match[0] == 1:
                    single[end] = True
        score, used = [0.0] * (len(text) + 1), [0] * (len(text) + 1)
        for end, ways in enumerate(found, 1):
            best, pieces = -float("inf"), 0
            for size, value in ways:  # longest first
                value += score[end - size]
                if value > best:
                    best, pieces = value, used[end - size] + 1
            if not single[end - 1] and score[end - 1] + self.unknown > best:
                best, pieces = score[end - 1] + self.unknown, used[end - 1] + len(text[end - 1].encode())
            score[end], used[end] = best, pieces
        return used

    def count(self, texts: list[str]) -> np.ndarray:
        """Pieces of each text."""
        if len(self.number) > REMEMBERED or self.characters > CHARACTERS:
            self._forget()
        words = [words_of(text) for text in texts]
        codes = np.fromiter((self.number[w] for part in words for w in part), np.int64)
        fresh = list(self.number)[len(self.counts) :]
        if fresh:
            self.counts = np.concatenate([self.counts, [self.segment(START + w.replace(" ", START))[-1] for w in fresh]])
            self.characters += sum(map(len, fresh))
        ends = np.concatenate([[0], np.cumsum([len(part) for part in words], dtype=np.int64)])
        total = np.concatenate([[0], np.cumsum(self.counts[codes])])
        return total[ends[1:]] - total[ends[:-1]]


def count_tokens(docs: DataFrame, pieces: list[tuple[str, float]], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Returns one row per document: id, n_tokens of its whole text.

    Spaces become word starts, other characters stay as they are. Null and empty texts have no tokens;
    repeated rows are counted each; other columns are ignored.
    """
    texts = keyed_texts(docs, id_col, text_col)
    shared = texts.sparkSession.sparkContext.broadcast(pieces)

    def run(batches):
        counter = Counter(shared.value)
        for batch in batches:
            row = 0
            for part in slices(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(part)), pa.array(counter.count(part))], ["id", "n_tokens"])
                row += len(part)

    return texts.mapInArrow(run, "id long, n_tokens long").withColumn("id", id_or_null())


def token_counts_report(spark, sf_dir: str, model_file: str | None = None) -> DataFrame:
    """Tokens of every row of `documents` under the 32,000-piece vocabulary."""
    pieces = read_pieces(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return count_tokens(docs, pieces).withColumnRenamed("id", "doc_id")
