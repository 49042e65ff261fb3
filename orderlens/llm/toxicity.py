"""Toxicity scores from confirmed toxic examples and unlabelled text.

A linear classifier over words and word beginnings is fitted by non-negative positive-unlabelled
learning: the risk of the hidden negatives is that of the unlabelled texts less the part the positives
explain at their known prior, and is never allowed below zero.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.anchors import BYTE_CODE, Prefix
from orderlens.llm.language_id import fold
from orderlens.llm.repeats import word_bounds
from orderlens.llm.tables import id_or_null, keyed_texts, stored, text_buffers

#: Letters and digits in lower case, non-ASCII bytes as they are, everything else a space.
LETTERS = np.array([b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)], np.uint8)
#: A feature is a word or its first so many bytes.
STARTS = (4, 5, 0)
#: Bytes of text whose features a worker holds at once; a longer text is taken whole.
SLICE = 1 << 19


def text_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, feature) for every word of every text, not yet distinct."""
    data = LETTERS[data]
    begins, ends = word_bounds(data, offsets)
    if not len(begins):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    prefix = Prefix(BYTE_CODE[data])
    rows = np.searchsorted(offsets, begins, "right") - 1
    parts = [prefix.spans(begins, np.minimum(begins + n, ends) if n else ends) ^ np.uint64(n) for n in STARTS]
    return np.tile(rows, len(STARTS)), np.concatenate(parts)


def distinct_pairs(rows: np.ndarray, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((features, rows))
    rows, features = rows[order], features[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (features[1:] != features[:-1])
    return rows[new], features[new]


@dataclass(frozen=True)
class Classifier:
    """Sorted feature hashes with a weight each; a text's logit is the bias plus the weights of its distinct features."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def hits(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, index) of the known features of each text, each once."""
        rows, found = text_features(data, offsets)
        if not len(self.features):
            return rows[:0], rows[:0]
        at = np.minimum(np.searchsorted(self.features, found), len(self.features) - 1)
        known = self.features[at] == found
        return distinct_pairs(rows[known], at[known])

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        rows, at = self.hits(data, offsets)
        logit = self.bias + np.bincount(rows, self.weights[at], len(offsets) - 1)
        return 1 / (1 + np.exp(-np.clip(logit, -50, 50)))


@dataclass(frozen=True)
class Sample:
    """Texts to learn from: how many, and (text, index) of the features each holds."""

    size: int
    texts: np.ndarray
    at: np.ndarray


def fit_positive_unlabelled(
    features: np.ndarray, positive: Sample, unlabelled: Sample, prior: float, steps: int = 400, rate: float = 0.1, decay: float = 1e-3
) -> Classifier:
    """Minimise the non-negative risk  prior * R+(positive) + max(0, R-(unlabelled) - prior * R-(positive)).

    The sigmoid loss and full-batch Adam are used; when the corrected negative risk falls below zero, its
    gradient is reversed, which undoes overfitting to the positives. Without features the prior alone is the score.
    """
    if not len(features):
        return Classifier(features, np.zeros(0), float(np.log(prior / (1 - prior))) if 0 < prior < 1 else -1.0)
    values, first, second = np.zeros(len(features) + 1), np.zeros(len(features) + 1), np.zeros(len(features) + 1)
    values[-1] = -1.0

    def risk(side: Sample, label: int) -> tuple[float, np.ndarray]:
        """Mean sigmoid loss of the texts under one label, and its gradient."""
        logit = values[-1] + np.bincount(side.texts, values[side.at], side.size)
        loss = 1 / (1 + np.exp(np.clip(label * logit, -50, 50)))
        slope = -label * loss * (1 - loss) / max(side.size, 1)
        return float(loss.mean()) if side.size else 0.0, np.append(np.bincount(side.at, slope[side.texts], len(features)), slope.sum())

    for step in range(1, steps + 1):
        (_, up), (wrong, down), (hidden, away) = risk(positive, 1), risk(positive, -1), risk(unlabelled, -1)
        if hidden - prior * wrong >= 0:
            gradient = prior * up + away - prior * down
        else:
            gradient = prior * down - away
        gradient[:-1] += decay * prior * values[:-1] / len(features)
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        values -= rate * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return Classifier(features, values[:-1].copy(), float(values[-1]))


def drawn_ids(ids: DataFrame, most: int) -> DataFrame:
    """`most` of the distinct ids, or all if there are fewer: those that hash lowest, so each run draws the same.

    A limit on the hash that leaves about twice as many goes first, so each task sends only its share.
    """
    share = min(1.0, (2 * most + 50) / max(1, ids.agg(F.approx_count_distinct("id")).first()[0]))
    low = ids.where(F.xxhash64("id") <= int(share * ((1 << 64) - 4096)) - (1 << 63)) if share < 1 else ids
    return low.distinct().orderBy(F.xxhash64("id"), "id").limit(most)


def distinct_features(batches):
    """(id, feature) for every distinct feature of every text (id, text)."""
    for batch in batches:
        for row, data, offsets in text_buffers(batch.column(1), SLICE):
            rows, found = distinct_pairs(*text_features(data, offsets))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows + row)), pa.array(found.view(np.int64))], ["id", "feature"])


def train_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", most: int = 2500, least: int = 5
) -> Classifier:
    """Fit the classifier on the whole texts of at most `most` toxic and twice as many arbitrary ids.

    Features are those found in `least` or more toxic texts at three times the rate of the arbitrary ones.
    They are extracted and counted in tasks; only which text holds which of them reaches the driver. Labels
    other than 1 serve only to estimate the share of toxic texts. Rows without an id or text aren't learned
    from; of several texts with one id the first in order is.
    """
    labels = labels.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label")).where("label is not null and id is not null")
    prior = float(labels.agg(F.avg((F.col("label") == 1).cast("double"))).first()[0] or 0.0)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    toxic = drawn_ids(labels.where("label = 1").select("id"), most).withColumn("toxic", F.lit(True))
    drawn = stored(toxic.unionByName(drawn_ids(texts.select("id").where("id is not null"), 2 * most).withColumn("toxic", F.lit(False))))
    chosen = texts.where("text is not null").join(F.broadcast(drawn.select("id").distinct()), "id", "left_semi")
    chosen = stored(chosen.groupBy("id").agg(F.min("text").alias("text")))
    drawn = drawn.join(F.broadcast(chosen.select("id")), "id")
    ids = {side: np.sort(np.array([r.id for r in drawn.collect() if r.toxic == side], np.int64)) for side in (True, False)}

    found = stored(chosen.mapInArrow(distinct_features, "id long, feature long")).join(F.broadcast(drawn), "id")
    counts = found.groupBy("feature").agg(F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("others"))
    rates = (F.col("toxic") * max(len(ids[False]), 1), 3 * (F.col("others") + 1) * len(ids[True]))
    telling = stored(counts.where((F.col("toxic") >= least) & (rates[0] > rates[1])).select("feature"))
    features = np.sort(telling.toArrow().column(0).to_numpy().view(np.uint64))
    held = found.join(telling, "feature").select("toxic", "id", "feature").toArrow()

    def sample(side: bool) -> Sample:
        rows = held.filter(pa.compute.equal(held.column("toxic"), side))
        return Sample(len(ids[side]), np.searchsorted(ids[side], rows.column("id").to_numpy()), np.searchsorted(features, rows.column("feature").to_numpy().view(np.uint64)))

    return fit_positive_unlabelled(features, sample(True), sample(False), prior)


def score_toxicity(docs: DataFrame, model: Classifier, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Returns one row per document: id, score from 0 to 1, higher for toxic texts.

    Whole texts are scored; a null or empty text gets the score of a text without known features.
    Repeated rows get equal scores; other columns are ignored.
    """
    texts = keyed_texts(docs, id_col, text_col)
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            scores = [shared.value.score(data, offsets) for _, data, offsets in text_buffers(batch.column(1), SLICE)]
            if scores:
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(scores))], ["id", "score"])

    return texts.mapInArrow(run, "id long, score double").withColumn("id", id_or_null())


def toxicity_report(spark, sf_dir: str) -> DataFrame:
    """Toxicity of every row of `documents`, learned from the labels of the four fifths that are not held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = train_toxicity(docs, labels.where(fold("doc_id", 5) != 0))
    scores = score_toxicity(docs, model)
    return scores.select(F.col("id").alias("doc_id"), (fold("id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
