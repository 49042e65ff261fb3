"""Language identification and toxicity on held-out rows, and on odd ones."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens.llm.language_id import code_lengths, identify_languages, languages_report, strings, train_languages
from orderlens.llm.toxicity import drawn_ids, score_toxicity, toxicity_report, train_toxicity


@pytest.fixture(scope="session")
def folder():
    root = os.environ.get("TEST_DATA_DIR") or pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(root, "sf0.1")


def test_held_out_languages(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = languages_report(spark, folder).join(docs, "doc_id").where("held_out and lang is not null and lang_pred != 'und'").collect()
    assert len(rows) > 1000 and np.mean([r.lang == r.lang_pred for r in rows]) > 0.98


def test_held_out_toxicity(spark, folder):
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = toxicity_report(spark, folder).join(labels, "doc_id").where("held_out").collect()
    toxic, score = np.array([r.toxic for r in rows]), np.array([r.score for r in rows])
    above = (score[toxic == 1][:, None] > score[toxic == 0]).mean() + (score[toxic == 1][:, None] == score[toxic == 0]).mean() / 2
    flagged = score >= 0.5
    # Some toxic labels stand on texts without any toxic word, which no classifier finds.
    assert above > 0.95 and flagged[toxic == 1].mean() > 0.8 and flagged[toxic == 0].mean() < 0.02


def test_code_lengths_are_a_code():
    counts = np.random.default_rng(2).integers(0, 3, (6, 6, 6)) * np.random.default_rng(3).integers(0, 2, (6, 6, 1))
    assert (np.exp2(-code_lengths(counts)).sum(-1) <= 1 + 1e-9).all()


def test_contexts_stop_at_the_text():
    symbols = np.array([1, 2, 3, 4, 5], np.uint32)
    assert strings(symbols, np.array([0, 3, 3, 4, 5]), 10).tolist() == [1, 12, 123, 4, 5]


def test_odd_rows(spark):
    schema = "doc_id long, text string, lang string, id int, score int"
    rows = [(1, "the cat and the dog", "en", 0, 0), (2, "der Hund und die Katze", "de", 0, 0), (3, None, "de", 0, 0), (None, "the", None, 0, 0), (5, "", "en", 0, 0), (6, "12 ²³ !", None, 0, 0), (7, "Ω", None, 0, 0), (1, "the cat and the dog", "en", 0, 0)]
    docs = spark.createDataFrame(rows, schema)
    got = sorted((r.id or 0, r.lang) for r in identify_languages(docs, train_languages(docs)).collect())
    assert [x for x in got if x[0] != 7] == [(0, "en"), (1, "en"), (1, "en"), (2, "de"), (3, "und"), (5, "und"), (6, "und")]
    assert dict(got)[7] != "und"
    assert {r.lang for r in identify_languages(docs, train_languages(docs.limit(0))).collect()} == {"und"}
    insults = spark.createDataFrame([(n, "you idiot" if n < 5 else "hello there") for n in range(100)], "doc_id long, text string")
    model = train_toxicity(insults, insults.select("doc_id", (F.col("doc_id") < 5).cast("int").alias("toxic")))
    assert len(model.features)
    scores = score_toxicity(docs, model)
    assert scores.count() == len(rows) and scores.where("score between 0 and 1").count() == len(rows)
    nothing = train_toxicity(insults.limit(0), insults.limit(0).withColumn("toxic", F.lit(1)))
    assert not len(nothing.features) and score_toxicity(docs.limit(0), nothing).count() == 0


def test_toxic_words_late_in_long_texts_are_learned(spark):
    # Invented texts: every toxic one holds its only telling word after 60,000 characters.
    rows = [(n, "a calm word " * 5000 + ("vermin" if n % 10 == 0 else "garden")) for n in range(200)]
    odd = [(0, rows[0][1]), (None, "vermin"), (None, None), (7, None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string")
    labels = spark.createDataFrame([(n, int(n % 10 == 0)) for n in range(200)] + [(0, 1), (3, None), (999, 1)], "doc_id long, toxic int")
    scores = {r.id: r.score for r in score_toxicity(docs, train_toxicity(docs, labels)).where("id is not null").collect()}
    toxic = [scores[n] for n in range(0, 200, 10)]
    assert min(toxic) >= 0.5 > max(score for n, score in scores.items() if n % 10)


def test_drawn_ids_are_exact_and_repeatable(spark):
    ids = spark.range(20_000).union(spark.range(5_000))
    drawn = {r.id for r in drawn_ids(ids, 100).collect()}
    assert len(drawn) == 100 and drawn == {r.id for r in drawn_ids(ids.repartition(7), 100).collect()}
    assert drawn_ids(spark.range(30), 100).count() == 30
