"""The corpus pipeline keeps clean documents and acts on the others."""

import pytest

pytest.importorskip("corpus_pipeline")

from corpus_pipeline import STAGES, run


def made_up_tables(spark, folder):
    """Invented documents: two near copies, a benchmark passage, an address, a text without letters."""
    item = " ".join(f"item{n}" for n in range(30))
    plain = lambda name: " ".join(f"{name}{n}" for n in range(60))
    rows = [(1, plain("the"), "en"), (2, plain("the") + " end", "en"), (3, f"an {item} item", "en"), (4, "write to ann@example.org or call", "en"), (5, "12 34 !!", "en"), (6, None, None), (7, plain("der"), "de")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "'web' as source", "cast(length(text) as long) as n_chars")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return docs


def test_stages(spark, tmp_path):
    docs = made_up_tables(spark, str(tmp_path))
    left = []
    for name, stage in STAGES[:-1]:
        result = stage(spark, docs, str(tmp_path))
        assert result.columns == docs.columns, name
        docs = spark.createDataFrame(result.collect(), docs.schema)
        left.append(sorted(r.doc_id for r in docs.collect()))
    assert left == [[1, 2, 3, 4, 7], [1, 3, 4, 7], [1, 4, 7], [1, 4, 7]]
    assert {r.doc_id: (r.text, r.n_chars) for r in docs.collect()}[4] == ("write to <email> or call", 24)
    assert sorted(r.doc_id for r in run(spark, str(tmp_path)).where("size(ids) > 0").collect()) == [1, 4, 7]


def test_documents_without_any_language_stay(spark, tmp_path):
    made_up_tables(spark, f"{tmp_path}/named")
    docs = spark.read.parquet(f"{tmp_path}/named/documents.parquet").selectExpr("doc_id", "text", "cast(null as string) as lang", "source", "n_chars")
    docs.write.parquet(f"{tmp_path}/unnamed/documents.parquet")
    spark.read.parquet(f"{tmp_path}/named/benchmark.parquet").write.parquet(f"{tmp_path}/unnamed/benchmark.parquet")
    assert sorted(r.doc_id for r in run(spark, f"{tmp_path}/unnamed").collect()) == [1, 4, 7]


def test_missing_languages_are_filled_in(spark, tmp_path):
    rows = [(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de"), (3, "the dog", None), (4, "die Katze", None), (5, "?", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id: r.lang for r in dict(STAGES)["language"](spark, docs, str(tmp_path)).collect()} == {1: "en", 2: "de", 3: "en", 4: "de"}


def test_rows_that_share_an_id_are_judged_each(spark, tmp_path):
    made_up_tables(spark, str(tmp_path))
    item = " ".join(f"item{n}" for n in range(30))
    plain = lambda name: " ".join(f"{name}{n}" for n in range(60))
    texts = [(None, plain("a")), (None, plain("a") + " end"), (None, plain("b")), (None, item), (1, plain("c")), (1, plain("c")), (2, plain("c") + " end"), (2, plain("d")), (3, item + " x"), (3, plain("e"))]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    steps = dict(STAGES)
    left = steps["near_duplicates"](spark, docs, str(tmp_path))
    assert left.columns == docs.columns
    groups = sorted((r.doc_id or 0, r.text.split()[0]) for r in left.collect())
    assert groups == [(0, "a0"), (0, "b0"), (0, "item0"), (1, "c0"), (2, "d0"), (3, "e0")]
    left = steps["benchmarks"](spark, docs, str(tmp_path))
    assert left.count() == 8 and left.where("text like 'item%'").isEmpty()
    one = docs.where("text like 'item%' or text like 'd%'")
    assert [r.text for r in steps["benchmarks"](spark, one, str(tmp_path)).collect()] == [plain("d")]
