"""Copies of texts within a batch and across batches."""

import hashlib
import re
from uuid import uuid4

import pytest

from orderlens.llm.digest_index import add_documents, copies_report, create_index


@pytest.fixture
def index(spark, tmp_path):
    name = f"digests_{uuid4().hex}"
    create_index(spark, name, f"{tmp_path}/index", buckets=3)
    yield name
    spark.sql(f"DROP TABLE {name}")


def decisions(df):
    return sorted((r.id is not None, r.id or 0, r.keep_id, r.group_size, r.kept) for r in df.collect())


def test_batches(spark, index):
    schema = "doc_id long, text string, digest string, row int"
    first = spark.createDataFrame([(3, "a b", "x", 1), (2, "ab", "x", 1), (5, "a\tb", "x", 1), (7, "c", None, 1), (8, None, None, 1), (9, " \n", None, 1)], schema)
    got = add_documents(first, index, "one")
    assert decisions(got) == [(True, 2, 3, 3, False), (True, 3, 3, 3, True), (True, 5, 3, 3, False), (True, 7, 7, 1, True), (True, 8, 9, 2, False), (True, 9, 9, 2, True)]
    assert decisions(add_documents(first, index, "one")) == decisions(got)
    second = spark.createDataFrame([(1, "a  b"), (4, "d"), (None, "d"), (None, "d"), (6, "e"), (6, "e")], "doc_id long, text string")
    got = decisions(add_documents(second, index, "two"))
    assert [r for r in got if r[0]] == [(True, 1, 3, 1, False), (True, 4, None, 3, False), (True, 6, 6, 2, False), (True, 6, 6, 2, True)]
    assert [r for r in got if not r[0]] == [(False, 0, None, 3, False), (False, 0, None, 3, True)]
    assert spark.table(index).count() == spark.table(index).select("digest").distinct().count() == 5
    assert add_documents(second.limit(0), index, "three").count() == 0


def test_index_is_not_shuffled(spark, index):
    new = spark.createDataFrame([("x",)], "digest string").repartition(3, "digest")
    plan = new.hint("merge").join(spark.table(index), "digest", "left_anti")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and plan.count("Exchange") == 1


def test_all_documents_against_a_plain_loop(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    groups = {}
    for r in docs:
        groups.setdefault(re.sub("[\x20\x09-\x0D]", "", r.text or ""), []).append((-len(r.text or ""), r.doc_id))
    expected = {(doc, min(ids)[1], len(ids), doc == min(ids)[1], hashlib.sha256(text.encode()).hexdigest())
                for text, ids in groups.items() for _, doc in ids}
    got = copies_report(spark, sf001).collect()
    assert len(got) == len(docs) and set(map(tuple, got)) == expected
