"""Exact deduplication of texts against a persistent index of their digests.

The index is a table bucketed and sorted by digest, with one row per distinct text. New documents are digested
once and counted per digest; a sort-merge anti-join with the index leaves the texts it lacks, which are
appended. However large the index has grown, it is read bucket by bucket and never shuffled.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.tables import id_or_null, keyed_texts, shared_folder, stored

#: A text is hot if it makes up more than one part in so many of the documents; so there are fewer hot texts than this.
HOT = 10_000


def create_index(spark: SparkSession, table: str, path: str, buckets: int | None = None) -> None:
    """An empty index table with its files under `path`; as many buckets as shuffles have partitions, unless given."""
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.sql(f"""
        CREATE TABLE {table} (digest STRING, keep_id BIGINT, batch STRING) USING parquet
        CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'""")


def digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(row, id, chars, digest) of each document: the code points of its text, SHA-256 of the text without white space.

    row tells apart rows that share an id; it is fixed once the result is stored.
    """
    return keyed_texts(docs, id_col, text_col).select(
        F.monotonically_increasing_id().alias("row"),
        "id",
        F.char_length("text").alias("chars"),
        F.sha2(F.regexp_replace("text", r"[\x20\x09-\x0D]+", ""), 256).alias("digest"),
    )


def add_documents(docs: DataFrame, index: str, batch: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Append the texts that the index lacks; returns one row per document: id, keep_id, group_size, kept, digest.

    Texts are equal if they are so without white space; a null text counts as empty. A text of an earlier batch
    is a copy of the document indexed for it (keep_id), and none of its rows is kept. Of equal new texts, the
    row with the most code points stays, then the one with the smallest id, a missing one first; where rows
    repeat this id, one of them stays. group_size counts the equal texts in docs. Other columns are ignored.
    Running a stopped batch again under its name gives the same result.
    """
    rows = stored(digests(docs, id_col, text_col))
    best = F.min(F.struct(-F.col("chars"), "id", "row"))
    groups = stored(rows.groupBy("digest").agg(best.alias("best"), F.count("*").alias("group_size"))
                    .select("digest", "group_size", F.col("best.id").alias("keep_id"), F.col("best.row").alias("keep_row")))
    known = docs.sparkSession.table(index)
    fresh = groups.hint("merge").join(known, "digest", "left_anti")
    fresh.select("digest", "keep_id", F.lit(batch)).repartition("digest").write.insertInto(index)

    known = docs.sparkSession.table(index)
    settled = groups.drop("keep_id").hint("merge").join(known, "digest").withColumn("new", F.col("batch") == batch)
    # Rows of hot texts stay where they are; all others meet their text by shuffle.
    hot = stored(settled.where(F.col("group_size") * HOT > rows.count()))
    common = rows.join(F.broadcast(hot), "digest")
    others = rows.join(F.broadcast(hot.select("digest")), "digest", "left_anti").join(settled.hint("merge"), "digest")
    return common.unionByName(others).select(
        id_or_null().alias("id"),
        id_or_null("keep_id").alias("keep_id"),
        "group_size",
        (F.col("new") & (F.col("row") == F.col("keep_row"))).alias("kept"),
        "digest",
    )


def copies_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which rows of `documents` stay when equal texts are reduced to one, decided with a new index."""
    name = f"text_digests_{uuid4().hex}"
    create_index(spark, name, f"{shared_folder(spark)}/{name}")
    found = add_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), name, "documents")
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))
