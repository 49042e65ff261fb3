"""From raw documents to training tokens: five stages, each stored before the next one reads it.

Texts without a recognisable language go, one document of each near-duplicate group stays, documents that
repeat benchmark items go, personal data is replaced by its kind, and what is left becomes token ids.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from orderlens.llm.decontamination import without_benchmark_texts
from orderlens.llm.jaccard_join import one_of_each_group
from orderlens.llm.language_id import with_known_language
from orderlens.llm.personal_data import without_personal_data
from orderlens.llm.tables import shared_folder
from orderlens.llm.word_bpe import with_tokens

#: Bytes of texts sent to a Python worker at once, and back.
BATCH_BYTES = 2 << 20

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_small_batches(stage: Stage) -> Stage:
    """The stage, with batches bounded by their bytes: ten thousand long texts at once would fill a worker's memory."""

    @wraps(stage)
    def bounded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
        return stage(spark, docs, sf_dir)

    return bounded


#: (name, function of (spark, docs, folder with the other tables)); all but the last return documents.
STAGES = [
    ("language", in_small_batches(with_known_language)),
    ("near_duplicates", in_small_batches(one_of_each_group)),
    ("benchmarks", in_small_batches(without_benchmark_texts)),
    ("personal_data", in_small_batches(without_personal_data)),
    ("tokens", in_small_batches(with_tokens)),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table: doc_id and ids of every document kept.

    Each stage's result is written as Parquet under the shared checkpoint folder, so a lost executor never
    sends the job back to an earlier stage.
    """
    folder = f"{shared_folder(spark)}/corpus-{uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
