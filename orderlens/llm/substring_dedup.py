"""Removal of passages whose words already stood earlier in the corpus.

The corpus is its own reference. Its repeated regions are dealt into shards by shared anchor (see
`repeats`), so a passage meets only the shard that can hold its earlier copy. Each shard's suffix
automaton grows in document order: a passage is streamed through it for matching statistics first,
every stretch at least as long as the limit is marked, then the passage joins the automaton.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.repeats import Windows, united, with_repeated_spans, word_bounds
from orderlens.llm.suffix_automaton import SuffixAutomaton
from orderlens.llm.tables import id_or_null, merge_spans


def earlier_in_shards(width: int):
    """The comparison of `repeats.repeated_spans`: stretches of `width` words that an earlier run of the shard holds."""

    def compare(bucket, ids, start, still, runs):
        rows, begins, ends = [], [], []
        shard, automaton = None, None
        for row, (key, run) in enumerate(zip(bucket.tolist(), runs)):
            words = run.split()
            if key != shard:
                shard, automaton = key, SuffixAutomaton()
            else:
                last = [at for at, (_, size) in enumerate(automaton.matches(words)) if size >= width]
                if last:
                    first_byte, end_byte = word_bounds(np.frombuffer(run, np.uint8), np.array([0, len(run)]))
                    last = np.array(last)
                    rows.append(np.full(len(last), row))
                    begins.append(first_byte[last - width + 1])
                    ends.append(end_byte[last])
            automaton.add(words)
        if not rows:
            return np.zeros((3, 0), np.int64)
        return merge_spans(np.concatenate(rows), np.concatenate(begins), np.concatenate(ends))

    return compare


def remove_earlier_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 20) -> DataFrame:
    """Remove each word covered by `width` consecutive words that also start earlier in the corpus.

    Earlier means in a document with a smaller id, or sooner in the same one; words are what stands
    between ASCII white space, and passages are judged on the input. Returns one row per document: id,
    n_words, n_removed, kept (the other words joined by one space). A null text has no words. Every
    row is a document of its own: a null id comes before all others, and rows that share an id follow each
    other in the order of their texts' digests. Other columns are ignored.
    """
    windows = Windows(width, gram=max(2, width // 4), words=True, first_stays=True)
    texts = with_repeated_spans(docs, id_col, text_col, windows, earlier_in_shards(width))

    def cut(batches):
        for batch in batches:
            total, removed, kept = [], [], []
            for text, (starts, ends) in zip(batch.column("text").cast(pa.binary()).to_pylist(), united(batch.column("spans"))):
                words = text.split()
                total.append(len(words))
                if len(starts):
                    begins, _ = word_bounds(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
                    inside = np.searchsorted(starts, begins, "right") - 1
                    words = list(compress(words, (inside < 0) | (begins >= ends[inside])))
                removed.append(total[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())], ["id", "n_words", "n_removed", "kept"])

    out = texts.mapInArrow(cut, "id long, n_words long, n_removed long, kept string")
    return out.withColumn("id", id_or_null())


def earlier_passages_report(spark, sf_dir: str) -> DataFrame:
    """Per document of the `documents` table: words, words removed as earlier 20-word passages, digest of the rest."""
    out = remove_earlier_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return out.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
