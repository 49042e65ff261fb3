"""Small helpers shared by the text operators: stable inputs, cut lineage, Arrow batches."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Stands for a null id inside the operators; it sorts before every other id.
NULL_ID = -(1 << 63)
#: Column with a key of each row's own.
ROW = "_row_key"


def keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, text) without nulls: a null id becomes NULL_ID, a null text the empty text."""
    return docs.select(
        F.coalesce(F.col(f"`{id_col}`").cast("long"), F.lit(NULL_ID)).alias("id"),
        F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"),
    )


def id_or_null(column: str = "id"):
    """The caller's id again: NULL_ID back to null."""
    return F.when(F.col(column) != NULL_ID, F.col(column))


def shared_folder(spark: SparkSession) -> str:
    """The checkpoint folder that driver and executors share, from the session's spark.checkpoint.dir.

    Only where none is set, as on one machine, a temporary one is made.
    """
    context = spark.sparkContext
    if context._jsc.sc().getCheckpointDir().isEmpty():
        context.setCheckpointDir(context.getConf().get("spark.checkpoint.dir") or tempfile.mkdtemp(prefix="checkpoints-"))
    return context._jsc.sc().getCheckpointDir().get()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Store df in the shared checkpoint folder, so that a lost executor costs no recomputation."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def only(rows: DataFrame, ids: DataFrame, how: str, most: int = 1 << 20) -> DataFrame:
    """Semi or anti join of wide rows with a table of one id column.

    Up to `most` ids (8 bytes each) are broadcast, so the rows stay where they are; more are joined by shuffle.
    """
    return rows.join(F.broadcast(ids) if ids.count() <= most else ids.hint("shuffle_hash"), ids.columns, how)


def stored(df: DataFrame) -> DataFrame:
    """df written as Parquet to a new folder beside the checkpoints and read back; smaller than a checkpoint for texts."""
    path = f"{shared_folder(df.sparkSession)}/table-{uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_row_keys(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """docs with ROW, a key that no two rows share and that follows the order of the ids, a missing one first.

    Ids that don't repeat are keys already. Otherwise the rows are stored in the order of id and text digest,
    and their places are the keys; equal rows are interchangeable, so they may be spread over tasks.
    """
    number = F.coalesce(F.col(f"`{id_col}`").cast("long"), F.lit(NULL_ID))
    if docs.groupBy(number.alias("id")).count().where("count > 1").isEmpty():
        return docs.withColumn(ROW, number)
    placed = docs.withColumn(ROW, F.monotonically_increasing_id()).orderBy(number, F.xxhash64(F.col(f"`{text_col}`")), ROW)
    return stored(placed.withColumn(ROW, F.monotonically_increasing_id()))


def text_buffers(column: pa.Array, most: int = 1 << 21) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into slices of about `most` bytes: (first row, bytes, offsets of its rows)."""
    column = column.cast(pa.large_binary())
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def merge_spans(owner: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unite overlapping and touching spans [start, end) of each owner; sorted by owner and start."""
    if not len(owner):
        return owner, start, end
    order = np.lexsort((start, owner))
    owner, start, end = owner[order], start[order], end[order]
    # The furthest end so far within an owner: shift each owner's ends above all earlier owners'.
    rank = np.concatenate([[0], np.cumsum(owner[1:] != owner[:-1])])
    lift = rank * (int(end.max()) + 1)
    reach = np.maximum.accumulate(end + lift)
    new = np.ones(len(owner), bool)
    new[1:] = (start + lift)[1:] > reach[:-1]
    new[1:] |= rank[1:] != rank[:-1]
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(owner)) - 1
    return owner[first], start[first], reach[last] - lift[last]
