"""Questions from all parts of a corpus to all others, without moving texts.

Texts are packed a few megabytes together.  A pack sorts what it wants to know
about, and sends every range of values to the group that deals with it; the
answers come back in the same order.  Packs are written bucketed by number, so
answers are joined to them where they lie.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immolytics.llm.staging import staged
from immolytics.storage import fresh_dir

PACK_BYTES = 4_000_000
PACKED = "pack bigint, ids array<bigint>, texts array<string>"
MESSAGE = "pack bigint, part int, keys binary, marks binary"
ANSWER = "pack bigint, part int, states binary"


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number, ids, texts, size = TaskContext.get().partitionId() << 32, [], [], 0

    def packed() -> pa.RecordBatch:
        columns = [pa.array([number]), pa.array([ids], pa.list_(pa.int64())), pa.array([texts], pa.list_(pa.string()))]
        return pa.RecordBatch.from_arrays(columns, ["pack", "ids", "texts"])

    for batch in batches:
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids.append(key)
            texts.append(text.as_py())
            size += len(texts[-1] or "")
            if size >= PACK_BYTES:
                yield packed()
                number, ids, texts, size = number + 1, [], [], 0
    if ids:
        yield packed()


def packed(documents: DataFrame, key: str, text: str) -> DataFrame:
    """``documents`` as stored packs (pack, ids, texts), every row kept."""
    spark = documents.sparkSession
    table, buckets = f"packs_{uuid.uuid4().hex}", int(spark.conf.get("spark.sql.shuffle.partitions"))
    packs = documents.select(F.col(f"`{key}`").cast("bigint"), F.col(f"`{text}`")).mapInArrow(_pack, PACKED)
    packs.write.bucketBy(buckets, "pack").option("path", fresh_dir(spark, "llm-packs")).saveAsTable(table)
    stored = spark.table(table)
    # The plan keeps the files and their buckets; only the catalogue forgets the name.
    spark.sql(f"DROP TABLE {table}")
    return stored


def messages(pack: int, keys: np.ndarray, marks: np.ndarray, groups: int) -> pa.RecordBatch:
    """A pack's ascending 64-bit ``keys`` and their marks, a row per group."""
    group = ((keys >> np.uint64(32)) * np.uint64(groups)) >> np.uint64(32)
    used, starts = np.unique(group, return_index=True)
    parts = list(zip(starts, np.append(starts[1:], len(group))))
    columns = [
        pa.array([pack] * len(used), pa.int64()),
        pa.array(used.astype(np.int32)),
        pa.array([keys[i:j].tobytes() for i, j in parts], pa.binary()),
        pa.array([marks[i:j].tobytes() for i, j in parts], pa.binary()),
    ]
    return pa.RecordBatch.from_arrays(columns, ["pack", "part", "keys", "marks"])


def answered(packs: DataFrame, send: Callable, reply: Callable[[pa.Table], pa.Table], name: str) -> DataFrame:
    """``packs`` with the answers to what they ``send`` in the column ``name``."""
    replies = packs.mapInArrow(send, MESSAGE).groupBy("part").applyInArrow(reply, ANSWER)
    answers = replies.groupBy("pack").agg(F.array_sort(F.collect_list(F.struct("part", "states"))).alias(name))
    return packs.join(staged(answers, name), "pack", "left")


def states(batch: pa.RecordBatch, name: str, row: int) -> np.ndarray:
    """The answers in ``name``, one byte for every key sent."""
    return np.frombuffer(b"".join(a["states"] for a in batch.column(name)[row].as_py() or []), np.uint8)
