"""Hard negatives for contrastive training, by angular triangle filtering.

For an anchor and one of its positives (the closest vectors with its label),
the useful negatives have another label and score somewhat less than the
positive: close enough to teach, not so close that they are likely mislabelled.

Vectors are stored in windows, sorted by angle to the nearest of some reference
directions.  A window keeps the least and greatest angle of its vectors to every
reference, and their least and greatest norm.  As angles obey the triangle
inequality, these and an anchor's own angles to the references limit the cosine
between the anchor and anything in the window; times the norms that limits the
score.  Only windows whose limits, widened by more than any rounding error,
reach into the scores that an anchor still looks for are scored, exactly, in
whole numbers.

Anchors are taken in blocks of fixed size.  Every block goes to all tasks, each
keeps the best rows that it sees, and Spark merges them.  The best scores within
the block itself are known beforehand; no task returns anything below them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from immolytics.llm.staging import staged
from immolytics.llm.whitening import complete
from immolytics.sources.tables import read_dataset

POSITIVES = 5
NEGATIVES = 10
# Per cent of the positive's score that a negative may have.
LOWEST, HIGHEST = 30, 90
REFERENCES = 32
WINDOW = 512
BLOCK = 4096
# Queries scored at once.
CHUNK = 2048
# More than the rounding error of an angle (radians).
SLACK = 1e-6
LAST = np.iinfo(np.int64).max
STEPS = 256

WINDOWS = "ids array<bigint>, labels array<bigint>, vectors array<bigint>, nearest array<double>, farthest array<double>, norms array<double>"
FOUND = "query bigint, key bigint, score bigint"
RESULT = {"anchor_id": "bigint", "positive_id": "bigint", "rank": "int", "negative_id": "bigint", "positive_score": "bigint", "negative_score": "bigint"}


def _angles(vectors: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Angle of every vector to every reference; a right one for zero."""
    lengths = np.linalg.norm(vectors, axis=1)[:, None] * np.linalg.norm(references, axis=1)
    cosines = np.divide(vectors @ references.T, lengths, out=np.zeros(lengths.shape), where=lengths > 0)
    return np.arccos(np.clip(cosines, -1, 1))


@dataclass(frozen=True)
class Stored:
    """Some vectors in order of their keys, with their limits."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    nearest: np.ndarray
    farthest: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, references: np.ndarray) -> Stored:
        order = np.argsort(ids, kind="stable")
        norms, angles = np.linalg.norm(vectors, axis=1), _angles(vectors, references)
        limits = np.array([norms.min(), norms.max()])
        return cls(ids[order], labels[order], vectors[order], angles.min(axis=0), angles.max(axis=0), limits)


@dataclass(frozen=True)
class Queries:
    """What is looked for: vectors of the same label (``same``) or of another,
    with a score from ``low`` to ``high``.  ``vector`` tells which of the
    block's ``anchors`` a query belongs to."""

    anchors: Stored
    angles: np.ndarray
    vector: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same: bool
    wanted: int

    def limits(self, window: Stored) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest score that each anchor may have in ``window``."""
        apart = np.maximum(self.angles - window.farthest, window.nearest - self.angles).max(axis=1)
        within = (self.angles + window.farthest).min(axis=1)
        most = np.cos(np.clip(apart - SLACK, 0, np.pi))[:, None] * window.norms
        least = np.cos(np.clip(within + SLACK, 0, np.pi))[:, None] * window.norms
        own = np.linalg.norm(self.anchors.vectors, axis=1)
        slack = 1 + own * window.norms[1] * 1e-9
        return own * least.min(axis=1) - slack, own * most.max(axis=1) + slack

    def best(self, windows: Iterable[Stored]) -> tuple[np.ndarray, np.ndarray]:
        """Scores and keys of the best ``wanted`` vectors of each query, best
        first, equal scores by key; unused places have the key ``LAST``."""
        scores = np.full((len(self.vector), self.wanted), -np.inf)
        keys = np.full(scores.shape, LAST)
        for window in windows:
            least, most = self.limits(window)
            reach = np.maximum(self.low, scores[:, -1])
            near = np.flatnonzero((most[self.vector] >= reach) & (least[self.vector] <= self.high))
            for some in np.array_split(near, -(-len(near) // CHUNK)) if len(near) else []:
                got, who = self._scored(some, window)
                got, who = np.hstack([scores[some], got]), np.hstack([keys[some], who])
                order = np.lexsort((who, -got), axis=1)[:, : self.wanted]
                scores[some], keys[some] = np.take_along_axis(got, order, 1), np.take_along_axis(who, order, 1)
        return scores, keys

    def _scored(self, some: np.ndarray, window: Stored) -> tuple[np.ndarray, np.ndarray]:
        anchor, size = self.vector[some], len(window.ids)
        used, which = np.unique(anchor, return_inverse=True)
        scores = (self.anchors.vectors[used] @ window.vectors.T)[which]
        fits = (self.anchors.labels[anchor][:, None] == window.labels) == self.same
        fits &= self.anchors.ids[anchor][:, None] != window.ids
        fits &= (scores >= self.low[some][:, None]) & (scores <= self.high[some][:, None])
        # Keys ascend within a window, so a place breaks ties.
        ranked = np.where(fits, scores * size - np.arange(size), -np.inf)
        top = np.argpartition(-ranked, min(self.wanted, size) - 1, axis=1)[:, : self.wanted]
        found = np.take_along_axis(fits, top, 1)
        return np.where(found, np.take_along_axis(scores, top, 1), -np.inf), np.where(found, window.ids[top], LAST)

    def floored(self) -> Queries:
        """The same queries without what the block itself surpasses."""
        parts = range(0, len(self.anchors.ids), WINDOW)
        own = self.anchors
        pieces = (replace(own, ids=own.ids[i : i + WINDOW], labels=own.labels[i : i + WINDOW], vectors=own.vectors[i : i + WINDOW]) for i in parts)
        return replace(self, low=np.maximum(self.low, self.best(pieces)[0][:, -1]))


def _column(batch: pa.RecordBatch, name: str, row: int) -> np.ndarray:
    return batch.column(name)[row].values.to_numpy(zero_copy_only=False)


def _windows(references: np.ndarray):
    """Cuts sorted rows into windows."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, WINDOW) for i in range(0, batch.num_rows, WINDOW)):
                vectors = np.asarray(part.column("vector").flatten()).reshape(part.num_rows, -1)
                stored = Stored.of(part.column("key").to_numpy(), part.column("label").to_numpy(), vectors, references)
                values = [stored.ids, stored.labels, stored.vectors.ravel(), stored.nearest, stored.farthest, stored.norms]
                names = ["ids", "labels", "vectors", "nearest", "farthest", "norms"]
                yield pa.RecordBatch.from_arrays([pa.array([v]) for v in values], names)

    return cut


def _searched(windows: DataFrame, queries: Queries) -> DataFrame:
    """The best rows of every query with their ``rank``."""

    def stored(batches: Iterator[pa.RecordBatch]) -> Iterator[Stored]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, labels, vectors, *limits = (_column(batch, name, row) for name in batch.schema.names)
                yield Stored(ids, labels, vectors.reshape(len(ids), -1).astype(float), *limits)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores, keys = queries.best(stored(batches))
        query, place = np.nonzero(keys != LAST)
        columns = [pa.array(query), pa.array(keys[query, place]), pa.array(scores[query, place].astype(np.int64))]
        yield pa.RecordBatch.from_arrays(columns, ["query", "key", "score"])

    order = Window.partitionBy("query").orderBy(F.desc("score"), "key")
    ranked = windows.mapInArrow(search, FOUND).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= queries.wanted)


def _block(windows: DataFrame, rows: list, references: np.ndarray) -> DataFrame | None:
    """The negatives of one block of anchors."""
    spark = windows.sparkSession
    ids, labels, vectors = (np.array([r[i] for r in rows]) for i in range(3))
    anchors = Stored.of(ids, labels, vectors.astype(float), references)
    angles, each = _angles(anchors.vectors, references), np.arange(len(rows))
    free = np.full(len(rows), np.inf)
    positives = _searched(windows, Queries(anchors, angles, each, -free, free, True, POSITIVES).floored()).collect()
    # A negative's score lies between two shares of the positive's, so that must not be negative.
    positives = sorted((r.query, r["rank"], r.key, r.score) for r in positives if r.score >= 0)
    if not positives:
        return None
    anchor, _, positive, score = (np.array(c, np.int64) for c in zip(*positives))
    low, high = -(-LOWEST * score // 100), HIGHEST * score // 100
    found = _searched(windows, Queries(anchors, angles, anchor, low.astype(float), high.astype(float), False, NEGATIVES).floored())
    asked = {"query": np.arange(len(anchor)), "anchor_id": anchors.ids[anchor], "positive_id": positive, "positive_score": score}
    # At most POSITIVES rows for each anchor of the block.
    named = F.broadcast(spark.createDataFrame(pa.table(asked)))
    return found.withColumnsRenamed({"key": "negative_id", "score": "negative_score"}).join(named, "query").select(*RESULT)


def mined(rows: DataFrame, key: str, label: Column, vector: Column, anchors: Column) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score): for every row that satisfies ``anchors`` and each of its
    ``POSITIVES`` best rows of the same label, the ``NEGATIVES`` best rows of
    another label that score ``LOWEST`` to ``HIGHEST`` per cent of the positive.

    Scores are inner products of ``vector``, equally long arrays of whole
    numbers, and must stay below 2^43.  Equal scores go by smaller key.  Rows
    with a null key, label or vector, or a null in it, take no part.  A row is
    no match for an anchor with the same key; of anchors with the same key one
    counts.  An empty table gives an empty result.
    """
    spark = rows.sparkSession
    whole = F.forall("vector", lambda c: c.isNotNull()) & (F.size("vector") > 0)
    known = rows.select(F.col(f"`{key}`").cast("bigint").alias("key"), label.cast("bigint").alias("label"), vector.alias("vector"), anchors.alias("anchor"))
    known = known.where(F.col("key").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull()).where(whole)
    # Any rows do as references; the hash picks the same ones each time.
    references = np.array([r.vector for r in known.orderBy(F.xxhash64("key"), "key", "vector").limit(REFERENCES).collect()], float)
    empty = spark.createDataFrame([], ", ".join(f"{name} {kind}" for name, kind in RESULT.items()))
    if not len(references):
        return empty

    def nearest(vectors: pa.Array) -> pa.Array:
        angles = _angles(np.asarray(vectors.flatten(), float).reshape(len(vectors), -1), references)
        return pa.array(angles.argmin(axis=1) * 4.0 + angles.min(axis=1))

    near = F.arrow_udf(nearest, "double")("vector")
    ordered = known.withColumn("near", near).repartitionByRange("near", "key").sortWithinPartitions("near", "key")
    windows = staged(ordered.select("key", "label", "vector").mapInArrow(_windows(references), WINDOWS), "vector-windows")

    asked = known.where("anchor").groupBy("key").agg(F.min(F.struct("label", "vector")).alias("row"))
    asked = staged(asked.select("key", "row.*"), "anchors")
    blocks = -(-asked.count() // BLOCK)
    number = F.pmod(F.xxhash64("key"), F.lit(max(blocks, 1)))
    found = [_block(windows, asked.where(number == i).collect(), references) for i in range(blocks)]
    found = [staged(f, "negatives") if blocks > 1 else f for f in found if f is not None]
    return reduce(DataFrame.unionByName, found, empty)


def embedding_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding, counted in steps of 1/256.

    Every seventh embedding gets the next label, so that mining shows how it
    deals with wrong labels.
    """
    rows = read_dataset(spark, data_dir, "embeddings").where(complete(F.col("embedding")))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    steps = F.transform("embedding", lambda c: F.floor(STEPS * c.cast("double")).cast("bigint"))
    return mined(rows, "vec_id", label, steps, F.col("vec_id") % 100 == 0)
