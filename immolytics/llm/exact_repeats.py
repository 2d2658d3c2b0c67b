"""Exact repeats across documents, removed word by word.

A word goes if it lies in a run of ``WINDOW`` words that also occurs in a
document with a smaller id.  Repeats are found with fixed-block anchors:

1.  Every document is cut into blocks of ``BLOCK`` words.  Any repeat of
    ``WINDOW`` words contains a whole block of the other document, so the
    blocks are the index and every rolling run of ``BLOCK`` words probes it.
2.  Hits are extended: the windows around each hit are compared as a whole,
    and overlapping ones make up the maximal repeats.  Two hashes stand for a
    window, one of its bytes and one of its words; 96 bits keep chance matches
    out of the largest corpora.

Both steps ask the whole corpus about each run of words, which would mean a
shuffled row per word.  Instead documents are packed a few megabytes
together.  A pack sends each different run once, as a few bytes among those
of the same range of hash values, and gets back one bit for it; a run found
in a third of all documents costs no more than any other.  The packs are
written once, bucketed, so the answers come to the texts and no text is ever
shuffled.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immolytics.llm.staging import staged
from immolytics.sources.tables import read_dataset
from immolytics.storage import fresh_dir

WINDOW = 13
# The longest block of which every window holds a whole one, wherever it starts.
BLOCK = (WINDOW + 1) // 2
PACK_BYTES = 2_000_000
# Words whose runs are compared in one group.
GROUP_WORDS = 1_000_000
LAST = np.iinfo(np.int64).max

_FACTOR = 0x5851F42D4C957F2D
_BYTE_VALUES = np.random.default_rng(3).integers(1, 1 << 63, 256, np.uint64)
PACKED = "pack bigint, words bigint, ids array<bigint>, texts array<string>"


def _powers(factor: int, count: int) -> np.ndarray:
    powers = np.full(count, factor, np.uint64)
    powers[0] = 1
    return np.cumprod(powers)


class Distinct:
    """The different values of an array in ascending order, and per value a
    summary of what belongs to its occurrences.  With ``checks``, equal values
    are only the same if their checks are equal too."""

    def __init__(self, values: np.ndarray, checks: np.ndarray | None = None):
        self.order = np.argsort(values, kind="stable") if checks is None else np.lexsort((checks, values))
        ordered = values[self.order]
        new = np.append(True, ordered[1:] != ordered[:-1])[: len(values)]
        if checks is not None:
            checks = checks[self.order]
            new[1:] |= checks[1:] != checks[:-1]
        self.starts = np.flatnonzero(new)
        self.values = ordered[self.starts]
        self.checks = None if checks is None else checks[self.starts]
        self.which = np.empty(len(values), np.int64)
        self.which[self.order] = np.cumsum(new) - 1

    def each(self, summary: np.ufunc, of: np.ndarray) -> np.ndarray:
        return summary.reduceat(of[self.order], self.starts) if len(of) else of


class Pack:
    """The words of some documents in a row, with hashes of runs of words."""

    def __init__(self, ids: list[int | None], texts: list[str | None]):
        self.ids = np.array([LAST if i is None else i for i in ids], np.int64)
        words = [(t or "").encode().split() for t in texts]
        sizes = np.array([len(w) for w in words], np.int64)
        self.bounds = np.concatenate([[0], np.cumsum(sizes)])
        self.doc = np.repeat(np.arange(len(sizes)), sizes)
        self.text = b" ".join(b" ".join(w) for w in words if w)
        codes = np.frombuffer(self.text, np.uint8)
        gaps = np.flatnonzero(codes == 32)
        self.starts = np.concatenate([[0], gaps + 1])[: len(self.doc)]
        self.ends = np.append(gaps, len(codes))[: len(self.doc)]
        sums = _BYTE_VALUES[codes] * _powers(_FACTOR, len(codes) + 1)[:-1]
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(sums)])
        self.inverse = _powers(pow(_FACTOR, -1, 1 << 64), len(codes) + 1)

    def runs(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``size`` words that lies in
        one document."""
        last = np.arange(size - 1, len(self.doc))
        first = last - size + 1
        inside = self.doc[first] == self.doc[last]
        first, last = first[inside], last[inside]
        begin = self.starts[first]
        hashes = (self.sums[self.ends[last]] - self.sums[begin]) * self.inverse[begin]
        hashes ^= hashes >> np.uint64(32)
        return first, hashes * np.uint64(0x9E3779B97F4A7C15)

    def checks(self, first: np.ndarray) -> np.ndarray:
        """A second hash of the windows that start at the words ``first``, made
        of their words one after another."""
        _, words = self.runs(1)
        hashes = np.zeros(len(first), np.uint64)
        for i in range(WINDOW):
            hashes = (hashes ^ words[first + i]) * np.uint64(_FACTOR)
            hashes ^= hashes >> np.uint64(29)
        return (hashes >> np.uint64(32)).astype(np.uint32)

    def blocks(self) -> tuple[np.ndarray, Distinct, np.ndarray]:
        """Runs of a block's length: where they start, the different ones,
        and a 32-bit key of each.  The key's last bits tell whether the run is
        a block of the index and whether several documents have it."""
        first, hashes = self.runs(BLOCK)
        runs = Distinct(hashes)
        indexed = runs.each(np.logical_or, (first - self.bounds[self.doc[first]]) % BLOCK == 0)
        several = runs.each(np.minimum, self.doc[first]) != runs.each(np.maximum, self.doc[first])
        keys = (runs.values.astype(np.uint32) & np.uint32(0xFFFFFFFC)) | (2 * indexed + several).astype(np.uint32)
        return first, runs, keys

    def windows(self, hits: np.ndarray) -> tuple[np.ndarray, Distinct, np.ndarray]:
        """Windows that hold a hit: where they start, the different ones, and
        the smallest document id of each in this pack."""
        at, runs, _ = self.blocks()
        near = np.zeros(len(self.doc) + 1, np.int64)
        near[1:][at[hits[runs.which]]] = 1
        near = np.cumsum(near)
        first, hashes = self.runs(WINDOW)
        hit = near[first + WINDOW - BLOCK + 1] > near[first]
        first = first[hit]
        windows = Distinct(hashes[hit], self.checks(first))
        return first, windows, windows.each(np.minimum, self.ids[self.doc[first]])

    def removed(self, hits: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        """Whether each word goes.  ``earlier`` tells of each window whether
        another pack has it in a document with a smaller id than any here."""
        first, windows, smallest = self.windows(hits)
        repeated = earlier[windows.which] | (smallest[windows.which] < self.ids[self.doc[first]])
        change = np.zeros(len(self.doc) + 1, np.int64)
        change[first[repeated]] += 1
        change[first[repeated] + WINDOW] -= 1
        return np.cumsum(change)[:-1] > 0


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number, ids, texts, size = TaskContext.get().partitionId() << 32, [], [], 0

    def packed() -> pa.RecordBatch:
        words = sum(len((t or "").split()) for t in texts)
        columns = [pa.array([number]), pa.array([words]), pa.array([ids], pa.list_(pa.int64())), pa.array([texts], pa.list_(pa.string()))]
        return pa.RecordBatch.from_arrays(columns, ["pack", "words", "ids", "texts"])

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


def _packs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Pack, list[np.ndarray]]]:
    """Number and contents of each pack, with the answers it got so far."""
    for batch in batches:
        for row in range(batch.num_rows):
            value = lambda name: batch.column(name)[row].as_py()
            answers = [
                np.concatenate([np.unpackbits(np.frombuffer(a["bits"], np.uint8), count=a["size"]) for a in value(name) or []] or [np.zeros(0, np.uint8)]) > 0
                for name in batch.schema.names
                if name.startswith("answers")
            ]
            yield value("pack"), Pack(value("ids"), value("texts")), answers


def _sender(groups: int):
    """Sends each pack's block runs or, once these are answered, its windows."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, pack, answers in _packs(batches):
            _, runs, extra = pack.windows(answers[0]) if answers else pack.blocks()
            group = ((runs.values >> np.uint64(32)) * np.uint64(groups)) >> np.uint64(32)
            used, starts = np.unique(group, return_index=True)
            parts = list(zip(starts, np.append(starts[1:], len(group))))
            columns = [
                pa.array([number] * len(used), pa.int64()),
                pa.array(used.astype(np.int32)),
                pa.array([runs.values[i:j].tobytes() if answers else b"" for i, j in parts], pa.binary()),
                pa.array([runs.checks[i:j].tobytes() if answers else b"" for i, j in parts], pa.binary()),
                pa.array([extra[i:j].tobytes() for i, j in parts], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["pack", "part", "hashes", "checks", "extra"])

    return send


def _reply(table: pa.Table) -> pa.Table:
    """One bit for every run in one range of hash values."""
    hashes, checks, extra = (b"".join(table.column(c).to_pylist()) for c in ("hashes", "checks", "extra"))
    if hashes:  # windows: does a smaller document have it?
        runs, ids = Distinct(np.frombuffer(hashes, np.uint64), np.frombuffer(checks, np.uint32)), np.frombuffer(extra, np.int64)
        bits, width = runs.each(np.minimum, ids)[runs.which] < ids, 8
    else:  # block runs: in the index, and in more than one document?
        keys = np.frombuffer(extra, np.uint32)
        runs = Distinct(keys >> np.uint32(2))
        shared = (runs.each(np.add, np.ones(len(keys), np.int64)) > 1) | runs.each(np.logical_or, (keys & 1) > 0)
        bits, width = (shared & runs.each(np.logical_or, (keys & 2) > 0))[runs.which], 4
    sizes = np.array([len(e) // width for e in table.column("extra").to_pylist()])
    ends = np.cumsum(sizes)
    packed = [np.packbits(bits[end - size : end]).tobytes() for size, end in zip(sizes, ends)]
    columns = [table.column("pack"), table.column("part"), pa.array(sizes, pa.int32()), pa.array(packed, pa.binary())]
    return pa.table(columns, ["pack", "part", "size", "bits"])


def _answered(packs: DataFrame, groups: int, name: str) -> DataFrame:
    """``packs`` with the answers to what they send in the column ``name``."""
    sent = packs.mapInArrow(_sender(groups), "pack bigint, part int, hashes binary, checks binary, extra binary")
    replies = sent.groupBy("part").applyInArrow(_reply, "pack bigint, part int, size int, bits binary")
    answers = replies.groupBy("pack").agg(F.array_sort(F.collect_list(F.struct("part", "size", "bits"))).alias(name))
    return packs.join(staged(answers, name), "pack", "left")


def _finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, pack, (hits, earlier) in _packs(batches):
        gone = pack.removed(hits, earlier)
        ids, rows = np.where(pack.ids == LAST, None, pack.ids), []
        for i, (begin, end) in enumerate(zip(pack.bounds, pack.bounds[1:])):
            own, lost = gone[begin:end], int(gone[begin:end].sum())
            if lost == 0 and end > begin:
                kept = pack.text[pack.starts[begin] : pack.ends[end - 1]]
            else:
                kept = b" ".join([pack.text[pack.starts[w] : pack.ends[w]] for w in (begin + np.flatnonzero(~own)).tolist()])
            rows.append({"doc_id": ids[i], "n_words": int(end - begin), "n_removed": lost, "kept": kept.decode()})
        yield pa.RecordBatch.from_pylist(rows, _FINISHED)


_FINISHED = pa.schema({"doc_id": pa.int64(), "n_words": pa.int64(), "n_removed": pa.int64(), "kept": pa.string()})


def without_repeats(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_words, n_removed, kept) for every document: its words, how
    many of them repeat a document with a smaller id, and the others joined by
    single spaces.

    Words are separated by ASCII white space.  Null and empty texts have no
    words; a null id counts as larger than all others; rows with the same id
    don't affect each other.
    """
    spark = documents.sparkSession
    table = f"packs_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    packed = documents.select(F.col(f"`{key}`").cast("bigint"), F.col(f"`{text}`")).mapInArrow(_pack, PACKED)
    packed.write.bucketBy(buckets, "pack").option("path", fresh_dir(spark, "llm-packs")).saveAsTable(table)
    packs = spark.table(table)
    # The plan keeps the files and their buckets; only the catalogue forgets the name.
    spark.sql(f"DROP TABLE {table}")
    words = packs.agg(F.sum("words")).first()[0] or 0
    groups = 1 + words // GROUP_WORDS
    answered = _answered(_answered(packs, groups, "answers_blocks"), groups, "answers_windows")
    return answered.mapInArrow(_finish, "doc_id bigint, n_words bigint, n_removed bigint, kept string")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's words, how many of them repeat an earlier document,
    and a digest of the others."""
    kept = without_repeats(read_dataset(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
