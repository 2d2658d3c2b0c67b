"""Long repeats of bytes, found with a logarithmic family of suffix arrays.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts
anywhere else, in the same document or another.  Every copy goes, the first too.

Sorting all suffixes of a corpus would move each text many times over.  Here a
suffix array is sparse: of every ``LENGTH`` bytes it keeps the suffix whose
first ``HEAD`` bytes have the lowest hash.  Equal strings keep the same suffix,
so whatever repeats meets at one.  Suffixes are sorted by that hash instead of
the alphabet: long matches are neighbours all the same, and no range of values
is crowded because many texts begin alike.

Each range of values has its own family.  A new batch of suffixes becomes a
small array.  As soon as there are two arrays of about the same size they are
merged, and what both hold is a match.  So every batch meets all earlier ones,
while a suffix is only moved as often as its array can double.

Suffixes are asked about twice:

1.  A suffix stands for the run of strings that keep it, its context.  If it
    occurs once, none of them repeats; if it always has the same context, all do.
2.  Where contexts differ, at the edges of repeats, each of their strings is
    looked up by itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immolytics.llm.packs import answered, messages, packed, states
from immolytics.sources.tables import read_dataset

LENGTH = 200
HEAD = LENGTH // 2
# Bytes of text whose suffixes are compared in one family.
GROUP_BYTES = 32_000_000
# Suffixes that make a batch.
BATCH = 1 << 16
# Starts that are hashed at once; their places fit the lower bits of a hash.
SLICE_BITS = 20
SLICE = (1 << SLICE_BITS) - LENGTH

ALONE, REPEATED, MIXED = 0, 1, 2

_FACTOR = 0x5851F42D4C957F2D
_CHECK_FACTOR = 0x915F77F5
_RANDOM = np.random.default_rng(13)
_BYTES = _RANDOM.integers(1, 1 << 63, 256, np.uint64)
_CHECK_BYTES = _RANDOM.integers(1, 1 << 31, 256, np.uint32)


def _powers(factor: int, kind: type) -> np.ndarray:
    powers = np.full((1 << SLICE_BITS) + 1, factor, kind)
    powers[0] = 1
    return np.cumprod(powers, dtype=kind)


_POWERS, _INVERSE = _powers(_FACTOR, np.uint64), _powers(pow(_FACTOR, -1, 1 << 64), np.uint64)
_CHECK_POWERS, _CHECK_INVERSE = _powers(_CHECK_FACTOR, np.uint32), _powers(pow(_CHECK_FACTOR, -1, 1 << 32), np.uint32)


class Suffixes:
    """Different keys in ascending order with a 32-bit mark each: 31 bits that
    identify what the key stands for, zero if that differs, and a last bit for
    keys that occurred more than once."""

    def __init__(self, keys: np.ndarray, marks: np.ndarray):
        order = np.argsort(keys, kind="stable")
        keys, marks = keys[order], marks[order]
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
        self.keys, self.marks = keys[starts], marks[starts]
        if len(starts) < len(keys):
            same = np.minimum.reduceat(marks | 1, starts) == np.maximum.reduceat(marks | 1, starts)
            several = np.diff(np.append(starts, len(keys))) > 1
            self.marks = np.where(same, self.marks, 0) | several.astype(np.uint32)

    def states(self, keys: np.ndarray) -> np.ndarray:
        """Of each known key, whether it is alone, repeated or mixed."""
        marks = self.marks[np.searchsorted(self.keys, keys)]
        return np.where(marks & 1 == 0, ALONE, np.where(marks > 1, REPEATED, MIXED)).astype(np.uint8)


class Family:
    """Suffix arrays of geometrically growing size."""

    def __init__(self):
        self.levels: list[Suffixes] = []

    def add(self, batch: Suffixes) -> None:
        self.levels.append(batch)
        while len(self.levels) > 1 and len(self.levels[-2].keys) < 2 * len(self.levels[-1].keys):
            self._merge()

    def _merge(self) -> None:
        small, large = self.levels.pop(), self.levels.pop()
        self.levels.append(Suffixes(np.append(large.keys, small.keys), np.append(large.marks, small.marks)))

    def merged(self) -> Suffixes:
        while len(self.levels) > 1:
            self._merge()
        return self.levels[0]


class Slice:
    """Hashes of all strings that start in one part of a pack."""

    def __init__(self, codes: np.ndarray):
        size = len(codes)
        self.sums, self.checks = np.zeros(size + 1, np.uint64), np.zeros(size + 1, np.uint32)
        np.cumsum(_BYTES[codes] * _POWERS[:size], out=self.sums[1:])
        np.cumsum(_CHECK_BYTES[codes] * _CHECK_POWERS[:size], out=self.checks[1:], dtype=np.uint32)

    def keys(self, begin, end) -> np.ndarray:
        """64-bit hashes of the bytes from ``begin`` to ``end``, which are
        slices or arrays of places."""
        hashes = (self.sums[end] - self.sums[begin]) * _INVERSE[begin]
        hashes ^= hashes >> np.uint64(32)
        return hashes * np.uint64(0x9E3779B97F4A7C15)

    def marks(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Independent 31-bit hashes of the same, never zero."""
        hashes = (self.checks[end] - self.checks[begin]) * _CHECK_INVERSE[begin]
        hashes ^= hashes >> np.uint32(15)
        return (hashes * np.uint32(0x9E3779B1) & np.uint32(0xFFFFFFFE)) | np.uint32(2)

    def contexts(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Suffixes that are kept: their places, and the first and last start
        of the strings that keep each.  ``inside`` tells which starts count."""
        heads = self.keys(slice(0, len(self.sums) - HEAD), slice(HEAD, None))
        places = np.uint64((1 << SLICE_BITS) - 1)
        lowest = (heads & ~places) | np.arange(len(heads), dtype=np.uint64)
        width, span = LENGTH - HEAD + 1, 1
        while 2 * span <= width:
            lowest, span = np.minimum(lowest[:-span], lowest[span:]), 2 * span
        lowest = np.minimum(lowest[: len(lowest) - width + span], lowest[width - span :])
        starts = np.flatnonzero(inside)
        kept = (lowest[starts] & places).astype(np.int64)
        new = np.append(True, (kept[1:] != kept[:-1]) | (starts[1:] != starts[:-1] + 1))[: len(starts)]
        first = np.flatnonzero(new)
        return kept[first], starts[first], starts[np.append(first[1:], len(starts)) - 1] if len(first) else first


def _ranges(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """All whole numbers from each first to its last."""
    sizes = last - first + 1
    return np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class Pack:
    """The bytes of some texts in a row."""

    def __init__(self, texts: list[str | None]):
        texts = [(t or "").encode() for t in texts]
        self.codes = np.frombuffer(b"".join(texts), np.uint8)
        self.bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts], dtype=np.int64)])
        self.inside = np.ones(len(self.codes), bool)
        for begin, end in zip(self.bounds, self.bounds[1:]):
            self.inside[max(begin, end - LENGTH + 1) : end] = False

    def slices(self) -> Iterator[tuple[int, Slice, tuple]]:
        for at in range(0, len(self.codes), SLICE):
            inside = self.inside[at : at + SLICE]
            if inside.any():
                part = Slice(self.codes[at : at + SLICE + LENGTH - 1])
                yield at, part, part.contexts(inside)

    def heads(self) -> tuple[Suffixes, list[np.ndarray]]:
        """The suffixes, and the keys of all contexts in order."""
        keys, marks = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint32)]
        for _, part, (kept, first, last) in self.slices():
            keys.append(part.keys(kept, kept + HEAD))
            # A context is told by its bytes and by where the suffix lies in it.
            marks.append(part.marks(first, last + LENGTH) ^ ((kept - first) << 1).astype(np.uint32) | np.uint32(2))
        return Suffixes(np.concatenate(keys), np.concatenate(marks)), keys[1:]

    def edges(self, known: np.ndarray) -> tuple[Suffixes, list[np.ndarray], list[np.ndarray], list[np.ndarray]]:
        """The strings in mixed contexts with the keys and starts of all in
        order; and the bytes of repeated contexts, as changes from one to the
        next.  ``known`` has the states of the suffixes."""
        suffixes, contexts = self.heads()
        keys, marks, starts, change = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint32)], [], np.zeros(len(self.codes) + 1, np.int32)
        for (at, part, (_, first, last)), own in zip(self.slices(), contexts):
            state = known[np.searchsorted(suffixes.keys, own)]
            np.add.at(change, at + first[state == REPEATED], 1)
            np.add.at(change, at + last[state == REPEATED] + LENGTH, -1)
            begin = _ranges(first[state == MIXED], last[state == MIXED])
            keys.append(part.keys(begin, begin + LENGTH))
            marks.append(part.marks(begin, begin + LENGTH))
            starts.append(at + begin)
        return Suffixes(np.concatenate(keys), np.concatenate(marks)), keys[1:], starts, change

    def removed(self, known: np.ndarray, strings: np.ndarray) -> np.ndarray:
        """Whether each byte goes, from the states of suffixes and strings."""
        suffixes, keys, starts, change = self.edges(known)
        for own, begin in zip(keys, starts):
            begin = begin[strings[np.searchsorted(suffixes.keys, own)] == REPEATED]
            np.add.at(change, begin, 1)
            np.add.at(change, begin + LENGTH, -1)
        return np.cumsum(change, dtype=np.int32)[:-1] > 0


def _reply(table: pa.Table) -> pa.Table:
    """What a range of values knows about every suffix sent to it."""
    sent = [np.frombuffer(k, np.uint64) for k in table.column("keys").to_pylist()]
    marks = [np.frombuffer(m, np.uint32) for m in table.column("marks").to_pylist()]
    family, begin, size = Family(), 0, 0
    for end, keys in enumerate(sent, 1):
        size += len(keys)
        if size >= BATCH or end == len(sent):
            family.add(Suffixes(np.concatenate(sent[begin:end]), np.concatenate(marks[begin:end])))
            begin, size = end, 0
    known = family.merged()
    answers = pa.array([known.states(keys).tobytes() for keys in sent], pa.binary())
    return pa.table([table.column("pack"), table.column("part"), answers], ["pack", "part", "states"])


def _sender(groups: int):
    """Sends the suffixes of each pack or, once these are known, the strings
    at the edges of repeats."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                pack = Pack(batch.column("texts")[row].as_py())
                asked = pack.edges(states(batch, "heads", row))[0] if "heads" in batch.schema.names else pack.heads()[0]
                yield messages(batch.column("pack")[row].as_py(), asked.keys, asked.marks, groups)

    return send


_KEPT = pa.schema({"doc_id": pa.int64(), "n_bytes": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64(), "kept": pa.binary()})


def _finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            pack = Pack(batch.column("texts")[row].as_py())
            gone, rows = pack.removed(states(batch, "heads", row), states(batch, "strings", row)), []
            for key, begin, end in zip(batch.column("ids")[row].as_py(), pack.bounds, pack.bounds[1:]):
                own = gone[begin:end]
                spans = int((own[1:] & ~own[:-1]).sum() + own[:1].sum())
                rows.append({"doc_id": key, "n_bytes": int(end - begin), "n_removed": int(own.sum()), "n_spans": spans, "kept": pack.codes[begin:end][~own].tobytes()})
            yield pa.RecordBatch.from_pylist(rows, _KEPT)


def without_long_repeats(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for every document: the
    bytes of its text in UTF-8, how many of them lie in long repeats and in how
    many pieces, and the others, which may cut a character in two.

    Null and empty texts have no bytes.  Rows count as different texts even if
    they have the same key or none, so each of two equal long rows goes whole.
    """
    packs = packed(documents, key, text)
    size = packs.select(F.sum(F.aggregate("texts", F.lit(0).cast("bigint"), lambda n, t: n + F.coalesce(F.octet_length(t), F.lit(0))))).first()[0]
    groups = 1 + (size or 0) // GROUP_BYTES
    known = answered(packs, _sender(groups), _reply, "heads")
    return answered(known, _sender(groups), _reply, "strings").mapInArrow(_finish, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def document_long_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's bytes, how many of them lie in repeats of at least
    ``LENGTH`` bytes, and a digest of the others."""
    kept = without_long_repeats(read_dataset(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
