"""Benchmark passages in training documents, found by winnowing.

A passage is a window of ``WINDOW`` consecutive words of a benchmark item,
or the whole item if that is shorter.  Of all short word sequences (grams)
within a window, the one with the smallest hash is its fingerprint; equal
windows have equal fingerprints, so every shared window is found although
only about one gram in five is looked up.

Fingerprints of both sides are joined in two steps.  Those of the benchmark
set the bits of a filter of fixed size, so a document's task knows which of its
own can't match and sends nothing for them.  The others are extended to the
windows around them, and these are joined with the benchmark's passages word by
word.  Neither the benchmark nor a document passes through any one process as a
whole, and a larger benchmark needs no further pass.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from immolytics.llm.filters import bit_filter
from immolytics.llm.staging import staged
from immolytics.operators.columns import unused
from immolytics.operators.sizing import maybe_broadcast
from immolytics.sources.tables import read_dataset

WINDOW = 13
GRAM = 5
# Contaminated from one hit word in this many.
SHARE = 20
# The filter's size as a power of two.
FILTER_BITS = 24
# Texts with hits that are sent to all documents; with more, both are shuffled.
FEW_TEXTS = 20_000

# Lower-cases A-Z and blanks ASCII characters that belong to no word.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_FACTOR = 0x5851F42D4C957F2D


def words_of(text: str | None) -> list[bytes]:
    """Runs of digits, letters and non-ASCII characters, A-Z lower-cased."""
    return (text or "").encode().translate(_WORD_BYTES).split()


class Text:
    """The words of a text, joined by spaces, with hashes of their sequences."""

    def __init__(self, text: str | None):
        words = words_of(text)
        self.count, self.joined = len(words), b" ".join(words)
        codes = np.frombuffer(self.joined, np.uint8)
        gaps = np.flatnonzero(codes == 32)
        self.starts, self.ends = np.append(0, gaps + 1), np.append(gaps, len(codes))
        powers, self.inverse = (np.cumprod(np.full(len(codes) + 1, f, np.uint64)) for f in (_FACTOR, pow(_FACTOR, -1, 1 << 64)))
        self.sums = np.append(np.uint64(0), np.cumsum((codes + np.uint64(1)) * powers[:-1]))

    def winnow(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and filter bits of the grams that are the smallest (the last
        of equals) in some window of ``size`` words."""
        gram = min(GRAM, size)
        first = np.arange(self.count - gram + 1)
        begin, end = self.starts[first], self.ends[first + gram - 1]
        hashes = (self.sums[end] - self.sums[begin]) * self.inverse[begin]
        hashes = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        span = size - gram + 1
        views = np.lib.stride_tricks.sliding_window_view(hashes, span)[:, ::-1]
        chosen = np.unique(np.arange(len(views)) + span - 1 - views.argmin(axis=1))
        return chosen, hashes[chosen] >> np.uint64(64 - FILTER_BITS)

    def window(self, start: int, size: int) -> bytes:
        return self.joined[self.starts[start] : self.ends[start + size - 1]]

    def candidates(self, known: np.ndarray, sizes: list[int]) -> dict[int, list[int]]:
        """Starts of the windows of each size around the grams that ``known``
        lets pass."""
        found = {}
        for size in sizes:
            if self.count >= size:
                places, own = self.winnow(size)
                places, reach = places[known[own]], size - min(GRAM, size)
                around = (places[:, None] - np.arange(reach + 1)).ravel()
                found[size] = np.unique(around[(around >= 0) & (around <= self.count - size)]).tolist()
        return found


def _passages(benchmark: DataFrame, item: str, text: str) -> DataFrame:
    """(item, size, passage, place): every passage and, for some of them, the
    filter bit of a fingerprint."""
    kind = "array<struct<size: int, passage: string, place: bigint>>"
    arrow = pa.list_(pa.struct({"size": pa.int32(), "passage": pa.string(), "place": pa.int64()}))

    def cut(texts: pa.Array) -> pa.Array:
        found = []
        for own in map(Text, texts.to_pylist()):
            size = min(WINDOW, own.count)
            places = own.winnow(size)[1].tolist() if size else []
            windows = range(own.count - size + 1) if size else []
            # There are never more fingerprints than windows.
            found.append([{"size": size, "passage": own.window(i, size).decode(), "place": places[i] if i < len(places) else None} for i in windows])
        return pa.array(found, arrow)

    items = benchmark.select(F.col(f"`{item}`").cast("string").alias("item"), F.col(f"`{text}`").alias("text"))
    return items.select("item", F.inline(F.arrow_udf(cut, kind).asNondeterministic()("text")))


def _text_key(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)


def _hits(documents: DataFrame, benchmark: DataFrame, text: str, item: str, item_text: str) -> DataFrame:
    """(key, hit, items) of every different text with a passage."""
    passages = staged(_passages(benchmark, item, item_text), "passages")
    sizes = sorted(r["size"] for r in passages.select("size").distinct().collect())
    known = documents.sparkSession.sparkContext.broadcast(bit_filter(passages.select("place").where("place is not null"), FILTER_BITS))
    kind = "array<struct<start: int, size: int, passage: string>>"
    arrow = pa.list_(pa.struct({"start": pa.int32(), "size": pa.int32(), "passage": pa.string()}))

    def search(texts: pa.Array) -> pa.Array:
        found = []
        for own in map(Text, texts.to_pylist()):
            windows = own.candidates(known.value, sizes).items()
            found.append([{"start": s, "size": size, "passage": own.window(s, size).decode()} for size, starts in windows for s in starts])
        return pa.array(found, arrow)

    column = F.col(f"`{text}`")
    near = documents.select(_text_key(column).alias("key"), F.inline(F.arrow_udf(search, kind).asNondeterministic()(column)))
    found = near.distinct().join(passages.select("passage", "item").distinct(), "passage")
    spans = F.collect_set(F.struct("start", "size"))
    covered = F.flatten(F.transform(spans, lambda s: F.sequence(s["start"], s["start"] + s["size"] - 1)))
    return found.groupBy("key").agg(F.array_sort(F.array_distinct(covered)).alias("hit"), F.array_sort(F.collect_set("item")).alias("items"))


def with_passages(
    documents: DataFrame, benchmark: DataFrame, text: str = "text", name: str = "passages", item: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """``documents`` with a struct column ``name``: ``n_words``, the sorted
    positions of the words inside any benchmark passage (``hit``) and the
    sorted ids of the items they come from (``items``).

    Null and empty texts have no words and no hits; items without words hit
    nothing; an item without an id marks words but is not named; repeated
    items count once per id.  All other columns stay.  ``documents`` are read
    twice, so they should be stored.
    """
    key, hit, items = unused([*documents.columns, name], "_key", "_hit", "_items")
    found = staged(_hits(documents, benchmark, text, item, item_text), "hits").toDF(key, hit, items)
    column = F.col(f"`{text}`")
    joined = documents.withColumn(key, _text_key(column)).join(maybe_broadcast(found, FEW_TEXTS), key, "left")
    result = F.struct(
        F.coalesce(F.regexp_count(column, F.lit(_WORD)), F.lit(0)).cast("bigint").alias("n_words"),
        F.coalesce(hit, F.array().cast("array<int>")).alias("hit"),
        F.coalesce(items, F.array().cast("array<string>")).alias("items"),
    )
    columns = [F.col(f"`{c}`") for c in documents.columns if c != name]
    return joined.select(*columns, result.alias(name))


def contaminated(passages: str = "passages") -> Column:
    """Whether at least one word in ``SHARE`` lies in a benchmark passage."""
    hits = F.size(f"{passages}.hit")
    return (hits > 0) & (SHARE * hits >= F.col(f"{passages}.n_words"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its hit words, a digest of the items it repeats
    and whether it counts as contaminated."""
    documents = read_dataset(spark, data_dir, "documents").select("doc_id", "text")
    found = with_passages(documents, read_dataset(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "passages.n_words",
        F.size("passages.hit").cast("bigint").alias("n_hit"),
        F.size("passages.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("passages.items", ","), 256).alias("items_sha256"),
        contaminated().alias("contaminated"),
    )
