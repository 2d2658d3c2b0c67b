"""Which pages to take, judged by their address alone.

Explicit rules come first.  For the other addresses, names that were written
together are split into words ("cheappills" into "cheap" and "pills") by the
most probable segmentation under word frequencies, and multinomial naive
Bayes scores the words of host and path.

The frequencies are those of words that stand alone in some address: parts of
paths and of names with hyphens.  Naive Bayes learns
from addresses that contain a seed word of an unwanted topic, so it also
learns the words that keep them company.
"""

from __future__ import annotations

from functools import reduce
from math import inf, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from immolytics.llm.filters import bit_filter
from immolytics.llm.staging import staged
from immolytics.operators.columns import unused
from immolytics.sources.tables import read_dataset

# Host and path of a rule, and what it says.
RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
# Words of topics that are not wanted.
SEEDS = ("adult", "ads", "bet", "bets", "casino", "escort", "pills", "poker", "porn", "sex", "spam", "viagra", "xxx")


# Letters by which longer words are first looked up, and the filter's size as a power of two.
HEAD = 8
FILTER_BITS = 22
_FACTOR = 0x5851F42D4C957F2D


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty if it is
    null or has no ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_extract(url, r"(?s)^.*?://([^?#]*)", 1)).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    host = F.translate(F.regexp_extract(rest, "^[^/]*", 0), capitals, capitals.lower())
    return host, F.regexp_extract(rest, "(?s)/.*$", 0)


def matching_rule(host: Column, path: Column, rules: dict[str, str] = RULES) -> Column:
    """The longest rule for the host or a domain above it whose path the
    path begins with, or null."""

    def fits(rule: str) -> Column:
        domain, slash, start = rule.partition("/")
        return ((host == domain) | F.endswith(host, F.lit("." + domain))) & F.startswith(path, F.lit(slash + start))

    longest_first = sorted(rules, key=lambda r: (-len(r), r))
    return F.coalesce(*[F.when(fits(r), F.lit(r)) for r in longest_first], F.lit(None).cast("string"))


class Segmenter:
    """Splits names into the most probable sequence of words.

    ``counts`` needs only the words that occur in the names, if ``total``
    says how often all words were counted.
    """

    def __init__(self, counts: dict[str, int], total: int | None = None):
        total = (sum(counts.values()) if total is None else total) + 1
        self.cost = {word: log(total / count) for word, count in counts.items()}
        # An unknown word is rarer than any known one, the more so the longer it is.
        self.unknown, self.per_letter = log(total) + 1, log(10)
        self.lengths = sorted({len(word) for word in counts})

    def split(self, name: str) -> list[str]:
        best, cut = [0.0], [0]
        # Cost and place of the best start of an unknown word, which is the same for every end.
        unknown = (inf, 0)
        for end in range(1, len(name) + 1):
            unknown = min(unknown, (best[end - 1] - self.per_letter * (end - 1), end - 1))
            options = [(unknown[0] + self.unknown + self.per_letter * end, unknown[1])]
            for size in self.lengths:
                if size > end:
                    break
                if (word := name[end - size : end]) in self.cost:
                    options.append((best[end - size] + self.cost[word], end - size))
            cost, start = min(options)
            best.append(cost)
            cut.append(start)
        words, end = [], len(name)
        while end:
            words.append(name[cut[end] : end])
            end = cut[end]
        return words[::-1]


def _word_counts(addresses: DataFrame, seeds: tuple[str, ...]) -> DataFrame:
    """How often each ``word`` stands alone in ``addresses``; seed words count
    at least once."""
    # A part of a host without a hyphen may be several words written together.
    apart = F.regexp_replace("host", r"(?<![^.])[^.-]+(?![^.])", "")
    names = F.split(F.lower(F.concat_ws("/", apart, "path")), "[^\\p{L}]+")
    alone = addresses.select(F.explode(names).alias("word"), "copies").where("word <> ''")
    known = addresses.sparkSession.createDataFrame([(s, 0) for s in seeds], "word string, copies long")
    return alone.unionByName(known).groupBy("word").agg(F.greatest(F.sum("copies"), F.lit(1)).alias("count"))


def _piece_places(text: str):
    """A function that gives the filter bits of the pieces of ``text`` from its
    starts and sizes, either of which may be an array."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)
    powers, inverse = (np.cumprod(np.full(len(codes), f, np.uint64)) for f in (_FACTOR, pow(_FACTOR, -1, 1 << 64)))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * powers)])

    def places(starts, sizes, salt: int = 0) -> np.ndarray:
        hashes = (sums[starts + sizes] - sums[starts]) * inverse[starts] + np.uint64(salt)
        hashes ^= hashes >> np.uint64(32)
        return (hashes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - FILTER_BITS)

    return places


class WordFilter:
    """Tells which pieces of a name may be counted words.

    It has a fixed number of bits however many words there are; with very many,
    more pieces pass that are none.  Words of at least ``HEAD`` letters are first
    known by these, so long names aren't tried in every length everywhere.
    """

    def __init__(self, bits: np.ndarray, lengths: list[int]):
        sizes = np.array(sorted(lengths), np.int64)
        self.bits, self.short, self.long = bits, sizes[sizes < HEAD].tolist(), sizes[sizes >= HEAD]

    @staticmethod
    def places(word: str) -> list[int]:
        """The bits that a counted word sets."""
        of, start = _piece_places(word), np.zeros(1, np.int64)
        own = of(start, len(word)).tolist()
        return own + of(start, HEAD, 1).tolist() if len(word) >= HEAD else own

    def pieces(self, name: str) -> list[str]:
        """All different pieces of ``name`` that may be counted words."""
        of, found = _piece_places(name), set()
        for size in self.short:
            starts = np.arange(len(name) - size + 1)
            found.update(name[s : s + size] for s in starts[self.bits[of(starts, size)]].tolist())
        starts = np.arange(len(name) - HEAD + 1) if len(self.long) else np.arange(0)
        for start in starts[self.bits[of(starts, HEAD, 1)]].tolist():
            sizes = self.long[self.long <= len(name) - start]
            found.update(name[start : start + s] for s in sizes[self.bits[of(start, sizes)]].tolist())
        return list(found)


def _word_filter(counts: DataFrame) -> WordFilter:
    """The filter of all counted words, put together by Spark."""

    def places(words: pa.Array) -> pa.Array:
        return pa.array([WordFilter.places(word) for word in words.to_pylist()], pa.list_(pa.int64()))

    place = counts.select(F.explode(F.arrow_udf(places, "array<bigint>").asNondeterministic()("word")))
    return WordFilter(bit_filter(place, FILTER_BITS), counts.agg(F.collect_set(F.length("word"))).first()[0])


def _segmented(names: DataFrame, counts: DataFrame) -> DataFrame:
    """Every ``name`` with the ``words`` it is made of.

    Each task sorts out which pieces of its names may be words; only these are
    looked up, and their counts brought to the name.  So no process holds all
    counts, and a long name costs little more than its length.
    """
    total = counts.agg(F.sum("count")).first()[0] or 0
    known = names.sparkSession.sparkContext.broadcast(_word_filter(counts))
    names = staged(names.where("name <> ''").withColumn("id", F.monotonically_increasing_id()), "distinct-names")

    def pieces(texts: pa.Array) -> pa.Array:
        return pa.array([known.value.pieces(name) for name in texts.to_pylist()], pa.list_(pa.string()))

    def split(texts: pa.Array, founds: pa.Array) -> pa.Array:
        counted = ({f["word"]: f["count"] for f in found or ()} for found in founds.to_pylist())
        words = (Segmenter(counts, total).split(name) for name, counts in zip(texts.to_pylist(), counted))
        return pa.array(words, pa.list_(pa.string()))

    inside = names.select("id", F.explode(F.arrow_udf(pieces, "array<string>").asNondeterministic()("name")).alias("word"))
    found = inside.join(counts, "word").groupBy("id").agg(F.collect_set(F.struct("word", "count")).alias("found"))
    words = F.arrow_udf(split, "array<string>").asNondeterministic()("name", "found")
    return names.join(found, "id", "left").select("name", words.alias("words"))


def _words(addresses: DataFrame, seeds: tuple[str, ...]) -> DataFrame:
    """The ``words`` of every address that has any, each marked as host (``h:``)
    or path (``p:``), and whether a seed word is among them (``bad``, 0 or 1)."""

    def names(part: str) -> Column:
        found = F.regexp_extract_all(F.lower({"h": "host", "p": "path"}[part]), F.lit("[\\p{L}\\p{Nl}\\p{No}]+"), F.lit(0))
        return F.transform(found, lambda name: F.struct(F.lit(part).alias("part"), name.alias("name")))

    used = addresses.select("address", "copies", F.inline(F.concat(names("h"), names("p"))))
    counts = staged(_word_counts(addresses, seeds), "word-counts")
    split = staged(_segmented(used.select("name").distinct(), counts), "names")
    marked = F.transform("words", lambda word: F.concat_ws(":", "part", word))
    words = used.join(split, "name").groupBy("address", "copies").agg(F.flatten(F.collect_list(marked)).alias("words"))
    seeded = F.arrays_overlap("words", F.array(*[F.lit(f"{part}:{s}") for s in seeds for part in "hp"]))
    return words.select("address", "copies", seeded.cast("int").alias("bad"), "words")


def _unwanted(addresses: DataFrame, seeds: tuple[str, ...]) -> DataFrame:
    """The ``address`` numbers that naive Bayes takes for unwanted, with the
    log odds of all words."""
    words = staged(_words(addresses, seeds), "address-words")
    all_copies = addresses.agg(F.sum("copies")).first()[0] or 0
    bad_copies = words.agg(F.sum(F.col("copies") * F.col("bad"))).first()[0] or 0
    prior = log((bad_copies + 1) / (all_copies - bad_copies + 1))

    each = words.select("address", "copies", "bad", F.explode("words").alias("word"))
    bad, other = F.sum(F.col("copies") * F.col("bad")), F.sum(F.col("copies") * (1 - F.col("bad")))
    tallies = staged(each.groupBy("word").agg(bad.alias("bad"), other.alias("other")), "word-tallies")
    sums = tallies.agg(F.sum(F.col("bad") + 1), F.sum(F.col("other") + 1)).first()
    odds = tallies.select("word", (F.log((F.col("bad") + 1) / (F.col("other") + 1)) + log((sums[1] or 1) / (sums[0] or 1))).alias("odds"))
    # Added up in order, so that rounding is the same in every run.
    score = F.aggregate(F.array_sort(F.collect_list("odds")), F.lit(prior), lambda total, x: total + x)
    unwanted = each.join(odds, "word").groupBy("address").agg(score.alias("score")).where("score > 0").select("address")
    # Addresses without words only have the prior.
    return unwanted.union(addresses.select("address").join(words, "address", "left_anti")) if prior > 0 else unwanted


def with_verdict(pages: DataFrame, url: str = "url", rules: dict[str, str] = RULES, seeds: tuple[str, ...] = SEEDS) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (the rule that decided, or
    null) and ``verdict`` (``allow`` or ``block``).

    A null address has no words and gets the verdict of the prior.  Columns
    already called by one of the four names are replaced.
    """
    host, path = host_and_path(F.col(f"`{url}`"))
    addresses = pages.select(host.alias("host"), path.alias("path")).groupBy("host", "path").agg(F.count("*").alias("copies"))
    addresses = staged(addresses.withColumn("address", F.monotonically_increasing_id()), "addresses")
    unwanted = addresses.join(_unwanted(addresses, seeds), "address")
    own_host, own_path, judged, decided = unused([*pages.columns, "host", "path", "rule", "verdict"], "_host", "_path", "_judged", "_rule")
    unwanted = unwanted.select(F.col("host").alias(own_host), F.col("path").alias(own_path), F.lit("block").alias(judged))
    rule = matching_rule(F.col(own_host), F.col(own_path), rules)
    said = reduce(lambda rest, r: F.when(F.col(decided) == r, rules[r]).otherwise(rest), rules, F.coalesce(judged, F.lit("allow")))
    joined = pages.withColumns({own_host: host, own_path: path}).join(unwanted, [own_host, own_path], "left").withColumn(decided, rule)
    found = {"host": F.col(own_host), "path": F.col(own_path), "rule": F.col(decided), "verdict": said}
    return joined.withColumns(found).select(*[F.col(f"`{c}`") for c in pages.columns if c not in found], *found)


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's host, path, deciding rule and verdict."""
    pages = read_dataset(spark, data_dir, "pages").select("page_id", "url")
    return with_verdict(pages).select("page_id", "host", "path", "rule", "verdict")
