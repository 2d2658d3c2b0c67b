"""Description text jobs: apartment profiles, word maps, keyword search and
word statistics.

A profile reads an offer into a fixed record with NULLs defaulted and a
word-frequency map of its description.  Tokens come from splitting at the
single space U+0020; see ``immolytics.functions.tokens`` for the two split
variants.  Keyword tests compare whole tokens exactly, so 'Terrasse' and
'terrasse,' are not 'terrasse'.

Per-row maps need no shuffle; corpus and per-state statistics aggregate the
exploded maps with partial aggregation.  Searches test the tokens before a
map is built, so maps are only computed for matching rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immolytics.functions.amounts import cleansed_rent
from immolytics.functions.defaults import or_empty, or_zero, or_zero_long
from immolytics.functions.tokens import has_token, split_all, split_dropping_trailing, word_map
from immolytics.operators.parallel import spread
from immolytics.operators.words import frequent_words, top_ranked, word_entries, word_frequencies
from immolytics.sources.tables import read_wohnung, require_columns

PROFILE_INPUTS = [
    "scoutId", "pricetrend", "totalRent", "serviceCharge", "baseRent", "description",
    "regio1", "regio2", "regio3",
]
PROFILE_COLUMNS = [
    "scoutId", "pricetrend", "cleansedRent", "totalRent", "serviceCharge", "baseRent",
    "description", "wordMap", "totalWordCount", "state", "region2", "region3",
]
# Description words of the amenity flags and the flag each one sets.
AMENITY_TERMS = [("terrasse", "Terrasse"), ("haustiere", "Haustiere")]
KEYWORD_TERMS = ["terrasse", "haustiere", "Villa"]
VILLA = "Villa"


def profile_tokens(wohnung: DataFrame, spread_rows: bool = True) -> DataFrame:
    """Offers as defaulted records plus their ``tokens`` (trailing empty
    tokens dropped, NULL description read as '').  ``spread_rows`` spreads
    the rows over all cores first, for jobs that count every token."""
    require_columns(wohnung, PROFILE_INPUTS, "wohnung")
    description = or_empty(F.col("description"))
    rows = wohnung.select(*PROFILE_INPUTS)
    return (spread(rows) if spread_rows else rows).select(
        or_zero_long(F.col("scoutId")).alias("scoutId"),
        or_zero(F.col("pricetrend")).alias("pricetrend"),
        cleansed_rent(F.col("totalRent"), F.col("serviceCharge"), F.col("baseRent")).alias("cleansedRent"),
        or_zero(F.col("totalRent")).alias("totalRent"),
        or_zero(F.col("serviceCharge")).alias("serviceCharge"),
        or_zero(F.col("baseRent")).alias("baseRent"),
        description.alias("description"),
        split_dropping_trailing(description).alias("tokens"),
        or_empty(F.col("regio1")).alias("state"),
        or_empty(F.col("regio2")).alias("region2"),
        or_empty(F.col("regio3")).alias("region3"),
    )


def with_word_map(tokens: DataFrame) -> DataFrame:
    """Profiles with ``wordMap`` and ``totalWordCount`` from ``tokens``."""
    return tokens.select(
        *[c for c in tokens.columns if c != "tokens"],
        word_map("tokens").alias("wordMap"),
        F.size("tokens").alias("totalWordCount"),
    ).select(*PROFILE_COLUMNS)


def build_profiles(wohnung: DataFrame) -> DataFrame:
    return with_word_map(profile_tokens(wohnung))


def build_villa_listings(wohnung: DataFrame) -> DataFrame:
    tokens = profile_tokens(wohnung, spread_rows=False)
    return with_word_map(tokens.where(F.array_contains("tokens", VILLA)))


def _state_tokens(wohnung: DataFrame) -> DataFrame:
    require_columns(wohnung, ["regio1", "description"], "wohnung")
    return spread(wohnung.select("regio1", "description")).select(
        or_empty(F.col("regio1")).alias("state"),
        split_dropping_trailing(or_empty(F.col("description"))).alias("tokens"),
    )


def _state_entries(wohnung: DataFrame) -> DataFrame:
    rows = _state_tokens(wohnung)
    return word_entries(rows.select("state", word_map("tokens").alias("wordMap")), "wordMap", ["state"])


# -------------------------------------------------------------------- jobs


def apartment_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per offer row: defaulted rents, cleansed rent, regions and word map."""
    return build_profiles(read_wohnung(spark, data_dir))


def villa_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles whose description has the exact token 'Villa'."""
    return build_villa_listings(read_wohnung(spark, data_dir))


def description_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each description split at every space, all empty tokens kept."""
    w = require_columns(read_wohnung(spark, data_dir), ["scoutId", "description"], "wohnung")
    return w.select("scoutId", split_all(F.col("description")).alias("tokens"))


def description_amenities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per offer: token count and terrace/pets mentions as exact tokens."""
    w = require_columns(read_wohnung(spark, data_dir), ["scoutId", "description"], "wohnung")
    tokens = split_all(F.col("description"))
    return w.select(
        "scoutId",
        F.when(F.col("description").isNotNull(), F.size(tokens)).cast("int").alias("tokenCount"),
        *[has_token(tokens, term).alias(name) for term, name in AMENITY_TERMS],
    )


def description_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The word maps exploded: one row per offer row and word."""
    profiles = build_profiles(read_wohnung(spark, data_dir))
    return word_entries(profiles, "wordMap", ["scoutId"], "occurrences")


def keyword_listings(spark: SparkSession, data_dir: str, term: str = "terrasse") -> DataFrame:
    """Offers whose description has ``term`` (lower-cased) as a token."""
    w = require_columns(
        read_wohnung(spark, data_dir), ["scoutId", "geo_plz", "regio1", "description"], "wohnung"
    )
    return w.where(has_token(split_all(F.col("description")), term.lower())).select(
        "scoutId", "geo_plz", "regio1", "description"
    )


def corpus_word_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct token: total occurrences and rows using it."""
    rows = profile_tokens(read_wohnung(spark, data_dir)).select(word_map("tokens").alias("wordMap"))
    return word_frequencies(word_entries(rows, "wordMap", []), [])


def state_word_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state (as written in the offers) and token: occurrences."""
    freqs = word_frequencies(_state_entries(read_wohnung(spark, data_dir)), ["state"])
    return freqs.select("state", "word", "occurrences")


def top_words_per_state(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words of each state, ties at the boundary kept."""
    freqs = state_word_frequencies(spark, data_dir)
    return top_ranked(freqs, "state", k).select("state", "word", "occurrences", "rank")


def villa_rent_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state: Villa listings and their average and highest cleansed rent."""
    villas = build_villa_listings(read_wohnung(spark, data_dir))
    return villas.groupBy("state").agg(
        F.count(F.lit(1)).alias("villas"),
        F.avg("cleansedRent").alias("averageCleansedRent"),
        F.max("cleansedRent").alias("maxCleansedRent"),
    )


def keyword_counts_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state and term: offer rows whose description has the term as an
    exact token.  Counted per state first, then unpivoted."""
    w = require_columns(read_wohnung(spark, data_dir), ["regio1", "description"], "wohnung")
    tokens = split_all(F.col("description"))
    counts = w.groupBy(or_empty(F.col("regio1")).alias("state")).agg(
        *[F.count(F.when(has_token(tokens, t), F.lit(1))).alias(t) for t in KEYWORD_TERMS]
    )
    stacked = counts.select(
        "state",
        F.inline(F.array(*[F.struct(F.lit(t).alias("term"), F.col(t).alias("listings")) for t in KEYWORD_TERMS])),
    )
    return stacked.where(F.col("listings") > 0)


def approx_corpus_word_frequencies(
    spark: SparkSession, data_dir: str, support: float = 0.001, error: float = 0.0001
) -> DataFrame:
    """Frequent tokens with counts within ``error * N`` of the exact count:
    all tokens with at least ``support * N`` occurrences, none below
    ``(support - 2 * error) * N``, where N is the total token count."""
    tokens = profile_tokens(read_wohnung(spark, data_dir)).select("tokens")
    total = tokens.select(F.sum(F.size("tokens")).cast("double")).scalar()
    entries = word_entries(tokens.select(word_map("tokens").alias("wordMap")), "wordMap", [])
    return frequent_words(entries, total, support, error).select(
        "word", F.col("occurrences").cast("bigint").alias("occurrences")
    )


def approx_distinct_words_by_state(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per state: approximate number of distinct tokens (HyperLogLog++ with
    relative standard deviation ``rsd``)."""
    rows = _state_tokens(read_wohnung(spark, data_dir))
    words = rows.select("state", F.explode_outer(F.array_distinct("tokens")).alias("word"))
    return words.groupBy("state").agg(F.approx_count_distinct("word", rsd).alias("distinctWords"))

# Jobs of this module, each a function of (spark, data_dir).
JOBS = [
    "apartment_profiles",
    "villa_listings",
    "description_tokens",
    "description_amenities",
    "description_word_counts",
    "keyword_listings",
    "corpus_word_frequencies",
    "state_word_frequencies",
    "top_words_per_state",
    "villa_rent_by_state",
    "keyword_counts_by_state",
    "approx_corpus_word_frequencies",
    "approx_distinct_words_by_state",
]
