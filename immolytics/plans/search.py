"""Phrase search in apartment descriptions over a stored word index.

The index has a row per word and block of a few thousand offers, with the offers
that use the word and its positions in each.  Blocks are made where the offers
lie, so their words are never moved, and every file is sorted by word, so a search
only reads the parts that hold its words.  The index is built again only when the
offers have changed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from immolytics.sources.tables import dataset_path, read_wohnung
from immolytics.storage import CommittedTable, job_dir, stored_version

PHRASES = ("keine Haustiere", "Wohnung mit Balkon", "Bad mit Wanne")
USE = T.StructType(
    [T.StructField("scoutId", T.LongType()), T.StructField("date", T.StringType()), T.StructField("positions", T.ArrayType(T.IntegerType()))]
)
WORD_USES = T.StructType([T.StructField("word", T.StringType()), T.StructField("uses", T.ArrayType(USE))])
INDEX = T.StructType([*WORD_USES.fields, T.StructField("source", T.StringType())])


def search_words(text: Column) -> Column:
    """Runs of letters and digits in lower case; all else separates them."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"([\p{L}\p{Nd}]+)"), 1), F.lower)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of each batch of (scoutId, date, words) with their uses."""
    for batch in batches:
        texts = batch.column("words")
        sizes = texts.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        if not sizes.sum():
            continue
        words = texts.flatten().dictionary_encode()
        offer = np.repeat(np.arange(len(sizes)), sizes)
        position = np.arange(1, len(offer) + 1) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        # Offers and positions stay in order within each word.
        order = np.argsort(words.indices.to_numpy(), kind="stable")
        word, offer, position = words.indices.to_numpy()[order], offer[order], position[order]
        new_word = np.append(True, word[1:] != word[:-1])
        uses = np.flatnonzero(new_word | np.append(True, offer[1:] != offer[:-1]))
        first = np.flatnonzero(new_word[uses])
        lists = lambda starts, values: pa.ListArray.from_arrays(pa.array(np.append(starts, len(values)), pa.int32()), values)
        places, by = lists(uses, pa.array(position, pa.int32())), pa.array(offer[uses])
        used = pa.StructArray.from_arrays([batch.column("scoutId").take(by), batch.column("date").take(by), places], ["scoutId", "date", "positions"])
        yield pa.RecordBatch.from_arrays([words.dictionary.take(pa.array(word[uses][first])), lists(first, used)], ["word", "uses"])


def word_index(offers: DataFrame) -> DataFrame:
    """(word, uses) of all descriptions, a row per word and block of offers, with
    ``uses`` (scoutId, date, positions); copies of an offer count once, positions
    from 1."""
    once = offers.select("scoutId", "date", "description").dropDuplicates(["scoutId", "date"])
    words = once.select("scoutId", "date", search_words(F.col("description")).alias("words"))
    return words.mapInArrow(_blocks, WORD_USES).sortWithinPartitions("word")


def description_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored index of the offers' descriptions, built if there is none or
    the offers have changed."""
    offers, source = read_wohnung(spark, data_dir), dataset_path(data_dir, "wohnung")
    stored, version = CommittedTable(job_dir(spark, "description_blocks", source), "source", T.StringType()), stored_version(offers)
    if stored.committed_units(spark).where(F.col("version") == version).isEmpty():
        unit = spark.createDataFrame([(source, version)], "source string, version string")
        stored.write(word_index(offers).withColumn("source", F.lit(source)), unit)
    return stored.read(spark, INDEX).drop("source")


def find_phrases(index: DataFrame, phrases: Iterable[str]) -> DataFrame:
    """(phrase, scoutId, date, occurrences, position) for every phrase and offer
    that has its words in a row; ``position`` is the first one's.

    Overlapping occurrences count each, a phrase given twice counts once, and one
    without words is nowhere.
    """
    spark = index.sparkSession
    given = spark.createDataFrame([(p,) for p in dict.fromkeys(phrases)], "phrase string").withColumn("words", search_words(F.col("phrase")))
    asked = given.select("phrase", F.size("words").alias("length"), F.posexplode("words").alias("offset", "word"))
    words = [r.word for r in asked.select("word").distinct().collect()]
    hits = index.where(F.col("word").isin(words)).select("word", F.inline("uses")).join(F.broadcast(asked), "word")
    starts = F.transform("positions", lambda p: p - F.col("offset"))
    offers = hits.groupBy("phrase", "length", "scoutId", "date").agg(F.collect_list(starts).alias("starts")).where(F.size("starts") == F.col("length"))
    common = F.aggregate("starts", F.get("starts", F.lit(0)), F.array_intersect)
    found = offers.withColumn("common", common).where(F.size("common") > 0)
    return found.select("phrase", "scoutId", "date", F.size("common").cast("bigint").alias("occurrences"), F.array_min("common").cast("bigint").alias("position"))


def description_phrase_search(spark: SparkSession, data_dir: str, phrases: Iterable[str] = PHRASES) -> DataFrame:
    """The offers whose description contains the given phrases."""
    return find_phrases(description_index(spark, data_dir), phrases)


# Jobs of this module, each a function of (spark, data_dir).
JOBS = ["description_phrase_search"]
