"""Word statistics over per-row word maps.

Per-row maps are exploded to (word, count) entries and aggregated with
partial aggregation, so the shuffle carries one entry per distinct word per
input partition, never the raw token stream.

``frequent_words`` finds heavy hitters with bounded memory: every input
partition keeps a Misra-Gries summary of at most ``ceil(1 / error)``
counters (applied with pandas on Arrow batches), the summaries are summed
by word, and a word is reported when its estimate reaches
``(support - error) * N``.  Misra-Gries never overestimates and
underestimates by at most ``N_p / (k + 1)`` per partition, so the merged
estimate is within ``error * N`` of the exact count, every word with at
least ``support * N`` occurrences is reported, and no word below
``(support - 2 * error) * N`` is.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def word_entries(rows: DataFrame, word_map_col: str, keep: list[str], count_name: str = "n") -> DataFrame:
    """One row per (row, word) with ``word`` and its in-row count.

    ``explode_outer`` plus a NULL filter is used instead of ``explode``: for
    ``explode`` the optimizer infers a non-empty-map filter and pushes it
    below the projection, which would build every word map twice.
    """
    exploded = rows.select(*keep, F.explode_outer(word_map_col).alias("word", count_name))
    return exploded.where(F.col("word").isNotNull())


def word_frequencies(entries: DataFrame, keys: list[str]) -> DataFrame:
    """Total occurrences and number of rows using each word, per ``keys``."""
    return entries.groupBy(*keys, "word").agg(
        F.sum("n").cast("bigint").alias("occurrences"),
        F.count(F.lit(1)).alias("documents"),
    )


def top_ranked(
    freqs: DataFrame, group: str, k: int, order: str = "occurrences", item: str = "word", slices: int = 64
) -> DataFrame:
    """Rows of ``freqs`` whose rank within ``group`` is at most ``k``; rank
    is 1 plus the number of rows with strictly larger ``order``, so ties at
    the boundary are kept.

    Ranking runs in two steps so that one large group is not ranked in one
    task: rows are first ranked within ``slices`` hash slices of ``item``
    per group, and only those ranked at most ``k`` in their slice are
    ranked again per group.  This is exact: a row's rank in its slice never
    exceeds its rank in the group, and every row that outranks a top-``k``
    row is itself top-``k`` and survives.
    """
    desc = F.col(order).desc()
    sliced = freqs.withColumn("__slice", F.pmod(F.xxhash64(F.col(item)), F.lit(slices)))
    local = Window.partitionBy(group, "__slice").orderBy(desc)
    survivors = sliced.where(F.col(order).isNotNull()).withColumn("__local", F.rank().over(local)).where(
        F.col("__local") <= k
    )
    ranked = survivors.withColumn("rank", F.rank().over(Window.partitionBy(group).orderBy(desc)).cast("int"))
    return ranked.where(F.col("rank") <= k).drop("__slice", "__local")


def _misra_gries(counts: pd.Series, capacity: int) -> pd.Series:
    if len(counts) <= capacity:
        return counts
    cut = counts.nlargest(capacity + 1).iloc[-1]
    reduced = counts - cut
    return reduced[reduced > 0]


def _summaries(capacity: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="int64")
        for batch in batches:
            if batch.empty:
                continue
            counts = counts.add(batch.groupby("word", sort=False)["n"].sum(), fill_value=0)
            if len(counts) > 2 * capacity:
                counts = _misra_gries(counts, capacity)
        counts = _misra_gries(counts, capacity).astype("int64")
        yield pd.DataFrame({"word": counts.index.astype(object), "n": counts.to_numpy()})

    return summarize


def frequent_words(
    entries: DataFrame, total: Column, support: float = 0.001, error: float = 0.0001
) -> DataFrame:
    """Approximate heavy hitters of (word, n) entries: words with estimated
    occurrences of at least ``(support - error) * total``.

    ``total`` is a scalar column holding the exact number of occurrences N.
    """
    capacity = math.ceil(1.0 / error)
    summaries = entries.select("word", F.col("n").cast("bigint").alias("n")).mapInPandas(
        _summaries(capacity), "word string, n bigint"
    )
    merged = summaries.groupBy("word").agg(F.sum("n").alias("occurrences"))
    return merged.where(F.col("occurrences") >= F.lit(support - error) * total)
