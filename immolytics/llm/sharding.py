"""A uniform random shuffle of documents into shards of exact size.

Every order of all rows is equally likely, as if one machine had shuffled
them, yet no task sees more than a part of them.  What such a shuffle sends
from each part of the input to each part of the output follows a multivariate
hypergeometric distribution.  That matrix is drawn first; then each input
part permutes its rows and deals them out by the drawn counts, and each
output part permutes what it received.

Shards that would be too large for one task consist of several output parts,
and the matrix has one number per pair of parts, not per row.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from immolytics.llm.staging import staged
from immolytics.operators.columns import unused
from immolytics.sources.tables import read_dataset

SHARDS = 40
SEED = 20
# Rows that one task sorts.  With it, 30 billion rows need a matrix of 9 million numbers.
PART_ROWS = 10_000_000
# Numbers this many standard deviations from the likeliest never come up in any
# number of draws.
REACH = 12


def even_sizes(total: int, parts: int) -> np.ndarray:
    """``total`` split into ``parts`` numbers at most one apart, larger first."""
    return total // parts + (np.arange(parts) < total % parts)


def draw(random: np.random.Generator, good: int, bad: int, drawn: int) -> int:
    """How many of ``drawn`` rows out of ``good + bad`` are good ones: a
    hypergeometric number for tables of any size.

    Probabilities are worked out from the likeliest number outwards, each from
    its neighbour, so they are exact but for rounding.
    """
    low, high = max(0, drawn - bad), min(good, drawn)
    mode = min(max((drawn + 1) * (good + 1) // (good + bad + 2), low), high)
    total = good + bad
    spread = (drawn * good / total * (bad / total) * ((total - drawn) / total)) ** 0.5
    reach = int(REACH * spread) + 5 * REACH
    down = np.arange(mode, max(low, mode - reach), -1, dtype=float)
    up = np.arange(mode, min(high, mode + reach), dtype=float)
    below = np.cumprod(down * (bad - drawn + down) / ((good - down + 1) * (drawn - down + 1)))
    above = np.cumprod((good - up) * (drawn - up) / ((up + 1) * (bad - drawn + up + 1)))
    sums = np.cumsum(np.concatenate([below[::-1], [1.0], above]))
    return mode - len(down) + int(np.searchsorted(sums, random.random() * sums[-1], side="right"))


def communication_matrix(sources: np.ndarray, targets: np.ndarray, seed: int = SEED) -> np.ndarray:
    """Rows to send from each source part to each target part: row sums are
    ``sources``, column sums ``targets``."""
    random, free = np.random.default_rng(seed), targets.astype(np.int64)
    matrix = np.zeros((len(sources), len(targets)), np.int64)
    for i, left in enumerate(sources.tolist()):
        room = int(free.sum())
        for j, good in enumerate(free.tolist()):
            room -= good
            matrix[i, j] = draw(random, good, room, left) if left else 0
            left -= int(matrix[i, j])
        free -= matrix[i]
    return matrix


def shuffled_shards(documents: DataFrame, shards: int = SHARDS, seed: int = SEED, part_rows: int = PART_ROWS) -> DataFrame:
    """``documents`` with ``shard`` (from 0) and ``slot``, the gapless
    position in the shard, in uniformly random order.  Shard sizes are at
    most one row apart.

    Rows are dealt by position, so nulls, equal keys and repeated rows spread
    like any others.  An empty table gives an empty result.  Columns already
    called ``shard`` or ``slot`` are replaced.
    """
    row, part, place, target = unused([*documents.columns, "shard", "slot"], "_row", "_part", "_place", "_target")
    rows = staged(documents.drop("shard", "slot").withColumn(row, F.monotonically_increasing_id()), "rows")
    total = rows.count()
    each = max(1, -(-total // (shards * part_rows)))  # output parts per shard
    parts = shards * each
    rows = rows.withColumn(part, F.pmod(F.xxhash64(row), F.lit(parts)).cast("int"))

    counted = {r[0]: r[1] for r in rows.groupBy(part).count().collect()}
    sizes = even_sizes(total, shards)
    targets = np.concatenate([even_sizes(int(size), each) for size in sizes])
    matrix = communication_matrix(np.array([counted.get(p, 0) for p in range(parts)]), targets, seed)
    ends = rows.sparkSession.sparkContext.broadcast(matrix.cumsum(axis=1))

    def destination(parts_: pa.Array, places: pa.Array) -> pa.Array:
        own_part, own_place, found = parts_.to_numpy(), places.to_numpy(), np.zeros(len(parts_), np.int32)
        for p in np.unique(own_part):
            own = own_part == p
            found[own] = np.searchsorted(ends.value[p], own_place[own], side="left")
        return pa.array(found)

    shuffle = lambda by, salt: F.row_number().over(Window.partitionBy(by).orderBy(F.xxhash64(F.lit(seed + salt), row), row))
    dealt = rows.withColumn(place, shuffle(part, 1))
    dealt = dealt.withColumn(target, F.arrow_udf(destination, "int")(part, place))
    within = (F.col(target) % each).cast("bigint")
    size = F.lit(total // shards) + (F.col("shard") < total % shards).cast("bigint")
    first = within * F.floor(size / each) + F.least(within, size % each)
    return (
        dealt.withColumn("shard", F.floor(F.col(target) / each).cast("int"))
        .withColumn("slot", first + shuffle(target, 2) - 1)
        .drop(row, part, place, target)
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's size, checksum, shard and slot."""
    text = F.coalesce("text", F.lit(""))
    documents = read_dataset(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 16).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    return shuffled_shards(documents).withColumn("grown_shard", F.lit(None).cast("int"))
