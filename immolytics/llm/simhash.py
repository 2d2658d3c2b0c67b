"""Near-duplicate documents by SimHash.

A document's 64-bit fingerprint sets each bit that more than half of its
word shingles' hashes set, so similar texts differ in few bits.  Two
fingerprints within ``DISTANCE`` bits are linked, and a component is
everything reachable over links.

Links are found by the pigeonhole principle: cut into four blocks, two
fingerprints that differ in two bits agree in at least two blocks.  Equal
fingerprints are one node, every node is listed under its six pairs of
blocks, and only nodes that share a pair are compared.

A pair of blocks shared by very many fingerprints would mean quadratically
many comparisons.  There each fingerprint is listed again under itself and
under every change of one remaining bit: two fingerprints within two bits
meet under the value halfway between them, and all that meet there are
within two bits of each other, so linking each to the smallest loses nothing.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from immolytics.llm.staging import staged
from immolytics.operators.columns import unused
from immolytics.operators.components import connected_components
from immolytics.sources.tables import read_dataset

DISTANCE = 2
BLOCKS = 4
SHINGLE = 3
SEED = 42
# Fingerprints sharing a pair of blocks that are still compared directly.
DIRECT = 64


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """SimHash of a text as a signed 64-bit number: A-Z lower-cased, words
    split at ASCII white space, shingles of consecutive words joined by a
    space, repeats counted.  A shorter text is one shingle; no words give 0."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = [0, *(np.flatnonzero(np.frombuffer(joined, np.uint8) == 32) + 1).tolist(), len(joined) + 1]
    size = min(shingle, len(words))
    digests = b"".join([xxh64_digest(joined[i : j - 1], SEED) for i, j in zip(starts, starts[size:])])
    count = len(digests) // 8
    ones = np.unpackbits(np.frombuffer(digests, np.uint8).reshape(count, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count).view(">i8")[0])


def with_fingerprint(documents: DataFrame, text: str = "text", name: str = "fingerprint", shingle: int = SHINGLE) -> DataFrame:
    """``documents`` with the SimHash of ``text`` in the column ``name``."""

    def of(texts: pa.Array) -> pa.Array:
        return pa.array((fingerprint(t.as_py(), shingle) for t in texts), pa.int64())

    udf = F.arrow_udf(of, "bigint").asNondeterministic()
    return documents.withColumn(name, udf(F.col(f"`{text}`")))


def _block_masks() -> list[int]:
    """The bits of every pair of blocks, as signed numbers."""
    width = 64 // BLOCKS
    block = [((1 << width) - 1) << (width * i) for i in range(BLOCKS)]
    unsigned = [sum(block[i] for i in c) for c in combinations(range(BLOCKS), BLOCKS - DISTANCE)]
    return [m - (1 << 64) if m >> 63 else m for m in unsigned]


def links(nodes: DataFrame) -> DataFrame:
    """(a, b) links that connect all ``nodes`` (node, fingerprint; one row
    per fingerprint) whose fingerprints differ in at most ``DISTANCE`` bits."""
    long = lambda value: F.lit(value).cast("bigint")
    fp: Column = F.col("fingerprint")
    keys = [F.struct(long(m).alias("mask"), fp.bitwiseAND(long(m)).alias("bits")) for m in _block_masks()]
    listed = nodes.select("node", "fingerprint", F.explode(F.array(*keys)).alias("k")).select("node", "fingerprint", "k.*")
    sizes = listed.groupBy("mask", "bits").agg(F.count("*").alias("size")).where("size > 1")
    shared = staged(listed.join(sizes, ["mask", "bits"]), "shared-blocks")

    few = shared.where(F.col("size") <= DIRECT).drop("size")
    other = few.select("mask", "bits", F.col("node").alias("b"), F.col("fingerprint").alias("other"))
    near = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= DISTANCE
    direct = few.join(other, ["mask", "bits"]).where((F.col("node") > F.col("b")) & near).select(F.col("node").alias("a"), "b")

    many = shared.where(F.col("size") > DIRECT)
    flips = F.array(long(0), *[long(1 << i if i < 63 else -(1 << 63)) for i in range(64)])
    free = F.filter(flips, lambda bit: bit.bitwiseAND(F.col("mask")) == 0)
    halfway = many.select("node", "mask", F.explode(F.transform(free, lambda bit: bit.bitwiseXOR(fp))).alias("value"))
    # At most 33 fingerprints share the blocks and lie within one bit of a value.
    met = halfway.groupBy("mask", "value").agg(F.collect_set("node").alias("met")).where(F.size("met") > 1)
    through = met.select(F.explode("met").alias("a"), F.array_min("met").alias("b")).where("a <> b")
    return direct.unionByName(through).distinct()


def near_duplicates(documents: DataFrame, key: str = "doc_id", fingerprint: str = "fingerprint") -> DataFrame:
    """``documents`` with ``component_id``: the smallest key reachable over
    near-equal fingerprints, the document's own included.

    Documents without words have fingerprint 0 and are linked like others.
    A null key never names a component, unless all keys of the component are
    null.  All other columns stay.
    """
    fp = F.col(f"`{fingerprint}`")
    groups = documents.groupBy(fp.alias("fingerprint")).agg(F.min(f"`{key}`").alias("lowest"), F.count("*").alias("copies"))
    groups = staged(groups.withColumn("node", F.col("fingerprint")), "fingerprints")
    # Keys may be null or repeated, so the fingerprints themselves are linked.
    components = staged(groups.join(connected_components(links(groups.select("node", "fingerprint"))), "node"), "components")
    names = components.groupBy("component").agg(F.min("lowest").alias("name"))
    linked = components.join(names, "component").select("fingerprint", "name")
    # Only fingerprints that have company need a lookup; the others are their own component.
    copied = groups.where("copies > 1").join(linked, "fingerprint", "left_anti").select("fingerprint", "lowest")
    shared, named = unused([*documents.columns, "component_id"], "_shared", "_component")
    joined = documents.join(linked.union(copied).toDF(shared, named), fp == F.col(shared), "left")
    component = F.coalesce(named, F.col(f"`{key}`")).alias("component_id")
    return joined.select(*[F.col(f"`{c}`") for c in documents.columns if c != "component_id"], component)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and its component."""
    documents = read_dataset(spark, data_dir, "documents").select("doc_id", "text")
    prints = staged(with_fingerprint(documents).drop("text"), "simhash")
    return near_duplicates(prints).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
