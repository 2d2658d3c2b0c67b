"""The corpus pipeline: from raw documents to token ids.

Each stage is a function of (spark, docs, data_dir) that works on what the
stage before it kept.  ``run`` applies them to the ``documents`` table and
writes each stage's result to the shared folder, so a lost executor costs at
most the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immolytics.llm import byte_bpe, contamination, personal_data, quality_rules, simhash
from immolytics.llm.staging import staged
from immolytics.sources.tables import read_dataset


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that fail the current quality policy; a null or empty
    text fails it."""
    ledger = quality_rules.with_ledger(docs, ledger="_ledger")
    return ledger.where(quality_rules.passes(F.col("_ledger.failed"))).drop("_ledger")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates: that with the
    smallest id, or any if none has an id.  Rows are told apart by a number of
    their own, as ids may be missing or repeated."""
    numbered = docs.withColumn("_row", F.monotonically_increasing_id())
    rows = staged(simhash.with_fingerprint(numbered, name="_fingerprint"), "simhash")
    groups = simhash.near_duplicates(rows.select("doc_id", "_row", "_fingerprint"), "_row", "_fingerprint")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))
    kept = groups.groupBy("component_id").agg(first.alias("first")).select("first._row")
    return rows.join(kept, "_row", "left_semi").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that repeat benchmark passages in a share of their
    words."""
    benchmark = read_dataset(spark, data_dir, "benchmark")
    found = contamination.with_passages(docs, benchmark, name="_passages")
    return found.where(~contamination.contaminated("_passages")).drop("_passages")


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces personal data by its kind and counts the characters anew; a
    null text stays null."""
    masked = personal_data.with_masked_text(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every text, their number, and the text they decode to; a
    null text has no tokens and decodes to an empty text."""
    coded = docs.drop("n_chars").withColumn("_coded", byte_bpe.coder(spark, byte_bpe.vocabulary())(F.col("text")))
    columns = {"text": F.col("_coded.text"), "ids": F.col("_coded.ids"), "n_tokens": F.size("_coded.ids")}
    return coded.withColumns(columns).drop("_coded")


STAGES = [
    ("quality rules", keep_good_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", mask_personal_data),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The token ids of all documents that pass every stage."""
    docs = read_dataset(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
