"""Quality of documents judged with the company they keep.

A logistic classifier turns simple measures of a text into a probability
that it is good.  Sites, and the sections within them, have tendencies of
their own, which are averages of those probabilities.  Small sections say
little, so each is shrunk towards its site and each site towards the whole
corpus, by as much as the data themselves suggest (empirical Bayes).  A
document's final score weighs its own evidence against that expectation,
which leaves the document itself out.

Texts are measured once.  Everything after that runs on a few numbers per
document and on sums per section.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from immolytics.llm.quality_rules import let, measures
from immolytics.llm.staging import staged
from immolytics.llm.toxicity import held_out
from immolytics.operators.sizing import maybe_broadcast
from immolytics.sources.tables import read_dataset

# Labelled documents the classifier is fitted on.
SAMPLE = 20_000
KEEP_FROM = 0.5
FEATURES = ("length", "short", "word_length", "symbols", "lines", "repeats", "capitals", "marks")


def features(text: Column) -> Column:
    """Array of the classifier's inputs, each between about -3 and 3; a text
    without words has its own corner of that space."""
    text = F.coalesce(text, F.lit(""))
    share = lambda part, whole: F.least(F.lit(1.0), part / F.greatest(whole, F.lit(1)))
    removed = lambda pattern: F.length(text) - F.length(F.regexp_replace(text, pattern, ""))
    return let(
        measures(text),
        lambda m: F.array(
            F.log1p(m["n_words"].cast("double")) / 3 - 2,
            (m["n_words"] < 50).cast("double"),
            F.least(F.lit(3.0), m["word_chars"] / F.greatest(m["n_words"], F.lit(1)) / 5 - 1),
            share(m["n_symbols"], m["n_words"]),
            share(m["n_dup_lines"], m["n_lines"]),
            share(m["n_repeat_words"], m["n_words"]),
            share(removed("[A-Z]+"), m["word_chars"]),
            share(removed("[!?]+"), m["n_words"]),
        ),
    )


def fit(inputs: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression, the constant last, by Newton's
    method with a light ridge.  Without any rows all weights are zero."""
    inputs = np.hstack([inputs.reshape(len(good), len(FEATURES)), np.ones((len(good), 1))])
    weights = np.zeros(inputs.shape[1])
    for _ in range(30):
        guess = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (good - guess) - 0.1 * weights
        curve = (inputs * (guess * (1 - guess))[:, None]).T @ inputs + 0.1 * np.eye(len(weights))
        weights += np.linalg.solve(curve, slope)
    return weights


def strength(groups: DataFrame, rate: str, within: str) -> float:
    """How many documents' worth of evidence the level above is to a group:
    from how far the groups' rates (``total`` over ``n``) lie from ``rate``
    beyond what chance explains."""
    mean = F.col("total") / F.col("n")
    row = groups.agg(
        F.count("*").alias("groups"),
        F.sum("n").alias("n"),
        F.sum(F.col("n") * F.pow(mean - F.col(rate), 2)).alias("between"),
        F.sum(F.col("squares") - F.col("total") * mean).alias("inside"),
        F.sum(F.col("n") * F.col(within)).alias("prior"),
    ).first()
    if not row["n"] or row["n"] <= row["groups"]:
        return 1.0
    noise = row["inside"] / (row["n"] - row["groups"])
    spread = max((row["between"] - row["groups"] * noise) / row["n"], 1e-9)
    return float(np.clip(noise / spread, 1.0, 1e6))


def expectations(evidence: DataFrame) -> DataFrame:
    """Per ``site`` and ``section`` of ``evidence`` (site, section, p): the
    number ``n`` and sum ``total`` of its documents' probabilities, the
    shrunk rate ``site_rate`` of its site, the global ``rate`` and the
    ``weight`` of the site's rate against the section's own documents."""
    sums = lambda *by: [F.sum("n").alias("n"), F.sum("total").alias("total"), F.sum("squares").alias("squares")]
    sections = staged(
        evidence.groupBy("site", "section").agg(
            F.count("*").alias("n"), F.sum("p").alias("total"), F.sum(F.col("p") * F.col("p")).alias("squares")
        ),
        "sections",
    )
    whole = sections.agg(*sums()).first()
    rate = whole["total"] / whole["n"] if whole["n"] else 0.5
    sites = sections.groupBy("site").agg(*sums()).withColumn("rate", F.lit(rate))
    k = strength(sites, "rate", "rate")
    sites = sites.select(
        F.col("site").alias("_site"), "rate", ((F.col("total") + k * rate) / (F.col("n") + k)).alias("site_rate")
    )
    joined = sections.join(maybe_broadcast(sites), F.col("site").eqNullSafe(F.col("_site"))).drop("_site")
    return joined.withColumn("weight", F.lit(strength(joined, "site_rate", "site_rate"))).drop("squares")


def with_site_quality(
    documents: DataFrame, labels: DataFrame, site: Column, section: Column, text: str = "text", key: str = "doc_id"
) -> DataFrame:
    """(key, own, expected, score) for every document: the classifier's
    probability that it is good, what its site and section lead to expect,
    and both combined.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1); those of held-out
    documents are not used.  Null sites and sections are groups like others.
    """
    measured = documents.select(
        F.col(f"`{key}`").alias("doc_id"), site.alias("site"), section.alias("section"), features(F.col(f"`{text}`")).alias("x")
    )
    measured = staged(measured, "text-measures")
    known = labels.where("quality in (0, 1)").where(~held_out()).select("doc_id", "quality")
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE)
    rows = measured.join(maybe_broadcast(known, SAMPLE), "doc_id").select("x", "quality").collect()
    weights = fit(np.array([r["x"] for r in rows]), np.array([r["quality"] for r in rows], float)).tolist()

    logit = lambda p: F.log(p / (1 - p))
    odds = sum((F.col("x")[i] * w for i, w in enumerate(weights[:-1])), F.lit(weights[-1]))
    evidence = measured.select("doc_id", "site", "section", (1 / (1 + F.exp(-odds))).alias("p"))
    evidence = evidence.withColumn("p", F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), F.col("p"))))
    groups = expectations(evidence).withColumnsRenamed({"site": "_site", "section": "_section"})
    same = F.col("site").eqNullSafe(F.col("_site")) & F.col("section").eqNullSafe(F.col("_section"))
    others = (F.col("total") - F.col("p") + F.col("weight") * F.col("site_rate")) / (F.col("n") - 1 + F.col("weight"))
    joined = evidence.join(maybe_broadcast(groups), same).withColumn("expected", others)
    combined = logit(F.col("p")) + logit(F.col("expected")) - logit(F.col("rate"))
    return joined.select(F.col("doc_id").alias(key), F.col("p").alias("own"), "expected", (1 / (1 + F.exp(-combined))).alias("score"))


def document_site_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score, with its source as the site and its
    language as the section, and whether it is good enough to keep."""
    documents, labels = (read_dataset(spark, data_dir, t) for t in ("documents", "labels"))
    scored = with_site_quality(documents, labels, F.col("source"), F.col("lang"))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= KEEP_FROM).alias("kept"), "own", "expected")
