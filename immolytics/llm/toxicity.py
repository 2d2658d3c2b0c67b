"""Toxicity of texts from subword embeddings.

A word is the average of the vectors of its character n-grams, so a
misspelling that was never seen shares most of its vectors with the word it
imitates.  A passage is the average of its words and feeds a linear softmax;
vectors and softmax are trained together.  A document is as toxic as its most
toxic passage: a few insults in a long text would vanish in an average over
all of it.  Training first takes each text as the bag of its different words,
to learn which of them matter, and then follows the same rule: it learns a
document from the passage that currently scores highest.  N-grams that
are rare in the training texts count for nothing, as they would only be
learnt by heart.

The model is fitted on a bounded sample of labelled documents and sent to
the tasks, which score every whole text.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immolytics.operators.sizing import maybe_broadcast
from immolytics.sources.tables import read_dataset

WORD = re.compile(r"\w+")
GRAMS = (3, 4, 5, 6)
BUCKETS = 1 << 16  # what 16 bits of a hash can name
SIZE = 8
PASSAGE = 2  # words
EPOCHS = 200
WHOLE_TEXTS = 100  # epochs before passages are chosen
RATE = 0.05
DECAY = 3e-5
# N-grams are learnt if words with them occur this often, once a text.
COMMON = 15
# Labelled documents used for training, of each class.
SAMPLE = 3000
THRESHOLD = 0.3


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def grams(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The character n-grams of some words, each between two spaces: for
    every size and starting character the bucket and whether the n-gram stays
    within a word (one row per size), and where each word starts."""
    codes = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le"), np.uint32)
    spaces = codes == 32
    starts, before = np.flatnonzero(spaces)[:-1], np.cumsum(spaces)
    buckets = np.zeros((len(GRAMS), len(codes)), np.uint16)
    within = np.zeros((len(GRAMS), len(codes)), bool)
    hashes = codes
    for size in range(2, max(GRAMS) + 1):
        count = len(codes) - size + 1
        if count <= 0:
            break
        hashes = hashes[:count] * np.uint32(0x01000193) + codes[size - 1 :]
        if size in GRAMS:
            row = GRAMS.index(size)
            buckets[row, :count] = (hashes * np.uint32(0x9E3779B1)) >> np.uint32(16)
            within[row, :count] = before[size - 2 :][:count] == before[:count]
    return buckets, within, starts


def once(values: np.ndarray) -> np.ndarray:
    """The values without repeats in place: a word said over and over counts
    once."""
    return values[np.append(True, values[1:] != values[:-1])]


def passage_means(values: np.ndarray) -> np.ndarray:
    """Means over passages of ``PASSAGE`` values that overlap by half; fewer
    values are one passage."""
    if len(values) <= PASSAGE:
        return values.mean(keepdims=True)
    starts = np.append(np.arange(0, len(values) - PASSAGE, PASSAGE // 2), len(values) - PASSAGE)
    sums = np.concatenate([[0], np.cumsum(values, dtype=np.float64)])
    return (sums[starts + PASSAGE] - sums[starts]) / PASSAGE


def passage_start(values: np.ndarray) -> int:
    """Where the passage with the highest mean starts."""
    return min(int(passage_means(values).argmax()) * (PASSAGE // 2), max(0, len(values) - PASSAGE))


class ToxicityModel:
    """One number per n-gram: what its vector adds to the softmax's margin
    between the classes.  The margin of a passage is linear in its vectors,
    so scoring needs no more than that."""

    def __init__(self, margins: np.ndarray, bias: float):
        self.margins, self.bias = margins, bias

    def score(self, text: str | None) -> float:
        """Probability that the text is toxic.  Without words, that of a
        passage about which nothing is known."""
        words = words_of(text)
        margin = self.bias
        if words:
            buckets, within, starts = grams(words)
            sums = np.add.reduceat((self.margins[buckets] * within).sum(axis=0), starts)
            counts = np.add.reduceat(within.sum(axis=0), starts)
            margin += passage_means(once(sums / counts)).max()
        return float(1 / (1 + np.exp(-np.clip(margin, -50, 50))))


def fit(texts: list[str | None], toxic: list[int], weights: dict[int, float] | None = None) -> ToxicityModel:
    """Trains n-gram vectors and softmax on labelled texts.  ``weights``
    gives each class its weight, to undo a sample that favours one."""
    number: dict[str, int] = {}
    docs, labels = [], []
    for text, label in zip(texts, toxic):
        if words := words_of(text):
            docs.append(once(np.array([number.setdefault(w, len(number)) for w in words], np.int32)))
            labels.append(label)
    if len(set(labels)) < 2:  # nothing to tell apart: every text gets the share of toxic ones
        share = (sum(toxic) + 0.5) / (len(toxic) + 1)
        return ToxicityModel(np.zeros(BUCKETS, np.float32), float(np.log(share / (1 - share))))
    buckets, within, starts = grams(list(number))
    gram = buckets[within]
    word = np.searchsorted(starts, np.arange(within.shape[1]), side="right").astype(np.int32) - 1
    word = np.broadcast_to(word, within.shape)[within]
    del buckets, within
    counts = np.bincount(word)
    bags = [np.unique(d) for d in docs]
    texts_with = np.bincount(np.concatenate(bags), minlength=len(number))
    common = np.bincount(gram, texts_with[word], BUCKETS) >= COMMON
    gram, word = gram[common[gram]], word[common[gram]]
    classes = np.eye(2)[labels]
    weight = np.array([(weights or {}).get(y, 1.0) for y in labels])
    weight /= weight.sum()

    random = np.random.default_rng(7)
    params = [random.normal(0, 0.1, (BUCKETS, SIZE)), random.normal(0, 0.1, (SIZE, 2)), np.zeros(2)]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    for epoch in range(EPOCHS):
        vectors, softmax, bias = params
        if epoch == 0 or (epoch >= WHOLE_TEXTS and epoch % 10 == 0):
            chosen = bags
            if epoch:  # learn from the passages that now speak most for toxicity
                margin = np.bincount(word, (vectors @ (softmax[:, 1] - softmax[:, 0]))[gram], len(number)) / counts
                chosen = [d[(s := passage_start(margin[d])) : s + PASSAGE] for d in docs]
            sizes = np.array([len(c) for c in chosen])
            doc = np.repeat(np.arange(len(chosen)), sizes)
            used, flat = np.unique(np.concatenate(chosen), return_inverse=True)
            place = np.full(len(number), -1)
            place[used] = np.arange(len(used))
            inside = place[word] >= 0
            own_gram, own_word, own_counts = gram[inside].astype(np.int64), place[word[inside]], counts[used]
        added = vectors @ softmax
        per_word = [np.bincount(own_word, added[own_gram, c], len(used)) / own_counts for c in (0, 1)]
        logits = np.stack([np.bincount(doc, w[flat]) / sizes for w in per_word], axis=1) + bias
        logits -= logits.max(axis=1, keepdims=True)
        error = np.exp(logits)
        error = (error / error.sum(axis=1, keepdims=True) - classes) * weight[:, None]
        to_word = [np.bincount(flat, (error[:, c] / sizes)[doc]) / own_counts for c in (0, 1)]
        to_gram = np.stack([np.bincount(own_gram, w[own_word], BUCKETS) for w in to_word], axis=1)
        gradients = [to_gram @ softmax.T + DECAY * vectors, vectors.T @ to_gram + DECAY * softmax, error.sum(axis=0)]
        for p, g, (first, second) in zip(params, gradients, moments):
            first += 0.1 * (g - first)
            second += 0.001 * (g * g - second)
            step = epoch + 1
            p -= RATE * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    vectors, softmax, bias = params
    margins = (vectors @ (softmax[:, 1] - softmax[:, 0])) * common
    return ToxicityModel(margins.astype(np.float32), float(bias[1] - bias[0]))


def with_toxicity(documents: DataFrame, model: ToxicityModel, text: str = "text", name: str = "toxicity") -> DataFrame:
    """``documents`` with the probability that ``text`` is toxic in the
    column ``name``; null and empty texts get the model's prior.  All other
    columns stay."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> pa.Array:
        return pa.array((shared.value.score(t.as_py()) for t in texts), pa.float64())

    return documents.withColumn(name, F.arrow_udf(score, "double").asNondeterministic()(F.col(f"`{text}`")))


def held_out(key: str = "doc_id"):
    """Whether a document's label is kept for testing: one in four, by the
    checksum of its id."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def train(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """A model from the labelled documents that are not held out.

    At most ``sample`` documents of each class are used, chosen by a hash of
    their id; the classes are weighted back to their true shares.
    """
    usable = labels.where("doc_id is not null and toxic in (0, 1)").where(~held_out()).select("doc_id", "toxic")
    totals = {r["toxic"]: r["count"] for r in usable.groupBy("toxic").count().collect()}
    chosen = [usable.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for c in (0, 1)]
    ids = chosen[0].unionByName(chosen[1])
    texts = documents.select("doc_id", "text").join(maybe_broadcast(ids, 2 * sample), "doc_id")
    rows = sorted(texts.select("doc_id", "toxic", "text").collect(), key=lambda r: (r[0], r[1], r[2] or ""))
    weights = {c: total / min(total, sample) for c, total in totals.items()}
    return fit([r["text"] for r in rows], [r["toxic"] for r in rows], weights)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity score and whether it counts as toxic."""
    documents = read_dataset(spark, data_dir, "documents").select("doc_id", "text")
    model = train(documents, read_dataset(spark, data_dir, "labels"))
    scored = with_toxicity(documents, model, name="score")
    toxic = (F.col("score") >= THRESHOLD).cast("int")
    return scored.select("doc_id", held_out().alias("held_out"), "score", toxic.alias("predicted"))
