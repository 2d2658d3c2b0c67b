"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger keeps what was
measured and one bit per failed rule, so a policy (a versioned set of
rules) is a bit mask applied afterwards, and the effect of dropping a rule
is a sum over the ledger instead of another pass over the texts.

Everything is a row-wise Spark expression: no shuffle, no Python in tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from immolytics.sources.tables import read_dataset

SPACE = "[ \\t-\\r]+"
SYMBOLS = "[#*$%&|<>]+"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")

# Rule name -> whether a document with these measures fails.  A rule's bit is
# its position here: append new rules, never reorder.
RULES = {
    "few_words": lambda m: m["n_words"] < 50,
    "repeated_words": lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"],
    "symbols": lambda m: 10 * m["n_symbols"] > m["n_words"],
    "repeated_lines": lambda m: 2 * m["n_dup_lines"] > m["n_lines"],
    "word_length": lambda m: (m["word_chars"] < 2 * m["n_words"]) | (m["word_chars"] > 15 * m["n_words"]),
}
BASE = ("few_words", "repeated_words")
POLICIES = {"base": BASE, "2024-1": (*BASE, "symbols"), "2024-2": tuple(RULES)}
CURRENT = "2024-2"


def mask(rules: tuple[str, ...]) -> int:
    """The bits of ``rules``."""
    return sum(1 << list(RULES).index(r) for r in rules)


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once per row, however often
    ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def repeated_words(words: Column) -> Column:
    """Number of words covered by three-word windows that occur at least
    twice in ``words``, first occurrences included.

    Each window becomes one number, its hash above its position, so equal
    windows are neighbours after a plain sort.  Neighbours with equal hashes
    are compared word by word.
    """

    def count(w: Column) -> Column:
        shift = F.length(F.bin(F.size(w)))
        window = lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2))
        pack = lambda i: F.call_function("shiftleft", window(i), shift).bitwiseOR(i.cast("bigint"))
        place = lambda k: k.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("bigint"), shift) - 1).cast("int")

        def same(a: Column, b: Column) -> Column:
            hashes = F.call_function("shiftright", a.bitwiseXOR(b), shift) == 0
            texts = [F.get(w, place(a) + j) == F.get(w, place(b) + j) for j in range(3)]
            return hashes & texts[0] & texts[1] & texts[2]

        def places(k: Column) -> Column:
            hit = lambda x, i: F.coalesce(same(x, F.get(k, i + 1)), F.lit(False)) | F.coalesce(
                same(x, F.get(k, i - 1)), F.lit(False)
            )
            return F.sort_array(F.transform(F.filter(k, hit), place))

        def covered(p: Column) -> Column:
            new = F.transform(p, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(p, i + 1) - x, F.lit(3))))
            return F.aggregate(new, F.lit(0).cast("bigint"), lambda total, x: total + x)

        keys = F.sort_array(F.transform(F.sequence(F.lit(0), F.size(w) - 3), pack))
        return F.when(F.size(w) < 4, F.lit(0).cast("bigint")).otherwise(let(let(keys, places), covered))

    return let(words, count)


def measures(text: Column) -> Column:
    """Struct of the ``MEASURES`` of a text; a null or empty text has zeros."""
    text = F.coalesce(text, F.lit(""))
    long = lambda c: c.cast("bigint")

    def of_words(words: Column, lines: Column) -> Column:
        return F.struct(
            long(F.size(words)).alias("n_words"),
            long(F.length(F.array_join(words, ""))).alias("word_chars"),
            long(F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).alias("n_symbols"),
            long(F.size(lines)).alias("n_lines"),
            long(F.size(lines) - F.size(F.array_distinct(lines))).alias("n_dup_lines"),
            repeated_words(words).alias("n_repeat_words"),
        )

    words = F.array_remove(F.split(text, SPACE), "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike("[^ \\t-\\r]"))
    return let(words, lambda w: let(lines, lambda x: of_words(w, x)))


def with_ledger(documents: DataFrame, text: str = "text", ledger: str = "ledger") -> DataFrame:
    """``documents`` with a struct column ``ledger``: the measures of the
    text and ``failed``, the bits of the rules it fails.  All other columns
    stay; a column already called ``ledger`` is replaced."""
    return documents.withColumn(ledger, let(measures(F.col(f"`{text}`")), _entry))


def _entry(measured: Column) -> Column:
    bits = [F.when(fails(measured), F.lit(1 << i)).otherwise(F.lit(0)) for i, fails in enumerate(RULES.values())]
    failed = reduce(Column.bitwiseOR, bits).cast("bigint")
    return F.struct(*[measured[m].alias(m) for m in MEASURES], failed.alias("failed"))


def passes(failed: Column, policy: str = CURRENT) -> Column:
    """Whether a document with these failure bits passes ``policy``."""
    return failed.bitwiseAND(F.lit(mask(POLICIES[policy])).cast("bigint")) == 0


def ablations(ledger: DataFrame, failed: str = "failed", policy: str = CURRENT) -> DataFrame:
    """Per rule of ``policy``: documents failing it, and documents that only
    this rule rejects (those a policy without it would keep).

    The ledger is first counted per bit pattern, of which there are at most
    two to the number of rules.
    """
    patterns = ledger.groupBy(F.col(failed).bitwiseAND(F.lit(mask(POLICIES[policy]))).alias("bits")).count()
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(mask((r,))).alias("bit")) for r in POLICIES[policy]]))
    each = patterns.select("bits", "count", rules.alias("r")).select("bits", "count", "r.*")
    total = lambda hit: F.coalesce(F.sum(F.when(hit, F.col("count"))), F.lit(0))
    return each.groupBy("rule").agg(
        total(F.col("bits").bitwiseAND(F.col("bit")) != 0).alias("failing"),
        total(F.col("bits") == F.col("bit")).alias("only_this_rule"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its measures and whether it passes the base rules
    and the current policy."""
    ledger = with_ledger(read_dataset(spark, data_dir, "documents").select("doc_id", "text"))
    return ledger.select(
        "doc_id",
        *[f"ledger.{m}" for m in MEASURES if m != "n_lines"],
        (~passes(F.col("ledger.failed"), "base")).alias("base_failed"),
        passes(F.col("ledger.failed")).alias("kept"),
        F.col("ledger.n_lines"),
        F.col("ledger.failed").alias("failed_rules"),
    )
