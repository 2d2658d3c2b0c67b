"""Small tables that the tests build.  All texts are made up for the tests."""

from __future__ import annotations

import random

WORDS = "the cat sat on a mat while seven brown foxes watched from under old trees near quiet river banks today".split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int) -> str:
    """Random words with line breaks, the same for the same seed."""
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(900)) + pick.choice(["", "", "", ".", ",", ".\n"]) for _ in range(words))


def odd_documents(spark):
    """Nulls in every column, empty and blank texts, one very long text,
    repeated rows and equal texts."""
    texts = [None, "", " \n\t ", "One", "Größe 日本 🎉", prose(1, 80), prose(1, 80), prose(2, 90), prose(3, 60_000), "na " * 500]
    rows = [(i, t, "en", "s1", len(t or "")) for i, t in enumerate(texts)]
    rows += [rows[5], (None, prose(4, 70), None, None, None), (None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)
