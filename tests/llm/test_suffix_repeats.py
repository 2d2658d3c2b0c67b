"""Long repeats of bytes against a plain search for every string."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from immolytics.llm import suffix_repeats
from tests.llm.rows import prose


def plain(texts: list[str | None], length: int = suffix_repeats.LENGTH) -> Counter:
    """(bytes, removed, spans, digest of the rest) of each text."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    found = Counter()
    for d in data:
        gone = bytearray(len(d) + 1)
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        spans = sum(gone[i] and not (i and gone[i - 1]) for i in range(len(d)))
        kept = bytes(c for c, g in zip(d, gone) if not g)
        found[len(d), sum(gone), spans, hashlib.sha256(kept).hexdigest()] += 1
    return found


def texts() -> list[str | None]:
    pick, line = random.Random(5), prose(9, 60)
    shared = line[:260]
    rows = [None, "", "short", "x" * 199, "y" * 200, "z" * 201, "na " * 400, "日本語" * 90, prose(1, 300), prose(1, 300)]
    # Repeats of 199 to 202 bytes, a passage that many texts share, and texts with a changed letter.
    rows += [prose(20 + i, 40) + shared[: 199 + i] + prose(30 + i, 40) for i in range(4)]
    rows += [prose(100 + i, pick.randrange(60)) + shared + prose(200 + i, pick.randrange(60)) for i in range(80)]
    long = prose(7, 2000)
    rows += [long[:at] + "#" + long[at + 1 :] for at in (10, 150, 5000, 5190, 9000)]
    return rows


def test_long_repeats(spark, tmp_path, monkeypatch):
    """Over several ranges of values, with keys that are null or repeated."""
    monkeypatch.setattr(suffix_repeats, "GROUP_BYTES", 20_000)
    rows = [(None if i % 9 == 0 else i // 2, t) for i, t in enumerate(texts())]
    spark.createDataFrame(rows, "doc_id long, text string").withColumn("pack", F.lit("own")).write.parquet(f"{tmp_path}/documents.parquet")
    got = suffix_repeats.document_long_repeats(spark, str(tmp_path)).collect()
    assert Counter(r[0] for r in got) == Counter(r[0] for r in rows)
    assert Counter(tuple(r)[1:] for r in got) == plain(texts())
    assert "packs_" not in str(spark.catalog.listTables())


@pytest.mark.parametrize("slice_starts,size", [(suffix_repeats.SLICE, 1000), (700, 7), (150, 1)])
def test_packs_and_slices_change_nothing(monkeypatch, slice_starts, size):
    monkeypatch.setattr(suffix_repeats, "SLICE", slice_starts)
    packs = [suffix_repeats.Pack(texts()[i : i + size]) for i in range(0, len(texts()), size)]

    def asked(all_sent: list[suffix_repeats.Suffixes]) -> list:
        family = suffix_repeats.Family()
        for sent in all_sent:
            family.add(sent)
        known = family.merged()
        return [known.states(sent.keys) for sent in all_sent]

    heads = asked([p.heads()[0] for p in packs])
    strings = asked([p.edges(h)[0] for p, h in zip(packs, heads)])
    got = Counter()
    for pack, h, s in zip(packs, heads, strings):
        gone = pack.removed(h, s)
        for begin, end in zip(pack.bounds, pack.bounds[1:]):
            own = gone[begin:end]
            spans = int((own[1:] & ~own[:-1]).sum() + own[:1].sum())
            got[int(end - begin), int(own.sum()), spans, hashlib.sha256(pack.codes[begin:end][~own].tobytes()).hexdigest()] += 1
    assert got == plain(texts())


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert suffix_repeats.without_long_repeats(none).collect() == []


def test_levels_grow_geometrically():
    """However many batches come, few arrays remain, and all repeats are known."""
    pick = suffix_repeats.np.random.default_rng(1)
    family, everything = suffix_repeats.Family(), []
    for _ in range(200):
        keys = pick.integers(0, 30_000, 100).astype(suffix_repeats.np.uint64)
        everything += keys.tolist()
        family.add(suffix_repeats.Suffixes(keys, suffix_repeats.np.full(100, 2, suffix_repeats.np.uint32)))
        assert len(family.levels) <= 12
    counts = Counter(everything)
    known = family.merged()
    assert known.states(known.keys).tolist() == [int(counts[k] > 1) for k in known.keys.tolist()]
