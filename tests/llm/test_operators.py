"""Each operator against a plain restatement of what it computes."""

from __future__ import annotations

import base64
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

import corpus_pipeline
from immolytics.llm import (
    byte_bpe,
    contamination,
    exact_repeats,
    personal_data,
    quality_rules,
    sharding,
    simhash,
    site_quality,
    toxicity,
    url_filter,
)
from immolytics.operators import components
from tests.llm.rows import odd_documents, prose

SPACE = r"[^\x20\x09-\x0D]+"


def collected(df) -> dict:
    return {r["doc_id"]: r for r in df.where("doc_id is not null").collect()}


def test_quality_measures_and_policies(spark):
    rows = collected(quality_rules.with_ledger(odd_documents(spark)))
    for row in rows.values():
        words = re.findall(SPACE, row.text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {i + j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in range(3)}
        lines = [x for x in (row.text or "").split("\n") if re.search(SPACE, x)]
        want = (len(words), sum(map(len, words)), len(lines), len(lines) - len(set(lines)), len(covered))
        ledger = row.ledger
        assert (ledger.n_words, ledger.word_chars, ledger.n_lines, ledger.n_dup_lines, ledger.n_repeat_words) == want
    assert rows[0].ledger.failed & quality_rules.mask(("few_words",))
    assert rows[9].ledger.failed & quality_rules.mask(("repeated_words",))
    assert rows[5].ledger.failed == 0


def test_ablations_count_what_one_rule_rejects(spark):
    few, symbols, both = (quality_rules.mask(r) for r in (("few_words",), ("symbols",), ("few_words", "symbols")))
    ledger = spark.createDataFrame([(0,), (few,), (few,), (symbols,), (both,)], "failed long")
    got = {r.rule: (r.failing, r.only_this_rule) for r in quality_rules.ablations(ledger).collect()}
    assert got["few_words"] == (3, 2)
    assert got["symbols"] == (2, 1)
    assert got["word_length"] == (0, 0)


def test_fingerprint_by_definition():
    text = "The CAT sat\ton the  mat Ä"
    words = ["the", "cat", "sat", "on", "the", "mat", "Ä"]
    hashes = [xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(5)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 5)
    assert simhash.fingerprint(text) % (1 << 64) == want
    assert simhash.fingerprint("One") % (1 << 64) == xxh64_intdigest("one", 42)
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0


@pytest.mark.parametrize("direct", [64, 2])
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, direct):
    """Clusters of fingerprints a few bits apart, compared directly and, with
    a low limit, through the values halfway."""
    monkeypatch.setattr(simhash, "DIRECT", direct)
    pick = np.random.default_rng(5)
    centres = pick.integers(-(1 << 63), 1 << 63, 12)
    prints = [int(c) ^ sum(1 << int(b) for b in set(pick.integers(0, 63, n))) for c in centres for n in pick.integers(0, 4, 25)]
    component = {i: i for i in range(len(prints))}
    for _ in prints:
        before = dict(component)
        for i, a in enumerate(prints):
            component[i] = min(component[j] for j, b in enumerate(prints) if ((a ^ b) & (1 << 64) - 1).bit_count() <= 2)
        if component == before:
            break
    got = simhash.near_duplicates(spark.createDataFrame(list(enumerate(prints)), "doc_id long, fingerprint long"))
    assert {r.doc_id: r.component_id for r in got.collect()} == component


def test_near_duplicates_link_over_rows_without_key(spark):
    prints = spark.createDataFrame([(1, 0), (None, 0b11), (2, 0b1111), (3, 0xFF << 40)], "doc_id long, fingerprint long")
    got = {r.fingerprint: r.component_id for r in simhash.near_duplicates(prints).collect()}
    assert got == {0: 1, 0b11: 1, 0b1111: 1, 0xFF << 40: 3}


def test_near_duplicates_are_dropped_row_by_row(spark):
    a, b, c = (prose(seed, 80) for seed in (11, 12, 13))
    docs = spark.createDataFrame([(None, a), (None, a.upper()), (3, b), (5, b.upper()), (5, c)], "doc_id long, text string")
    left = [(r.doc_id, r.text.lower()) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(left, key=str) == sorted([(None, a), (3, b), (5, c)], key=str)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(900, 901), (901, 901), (None, 5)], "a long, b long")
    got = {r.node: r.component for r in components.connected_components(links).collect()}
    assert got == {i: 0 for i in range(301)} | {900: 900, 901: 900}
    assert components.connected_components(links.limit(0)).count() == 0


@pytest.mark.parametrize("few", [contamination.FEW_TEXTS, 0])
def test_passages_equal_a_scan_of_every_window(spark, monkeypatch, few):
    """Also with more hits than are sent to all documents."""
    monkeypatch.setattr(contamination, "FEW_TEXTS", few)
    passage = prose(8, 30)
    items = [(1, passage), (2, "Short Item 7"), (3, None), (4, passage), (None, "mat mat"), (5, "...")]
    texts = [None, "", passage, "x " + " ".join(passage.split()[4:18]), " ".join(passage.split()[:12]), "a short item, 7 mat-mat", prose(9, 50)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    for row in contamination.with_passages(documents, benchmark).collect():
        own, hit, found = words(row.text), set(), set()
        for item, text in items:
            sought = words(text)
            size = min(13, len(sought))
            windows = {tuple(sought[i : i + size]) for i in range(len(sought) - size + 1)} if sought else set()
            for i in range(len(own) - size + 1):
                if tuple(own[i : i + size]) in windows:
                    hit |= set(range(i, i + size))
                    found |= {str(item)} - {"None"}
        assert (row.passages.n_words, row.passages.hit, row.passages["items"]) == (len(own), sorted(hit), sorted(found))


def test_windows_with_equal_hashes_are_told_apart():
    """As if the hashes of all windows were the same."""
    texts = [prose(1, 30), prose(2, 30), prose(1, 30)]
    pack = exact_repeats.Pack([0, 1, 2], texts)
    first, hashes = pack.runs(exact_repeats.WINDOW)
    windows = exact_repeats.Distinct(np.zeros_like(hashes), pack.checks(first))
    words = [tuple(w for t in texts for w in t.split())[i : i + 13] for i in first]
    assert len(windows.values) == len(set(words)) == 2 * len(words) / 3
    assert [windows.which[words.index(w)] for w in words] == windows.which.tolist()


def test_repeats_equal_a_scan_in_order(spark, monkeypatch):
    monkeypatch.setattr(exact_repeats, "PACK_BYTES", 3000)
    shared = prose(20, 40).split()
    texts = [" ".join(prose(s, 60).split() + shared[s % 5 : 12 + s % 9] + prose(s + 50, 20).split()) for s in range(40)]
    documents = spark.createDataFrame(list(enumerate([*texts, texts[3], None, "", "x " * 40])), "doc_id long, text string")
    seen: dict = {}
    got = collected(exact_repeats.without_repeats(documents))
    for row in sorted(documents.collect()):
        words, gone = re.findall(SPACE, row.text or ""), set()
        for i in range(len(words) - 12):
            if seen.setdefault(tuple(words[i : i + 13]), row.doc_id) < row.doc_id:
                gone |= set(range(i, i + 13))
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        assert (got[row.doc_id].n_words, got[row.doc_id].n_removed, got[row.doc_id].kept) == (len(words), len(gone), kept)
    assert not [t.name for t in spark.catalog.listTables() if t.name.startswith("packs_")]


def test_strict_personal_data():
    """Made-up data; the second card number fails its check digit and the
    second address has a part above 255."""
    text = "Ä a.b@mail.example.com, 10.0.0.255 or 1.2.3.999; +49 (30) 1234-5678, 4111 1111 1111 1111, 4111111111111112"
    strict = [(kind, text[start:end]) for kind, start, end, is_strict, _ in personal_data.find_spans(text) if is_strict]
    assert strict == [
        ("email", "a.b@mail.example.com"),
        ("ip", "10.0.0.255"),
        ("phone", "+49 (30) 1234-5678"),
        ("card", "4111 1111 1111 1111"),
    ]
    assert not [s for s in personal_data.find_spans("1" * 200_000 + "@" * 1000) if s[3]]


def test_span_classifier_follows_reliable_labelers():
    signs = ["card:+++0+:8", "card:0--0-:8", "card:0-+0+:8"]
    accepted = personal_data.train(signs, np.array([500.0, 400.0, 20.0]))
    assert signs[0] in accepted and signs[1] not in accepted
    assert personal_data.train([], np.zeros(0)) == set()


def test_masking(spark):
    documents = spark.createDataFrame([(1, "write a.b@example.com now"), (2, None), (3, "none")], "doc_id long, text string")
    masked = personal_data.with_masked_text(documents)
    assert masked.columns == documents.columns
    assert {r.doc_id: r.text for r in masked.collect()} == {1: "write <EMAIL> now", 2: None, 3: "none"}


def test_masking_joins_overlapping_spans():
    spans = [("email", 2, 6), ("phone", 4, 9), ("ip", 10, 12)]
    assert personal_data.mask("0123456789abcd", spans) == "01<EMAIL>9<IP>cd"


def test_tokens_equal_the_rank_file(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE)
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, lines)}
    other = tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    bpe = byte_bpe.vocabulary()
    texts = ["", " ", "a  b\n\n c", "it's 1234 Größe 日本語 🎉🎉 <|endoftext|>", "  x\x00", "z" * 5000, prose(1, 200)]
    for text, ids in zip(texts, bpe.encode(texts), strict=True):
        assert ids.tolist() == other.encode_ordinary(text)
        assert bpe.decode(ids) == text.encode()
        for (start, end), token in zip(bpe.offsets(text), ids.tolist(), strict=True):
            assert other.decode_single_token_bytes(token) in text[start:end].encode()
    coded = odd_documents(spark).withColumn("ids", byte_bpe.encoder(spark, bpe)("text"))
    decoded = coded.withColumn("again", byte_bpe.decoder(spark, bpe)("ids"))
    assert all(r.again == (r.text or "") for r in decoded.collect())


def test_toxicity_on_unseen_misspellings():
    """Trained on two invented insults, tested on spellings it never saw, in
    other texts than those trained on."""
    plain = lambda seed: re.sub("[0-9]", "", prose(seed, 150))
    insult = lambda seed, word: f"{plain(seed)} you {word} {plain(seed + 20_000)}"
    toxic = [insult(s, "grumblefist" if s % 2 else "snortwaddle") for s in range(150)]
    clean = [insult(s + 5000, "there") for s in range(150)]
    model = toxicity.fit(toxic + clean, [1] * 150 + [0] * 150)
    misspelt = ["grumblefizt", "snortwadle", "grumblfist", "snortwaddel", "grumbelfist"]
    bad = [model.score(insult(s, w)) for s, w in enumerate(misspelt, 8000)]
    good = [model.score(insult(s, "there")) for s in range(9000, 9050)]
    assert min(bad) >= toxicity.THRESHOLD > max(good)
    assert 0 <= model.score(None) == model.score("") <= 1
    assert model.score("qzxv jwqk") == pytest.approx(model.score(""))  # never seen: says nothing


def test_toxicity_without_labels():
    assert 0 < toxicity.fit([], []).score("anything") < 1


def test_shards_are_gapless_even_and_uniform(spark):
    for rows, part_rows in ((1003, 40), (3, 10), (0, 10)):
        slots = defaultdict(list)
        for r in sharding.shuffled_shards(spark.range(rows), 7, part_rows=part_rows).collect():
            slots[r.shard].append(r.slot)
        sizes = [len(slots[s]) for s in range(7)]
        assert sum(sizes) == rows and max(sizes) - min(sizes) <= 1
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    matrix = sharding.communication_matrix(np.array([5, 0, 2_000_000_000]), np.array([1_000_000_003, 1_000_000_002]))
    assert matrix.sum(axis=0).tolist() == [1_000_000_003, 1_000_000_002]
    assert matrix.sum(axis=1).tolist() == [5, 0, 2_000_000_000]


def test_site_quality_shrinks_small_sections(spark):
    junk = "%% ## " * 60
    rows = [(i, junk if i % 10 < (8 if i < 200 else 1) else prose(i, 100), "bad" if i < 200 else "good") for i in range(400)]
    rows += [(400, prose(400, 100), "tiny"), (401, None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    labels = spark.createDataFrame([(i, int(not t.startswith("%"))) for i, t, _ in rows[:400]], "doc_id long, quality int")
    got = {r.doc_id: r for r in site_quality.with_site_quality(documents, labels, documents["source"], documents["source"]).collect()}
    assert len(got) == 402
    assert got[8].expected < got[400].expected < got[209].expected
    right = [(got[i].score >= 0.5) == (not t.startswith("%")) for i, t, _ in rows[:400]]
    assert np.mean(right) > 0.95


def test_url_parts_and_rules(spark):
    urls = {
        "HTTP://A.Example.ORG/es/1?x=/en/": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org/en/12#t": ("example.org", "/en/12", "example.org/en/1", "block"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://x.com/fr/?a": ("x.com", "/fr/", "com/fr/", "allow"),
        "http://x.org?a=/": ("x.org", "", None, "allow"),
        "no address": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "http://cheap-pills.net/": ("cheap-pills.net", "/", None, "block"),
        "http://thecheappills.net/": ("thecheappills.net", "/", None, "block"),
    }
    many = [f"http://site{c}.net/en/{i}" for i in range(40) for c in "abc"] + ["http://cheap-pills.net/buy"] * 9 + ["http://sitea.net/the/"] * 9
    pages = spark.createDataFrame([(u,) for u in [*urls, *many]], "url string")
    got = {r.url: (r.host, r.path, r.rule, r.verdict) for r in url_filter.with_verdict(pages).collect()}
    assert {u: got[u] for u in urls} == urls


def test_rare_words_keep_their_odds(spark):
    """A word used once still counts beside more than 100,000 frequent ones."""
    words = [f"{i:06}".translate(str.maketrans("0123456789", "bcdfghjklm")) for i in range(100_010)]
    common = ["http:///" + "/".join(half) for half in (words[::2], words[1::2])]
    pages = spark.createDataFrame([(u,) for u in ["http://escort/", *common, *common]], "url string")
    got = {r.host: r.verdict for r in url_filter.with_verdict(pages).select("host", "verdict").collect()}
    assert got == {"escort": "block", "": "allow"}


def test_segmentation():
    segmenter = url_filter.Segmenter({"cheap": 3, "pills": 5, "the": 100, "he": 4})
    assert segmenter.split("thecheappills") == ["the", "cheap", "pills"]
    assert "".join(segmenter.split("qx" * 30)) == "qx" * 30
    assert segmenter.split("") == []
    long = "donaudampfschifffahrtsgesellschaft"
    assert url_filter.Segmenter({long: 2, "donau": 3}).split("donau" + long) == ["donau", long]


def test_long_addresses(spark):
    """Runs of thousands of letters, alone and in company, are judged like any
    others; the filter passes every counted word."""
    pick = random.Random(1)
    runs = ["".join(pick.choice("abcdefghijklmnop") for _ in range(pick.randrange(1000, 3000))) for _ in range(300)]
    urls = [f"http://h/{run}" for run in runs] + [f"http://{runs[0]}casino{runs[1]}.net/", *["http://casino.net/"] * 200, *["http://fine.net/a"] * 400]
    got = url_filter.with_verdict(spark.createDataFrame([(u,) for u in urls], "url string").withColumn("_host", F.lit("own")))
    verdicts = {(r.url, r._host): r.verdict for r in got.collect()}
    assert {u for (u, own), v in verdicts.items() if v == "block"} == {"http://casino.net/", urls[300]}
    assert {own for _, own in verdicts} == {"own"}

    words = ["a", "see", "casinos", "gluecksspiel", "gluecksspiele", runs[2]]
    bits = np.zeros(1 << url_filter.FILTER_BITS, bool)
    bits[[place for word in words for place in url_filter.WordFilter.places(word)]] = True
    known = url_filter.WordFilter(bits, [len(w) for w in words])
    assert set(words) <= set(known.pieces("x" + "".join(words) + "y"))
    assert len(known.pieces(runs[5])) < 20


def test_words_that_keep_company_with_seeds(spark):
    """A page is blocked for words that stand beside seed words elsewhere,
    though it has none itself."""
    urls = [f"http://s{i}.net/jackpot/casino/" for i in range(30)] + [f"http://s{i}.net/garden/tools/" for i in range(60)]
    pages = spark.createDataFrame([(u,) for u in [*urls, "http://new.net/jackpot/", "http://new.net/garden/"]], "url string")
    got = {r.url: r.verdict for r in url_filter.with_verdict(pages).collect()}
    assert got["http://new.net/jackpot/"] == "block" and got["http://new.net/garden/"] == "allow"


@pytest.mark.parametrize("good,bad,drawn", [(5, 7, 6), (40, 3, 20), (2 * 10**12, 10**12, 12)])
def test_draws_follow_the_exact_distribution(good, bad, drawn):
    generator, times = np.random.default_rng(6), 20_000
    found = Counter(sharding.draw(generator, good, bad, drawn) for _ in range(times))
    for k in range(drawn + 1):
        exact = math.comb(good, k) * math.comb(bad, drawn - k) / math.comb(good + bad, drawn)
        assert abs(found[k] - times * exact) <= 5 * math.sqrt(times * exact) + 1e-9 + (exact > 0)


def test_every_window_keeps_a_fingerprint():
    """Even if all fingerprints pass, the windows around them are all there are."""
    text = contamination.Text(prose(12, 200))
    everything = np.ones(1 << contamination.FILTER_BITS, bool)
    found = text.candidates(everything, [1, 3, 7, 13, 500])
    assert found == {size: list(range(text.count - size + 1)) for size in (1, 3, 7, 13)}


def test_helper_columns_do_not_clash(spark):
    names = ("_shared", "_component", "_row", "_part", "_target")
    documents = odd_documents(spark).withColumns({name: F.lit("own") for name in names})
    for got in (simhash.near_duplicates(simhash.with_fingerprint(documents)), sharding.shuffled_shards(documents, 3)):
        assert {tuple(r[n] for n in names) for r in got.collect()} == {("own",) * len(names)}
