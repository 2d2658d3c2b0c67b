"""Personal data in texts, found by weak supervision.

Strict patterns find e-mail addresses, IP addresses, card and phone numbers;
those spans are always kept.  Looser patterns propose further candidates.
No one has labelled them, so five labelers vote on each candidate: its
pattern, a validity check, a gazetteer of known prefixes, the words before
it and the characters around it.  Expectation-maximisation estimates from
the votes how reliable each labeler is, and a logistic span classifier is
trained on the resulting probabilities.

All of this needs only how often each combination of kind, votes and shape
occurs.  Spark counts the combinations over the whole corpus; there are a few
thousand at most, whatever its size.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from immolytics.sources.tables import read_dataset

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind: string, start: int, end: int, strict: boolean, signs: string>>"
_SPANS_ARROW = pa.list_(
    pa.struct(
        {"kind": pa.string(), "start": pa.int32(), "end": pa.int32(), "strict": pa.bool_(), "signs": pa.string()}
    )
)

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match never starts or stops inside a run of digits, so the other starts need no try.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_LOOSE_PHONE = re.compile(r"(?<![0-9+])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])")
_LOOSE_EMAIL = re.compile(r"[\[(] ?at ?[\])]", re.IGNORECASE)
_LOOSE_LOCAL = re.compile(r"[A-Za-z0-9._%+-]{1,64} ?$")
_LOOSE_DOMAIN = re.compile(r" ?[A-Za-z0-9-]{1,63}(?: ?(?:\.|[\[(] ?dot ?[\])]) ?[A-Za-z0-9-]{1,63})+", re.IGNORECASE)

# First digits of card numbers by the large issuers.
CARD_PREFIXES = ("2", "34", "35", "36", "37", "38", "4", "51", "52", "53", "54", "55", "60", "62", "64", "65")
# Country calling codes with many numbers.
CALLING_CODES = ("1", "7", "20", "27", "30", "31", "32", "33", "34", "39", "41", "43", "44", "45", "46", "47", "48", "49", "52", "55", "61", "81", "86", "90", "91")
DOMAIN_ENDS = ("com", "org", "net", "edu", "gov", "info", "de", "fr", "es", "it", "uk", "eu", "ch", "at")
# First numbers of addresses that belong to no single machine on the internet.
SHARED_NETWORKS = ("0", "10", "127", "255")
HINTS = {
    "email": ("mail", "contact", "kontakt", "correo", "write"),
    "ip": ("ip", "address", "host", "server", "login"),
    "card": ("card", "visa", "credit", "karte", "carte", "tarjeta", "account"),
    "phone": ("phone", "tel", "call", "fax", "mobil", "contact"),
}
AGAINST = ("version", "token", "isbn", "key", "order", "hash", "release", "=")
LABELERS = ("pattern", "valid", "gazetteer", "context", "edges")
ROUNDS = 50


def luhn(digits: str) -> bool:
    """The check digit rule of card numbers."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right.  Starts at the ``@`` signs and reads
    backwards, which takes time in proportion to the text."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and _LOCAL.match(text, start - 1):
            start -= 1
        domain = _DOMAIN.match(text, at + 1)
        if start < at and domain:
            end = domain.end()
            yield start, end
        at = text.find("@", at + 1)


def _valid(kind: str, found: str) -> bool:
    """The exact rule that a strict span of ``kind`` meets beside its pattern."""
    if kind == "ip":
        return all(int(part[-4:]) <= 255 and len(part.lstrip("0")) <= 3 for part in found.split("."))
    digits = _digits(found)
    if kind == "card":
        return 14 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 10 <= len(digits) <= 15


def _known(kind: str, found: str) -> bool:
    """Whether the gazetteer of ``kind`` has how the span begins or ends."""
    if kind == "email":
        return found.lower().rstrip(")] ").endswith(DOMAIN_ENDS)
    if kind == "ip":
        return found.split(".")[0] not in SHARED_NETWORKS
    return _digits(found).startswith(CARD_PREFIXES if kind == "card" else CALLING_CODES)


def _signs(text: str, kind: str, start: int, end: int, strict: bool) -> str:
    """The labelers' votes (``+`` for, ``-`` against, ``0`` abstained) and
    the shape of a candidate, as one short string."""
    found, before = text[start:end], text[max(0, start - 30) : start].lower()
    hint = 1 if any(h in before for h in HINTS[kind]) else -1 if any(a in before for a in AGAINST) else 0
    around = text[max(0, start - 1) : start] + text[end : end + 1]
    votes = (1 if strict else 0, 1 if _valid(kind, found) else -1, 1 if _known(kind, found) else -1, hint, -1 if re.search(r"[\w@=/]", around) else 1)
    shape = min(9, len(_digits(found)) // 2) if kind in ("card", "phone") else 0
    return f"{kind}:{''.join('-0+'[v + 1] for v in votes)}:{shape}"


def find_spans(text: str | None) -> list[tuple[str, int, int, bool, str]]:
    """(kind, start, end, strict, signs) of all strict spans and of the
    candidates that overlap none of them, by start and kind.  Positions count
    characters; the end is exclusive."""
    text = text or ""
    strict, loose = [("email", *s) for s in _emails(text)], []
    for kind, pattern in (("ip", _IP), ("card", _CARD), ("phone", _PHONE)):
        for match in pattern.finditer(text):
            if _valid(kind, match[0]):
                strict.append((kind, *match.span()))
            elif kind != "card" or 13 <= len(_digits(match[0])) <= 19:
                loose.append((kind, *match.span()))
    loose += [("phone", *m.span()) for m in _LOOSE_PHONE.finditer(text)]
    for match in _LOOSE_EMAIL.finditer(text):
        local = _LOOSE_LOCAL.search(text[max(0, match.start() - 65) : match.start()])
        if local and (domain := _LOOSE_DOMAIN.match(text, match.end())):
            loose.append(("email", match.start() - len(local[0]), domain.end()))
    taken: list[list[int]] = []  # what strict spans cover, without overlaps
    for _, start, end in sorted(strict, key=itemgetter(1)):
        if taken and start < taken[-1][1]:
            taken[-1][1] = max(end, taken[-1][1])
        else:
            taken.append([start, end])
    found, last = [(*span, True) for span in strict], 0
    for kind, start, end in sorted(loose, key=lambda s: (s[1], KINDS.index(s[0]))):
        after = bisect_right(taken, start, key=itemgetter(1))
        if start >= last and (after == len(taken) or end <= taken[after][0]):
            found.append((kind, start, end, False))
            last = end
    found.sort(key=lambda s: (s[1], KINDS.index(s[0])))
    return [(k, s, e, strict, _signs(text, k, s, e, strict)) for k, s, e, strict in found]


def _candidates(texts: pa.Array) -> pa.Array:
    names = ("kind", "start", "end", "strict", "signs")
    return pa.array(([dict(zip(names, s)) for s in find_spans(t.as_py())] for t in texts), _SPANS_ARROW)


def candidates(text: Column) -> Column:
    """All strict spans and further candidates of a text."""
    return F.arrow_udf(_candidates, SPANS).asNondeterministic()(text)


def _votes(signs: list[str]) -> np.ndarray:
    return np.array([["-0+".index(v) for v in s.split(":")[1]] for s in signs])


def reliabilities(signs: list[str], counts: np.ndarray) -> np.ndarray:
    """Probability that each combination of signs is personal data, by
    expectation-maximisation over the labelers' votes, one kind at a time."""
    kinds, votes = np.array([s.split(":")[0] for s in signs]), _votes(signs)
    truth = np.clip(0.5 + 0.2 * (votes - 1).sum(axis=1), 0.05, 0.95)
    for kind in KINDS:
        own = kinds == kind
        for _ in range(ROUNDS if own.any() else 0):
            scores = []
            for belief in (truth[own], 1 - truth[own]):
                weight = counts[own] * belief
                score = np.log(weight.sum() + 1)
                for j in range(len(LABELERS)):
                    tally = np.bincount(votes[own, j], weight, minlength=3) + 1
                    score = score + np.log(tally / tally.sum())[votes[own, j]]
                scores.append(score)
            truth[own] = 1 / (1 + np.exp(np.clip(scores[1] - scores[0], -30, 30)))
    return truth


def _features(signs: list[str]) -> np.ndarray:
    """One column per kind, per vote of a labeler and per shape."""
    kinds = np.array([KINDS.index(s.split(":")[0]) for s in signs])
    shapes = np.array([int(s.split(":")[2]) for s in signs])
    return np.hstack([np.eye(len(KINDS))[kinds], *np.eye(3)[_votes(signs).T], np.eye(10)[shapes]])


def train(signs: list[str], counts: np.ndarray) -> set[str]:
    """The combinations of signs that the span classifier accepts."""
    if not signs:
        return set()
    truth, inputs = reliabilities(signs, counts), _features(signs)
    weights, share = np.zeros(inputs.shape[1]), counts / counts.sum()
    for _ in range(2000):
        guess = 1 / (1 + np.exp(-inputs @ weights))
        weights += inputs.T @ (share * (truth - guess)) - 1e-4 * weights
    return {s for s, value in zip(signs, inputs @ weights) if value > 0}


def _accepted(documents: DataFrame, text: str) -> list[str]:
    """The combinations of signs that the classifier, trained on these
    documents, takes for personal data."""
    every = documents.select(F.explode(candidates(F.col(f"`{text}`"))).alias("span"))
    counted = every.groupBy("span.signs").count().orderBy("signs").collect()
    return sorted(train([r["signs"] for r in counted], np.array([r["count"] for r in counted], float)))


def with_spans(documents: DataFrame, text: str = "text", name: str = "spans") -> DataFrame:
    """``documents`` with the personal data of ``text`` as an array of spans
    in the column ``name``: every strict span and the candidates that the
    classifier, trained on these documents, accepts.

    Null and empty texts have no spans; all other columns stay.
    """
    accepted = _accepted(documents, text)
    keep = lambda span: span["strict"] | span["signs"].isin(accepted)
    return documents.withColumn(name, candidates(F.col(f"`{text}`"))).withColumn(name, F.filter(name, keep))


def mask(text: str, spans: list[tuple]) -> str:
    """The text with each span (kind, start, end, ...) replaced by its kind,
    such as ``<EMAIL>``; spans that overlap give one replacement."""
    parts, end = [], 0
    for kind, start, stop, *_ in spans:
        if start >= end:
            parts += [text[end:start], f"<{kind.upper()}>"]
        end = max(end, stop)
    return "".join([*parts, text[end:]])


def with_masked_text(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with the personal data that ``with_spans`` finds in
    ``text`` replaced by its kind.

    Spans are found and replaced in one go, so no text enters a Python process
    twice.  A null text stays null; all other columns stay.
    """
    accepted = set(_accepted(documents, text))

    def masked(texts: pa.Array) -> pa.Array:
        personal = lambda t: [s for s in find_spans(t) if s[3] or s[4] in accepted]
        return pa.array((mask(t.as_py(), personal(t.as_py())) if t.is_valid else None for t in texts), pa.string())

    return documents.withColumn(text, F.arrow_udf(masked, "string").asNondeterministic()(F.col(f"`{text}`")))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of all spans, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's counts of strict spans per kind, a digest of these
    and the list of all spans."""
    documents = read_dataset(spark, data_dir, "documents").select("doc_id", "text")
    strict = F.filter("spans", lambda s: s["strict"])
    count = lambda kind: F.size(F.filter("spans", lambda s: s["strict"] & (s["kind"] == kind))).cast("bigint")
    return with_spans(documents).select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(listed(strict), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
