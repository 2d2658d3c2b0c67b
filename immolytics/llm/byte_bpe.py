"""Byte-level BPE: texts to token ids and back.

A rank file lists the tokens as bytes with their ids; a lower id merges
first.  The tokenizers library works on characters, so every byte is written
as one printable character, and decoding turns the characters back into
bytes.  A token may hold a part of a character; decoding therefore joins the
bytes of all tokens before reading them as UTF-8.

The vocabulary is read once, where the job is started, and sent to the
tasks, which encode Arrow batches a few texts at a time.  The pieces of a text
are encoded separately and most of them come again, so a process remembers
the ids of recent pieces.
"""

from __future__ import annotations

import base64
import hashlib
import json
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from immolytics.sources.tables import read_dataset

# Splits a text into the pieces that are encoded separately.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# Characters encoded in one call of the library.
CHUNK = 1_000_000
# Different pieces whose ids a process remembers.
REMEMBERED = 400_000

_PIECES = regex.compile(PATTERN)


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself if it is printable in
    Latin-1 and no space, else the next free character from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


_WRITTEN = dict(enumerate(byte_characters()))


class ByteBpe:
    """A vocabulary as the tokenizers library takes it.  Only the definition
    is sent to tasks; each process builds the tokenizer when first used."""

    def __init__(self, ranks: dict[bytes, int]):
        characters = byte_characters()
        written = {token: "".join(characters[b] for b in token) for token in ranks}
        merges = [
            [written[token[:i]], written[token[i:]]]
            for token in sorted(ranks, key=ranks.get)
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        ]
        vocabulary = {written[t]: r for t, r in ranks.items()}
        model = {"type": "BPE", "ignore_merges": True, "vocab": vocabulary, "merges": merges}
        self.definition = json.dumps({"version": "1.0", "model": model})
        self._ready, self._known = None, {}

    @classmethod
    def from_file(cls, path: str) -> ByteBpe:
        """The vocabulary of a rank file: per line a token in base 64 and its id."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    def __getstate__(self) -> dict:
        return {"definition": self.definition, "_ready": None, "_known": {}}

    def _tokenizer(self) -> tuple[Tokenizer, dict[int, bytes]]:
        if self._ready is None:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
            tokenizer = Tokenizer.from_str(self.definition)
            byte_of = {c: b for b, c in enumerate(byte_characters())}
            tokens = {i: bytes(byte_of[c] for c in token) for token, i in tokenizer.get_vocab().items()}
            self._ready = tokenizer, tokens
        return self._ready

    def _learn(self, pieces: list[str]) -> None:
        """Encodes some pieces in one call and remembers their ids as bytes."""
        written = [piece.encode().decode("latin-1").translate(_WRITTEN) for piece in pieces]
        encoding = self._tokenizer()[0].encode(written, is_pretokenized=True, add_special_tokens=False)
        ids = np.array(encoding.ids, np.int32).tobytes()
        ends = 4 * np.cumsum(np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(pieces)))
        self._known.update(zip(pieces, (ids[i:j] for i, j in zip([0, *ends.tolist()], ends.tolist()))))

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The token ids of each text."""
        for chunk in chunks(texts):
            split = [_PIECES.findall(text) for text in chunk]
            pieces = set(chain.from_iterable(split))
            if len(self._known) + len(pieces) > REMEMBERED:
                self._known.clear()
            if new := list(pieces.difference(self._known)):
                self._learn(new)
            for own in split:
                yield np.frombuffer(b"".join(map(self._known.__getitem__, own)), np.int32)

    def offsets(self, text: str) -> list[tuple[int, int]]:
        """Where each token of the text starts and ends, in characters.  Tokens
        that hold parts of one character all name that character."""
        tokens = self._tokenizer()[1]
        ids = next(self.encode([text])).tolist()
        ends = np.cumsum([0, *(len(tokens[i]) for i in ids)])
        begins = np.frombuffer(text.encode(), np.uint8) & 0xC0 != 0x80
        character = np.cumsum(begins) - 1
        return [(int(character[i]), int(character[j - 1]) + 1) for i, j in zip(ends, ends[1:])]

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of the tokens, joined."""
        return b"".join(map(self._tokenizer()[1].__getitem__, ids.tolist()))


def chunks(texts: list[str]) -> Iterator[list[str]]:
    """Consecutive texts in lists of about ``CHUNK`` characters."""
    held: list[str] = []
    size = 0
    for text in texts:
        held.append(text)
        size += len(text)
        if size >= CHUNK:
            yield held
            held, size = [], 0
    yield held


def _listed(ids: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int32), *ids]))


def encoder(spark: SparkSession, bpe: ByteBpe):
    """A column function from texts to arrays of token ids; null and empty
    texts have none."""
    shared = spark.sparkContext.broadcast(bpe)

    def encode(texts: pa.Array) -> pa.Array:
        return _listed(list(shared.value.encode([t or "" for t in texts.to_pylist()])))

    return F.arrow_udf(encode, "array<int>").asNondeterministic()


def coder(spark: SparkSession, bpe: ByteBpe):
    """A column function from texts to a struct of their token ids (``ids``)
    and the text these decode to (``text``), both made by one process."""
    shared = spark.sparkContext.broadcast(bpe)

    def code(texts: pa.Array) -> pa.Array:
        ids = list(shared.value.encode([t or "" for t in texts.to_pylist()]))
        decoded = pa.array((shared.value.decode(i).decode("utf-8", "replace") for i in ids), pa.string())
        return pa.StructArray.from_arrays([_listed(ids), decoded], ["ids", "text"])

    return F.arrow_udf(code, "struct<ids: array<int>, text: string>").asNondeterministic()


def decoder(spark: SparkSession, bpe: ByteBpe):
    """A column function from arrays of token ids to texts.  Bytes that form
    no character, as when ids were cut off, become U+FFFD."""
    shared = spark.sparkContext.broadcast(bpe)

    def decode(ids: pa.Array) -> pa.Array:
        values = (i.values.to_numpy() if i.is_valid else np.zeros(0, np.int32) for i in ids)
        return pa.array([shared.value.decode(v).decode("utf-8", "replace") for v in values], pa.string())

    return F.arrow_udf(decode, "string").asNondeterministic()


DIGEST = "struct<n_tokens: bigint, ids_sha256: string, decoded_sha256: string>"


def round_trip(spark: SparkSession, bpe: ByteBpe):
    """A column function from texts to digests of their ids and of the bytes
    that the ids decode to, so that neither leaves the task."""
    shared = spark.sparkContext.broadcast(bpe)

    def digest(texts: pa.Array) -> pa.Array:
        numbers = _Numbers()
        rows = []
        for ids in shared.value.encode([t or "" for t in texts.to_pylist()]):
            listed = ",".join(map(numbers.__getitem__, ids.tolist())).encode()
            decoded = shared.value.decode(ids)
            rows.append((len(ids), hashlib.sha256(listed).hexdigest(), hashlib.sha256(decoded).hexdigest()))
        columns = zip(*rows) if rows else ([], [], [])
        types = (pa.int64(), pa.string(), pa.string())
        names = ["n_tokens", "ids_sha256", "decoded_sha256"]
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return F.arrow_udf(digest, DIGEST).asNondeterministic()


class _Numbers(dict):
    """Decimal numerals by number, each made once."""

    def __missing__(self, number: int) -> str:
        self[number] = numeral = str(number)
        return numeral


def vocabulary(folder: str | None = None) -> ByteBpe:
    """The multilingual vocabulary in ``folder`` (default: ``TOKENIZER_DIR``)."""
    return ByteBpe.from_file(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE))


def with_round_trip(documents: DataFrame, bpe: ByteBpe, text: str = "text", name: str = "tokens") -> DataFrame:
    """``documents`` with the digest struct of ``text`` in the column ``name``."""
    column: Column = round_trip(documents.sparkSession, bpe)(F.col(f"`{text}`"))
    return documents.withColumn(name, column)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token count with digests of its ids and of the bytes
    they decode to."""
    documents = read_dataset(spark, data_dir, "documents").select("doc_id", "text")
    return with_round_trip(documents, vocabulary()).select("doc_id", "tokens.*")
