"""Byte-level BPE: texts to token ids and back.

A text is cut into pieces (words with the space before them, numbers,
punctuation, white space), and each piece into its bytes.  The bytes form a
doubly linked list, and a priority queue holds the ranks of all neighbours that
a merge rule joins.  The best rule is applied first, the leftmost place among
equals; entries whose symbols have changed since are skipped when they surface.
Decoding puts the vocabulary's strings in a row and reads them as UTF-8.

The vocabulary is a JSON file of the ``tokenizers`` library with a byte-level
BPE model, and the ids are those of ``encode(text, add_special_tokens=False)``.
"""

from __future__ import annotations

import json
import os
import unicodedata
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from folioflow.llm.shipping import Shipped
from folioflow.llm.tokens import _byte_letters

#: How byte-level BPE vocabularies cut a text into pieces.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def merge_pairs(symbols: list[int], ranks: dict[tuple[int, int], int], merged: list[int]) -> list[int]:
    """``symbols`` after all merges: ``ranks`` of the neighbours that merge, and the symbol each rank makes."""
    rank_of, span = ranks.get, len(symbols) + 1
    ids = [*symbols, None]  # None is the end, and what has gone into another symbol; no rule names it
    before, after = [*range(-1, span)], [*range(1, span + 2)]
    # An entry is one small number, rank * span + place: the least rank comes first, then the leftmost place.
    queue = [ranks[pair] * span + at for at, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
    heapify(queue)
    while queue:
        entry = heappop(queue)
        rank, left = entry // span, entry % span
        right = after[left]
        if rank_of((ids[left], ids[right])) != rank:
            continue  # a stale entry: one of its symbols has changed since
        ids[left] = symbol = merged[rank]
        ids[right] = None
        after[left] = beyond = after[right]
        before[beyond] = left
        rank = rank_of((symbol, ids[beyond]))
        if rank is not None:
            heappush(queue, rank * span + left)
        first = before[left]
        rank = rank_of((ids[first], symbol))
        if rank is not None:
            heappush(queue, rank * span + first)
    return [i for i in ids if i is not None]


class _Known(dict):
    """Ids of the pieces seen so far, as bytes; long or too many pieces are not kept."""

    def __init__(self, encode, keep: int):
        super().__init__()
        self._encode, self._keep = encode, keep

    def __missing__(self, piece: str) -> bytes:
        ids = array("i", self._encode(piece)).tobytes()
        if len(piece) <= 40:
            if len(self) >= self._keep:
                self.clear()
            self[piece] = ids
        return ids


class BytePairs(Shipped):
    """Encodes and decodes single texts; each Python worker builds its own from the file's text."""

    def __init__(self, tokenizer_json: str, keep_pieces: int = 300_000):
        self._json, self._keep, self._ready = tokenizer_json, keep_pieces, False

    def arguments(self) -> tuple:
        return self._json, self._keep

    def _load(self) -> None:
        from tokenizers import pre_tokenizers

        file = json.loads(self._json)
        vocab = file["model"]["vocab"]
        letters = {b: chr(b) for b in range(256)} | _byte_letters()
        self._bytes = [vocab[letters[b]] for b in range(256)]
        pairs = (m if isinstance(m, list) else m.split(" ") for m in file["model"]["merges"])
        pairs = [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        self._ranks, self._merged = {(a, b): rank for rank, (a, b, _) in enumerate(pairs)}, [c for *_, c in pairs]
        plain = {letter: byte for byte, letter in letters.items()}
        added = {token["content"]: token["id"] for token in file["added_tokens"]}
        self._strings = dict.fromkeys(range(max([*vocab.values(), *added.values()]) + 1), b"")
        for text, i in [*vocab.items(), *added.items()]:
            self._strings[i] = bytes(plain[c] for c in text) if all(c in plain for c in text) else text.encode()
        self._added = {text: np.array([i], "<i4").tobytes() for text, i in added.items()}
        longest = sorted(map(regex.escape, added), key=len, reverse=True)
        self._cut_added = regex.compile(f"({'|'.join(longest)})").split if added else lambda text: [text]
        self._cut = regex.compile(PIECES).findall
        self._cut_new = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
        self._known, self._usual, self._ready = _Known(self._merge, self._keep), set(), True

    def _merge(self, piece: str) -> list[int]:
        return merge_pairs([self._bytes[b] for b in piece.encode()], self._ranks, self._merged)

    def _pieces(self, text: str) -> list[str]:
        """Libraries know different versions of Unicode, so texts with characters newer than Python's are cut by ``tokenizers``."""
        if not text.isascii():
            new = {c for c in set(text) - self._usual if unicodedata.category(c) == "Cn"}
            if new:
                return [text[a:b] for _, (a, b) in self._cut_new(text)]
            self._usual.update(text)
        return self._cut(text)

    def encode(self, text: str | None) -> bytes:
        """The ids as little-endian 32-bit integers; none for a null or empty text."""
        if not text:
            return b""
        if not self._ready:
            self._load()
        known, ids = self._known, []
        for number, part in enumerate(self._cut_added(text)):
            ids += [self._added[part]] if number % 2 else map(known.__getitem__, self._pieces(part))
        return b"".join(ids)

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``.  Ids without a string add nothing; broken UTF-8 becomes U+FFFD."""
        if not self._ready:
            self._load()
        strings = self._strings
        try:
            found = b"".join(map(strings.__getitem__, ids))
        except KeyError:
            found = b"".join(strings.get(i, b"") for i in ids)
        return found.decode("utf-8", "replace")


def _few(batches: Iterator[pa.Array], rows: int = 1000) -> Iterator[pa.Array]:
    """The same rows in smaller batches, so that a task holds the ids of few long texts at a time."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


class Vocabulary:
    """Columns of token ids and of texts by one vocabulary file.

    ``tokenizer_path`` is a ``tokenizers`` JSON file that the driver can read;
    by default ``byte_bpe_50k.json`` in the folder that the environment
    variable TOKENIZER_DIR names.
    """

    def __init__(self, spark: SparkSession, tokenizer_path: str | None = None):
        path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
        with open(path, encoding="utf-8") as file:
            self._pairs = spark.sparkContext.broadcast(BytePairs(file.read()))

    def encode(self, text: Column | str) -> Column:
        """The ids of a text column as ``array<int>``; an empty array for null and empty texts."""
        pairs = self._pairs

        def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in _few(batches):
                ids = [pairs.value.encode(t) for t in texts.to_pylist()]
                ends = np.cumsum([0, *map(len, ids)]) // 4
                values = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(ids))])
                yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)

        return F.arrow_udf(run, "array<int>")(text)

    def decode(self, ids: Column | str) -> Column:
        """The text of an ``array<int>`` column; null for a null array."""
        pairs = self._pairs

        def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for rows in _few(batches):
                found = (row.values.to_numpy().tolist() if row.is_valid else None for row in rows)
                yield pa.array([None if ids is None else pairs.value.decode(ids) for ids in found], pa.string())

        return F.arrow_udf(run, "string")(ids)


def encoded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of every document's token ids and of the text decoded from them, to compare with other encoders.

    Columns: ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids
    joined by commas) and ``decoded_sha256``.  A null text counts as empty.
    """
    vocabulary = Vocabulary(spark)
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    ids = docs.select("doc_id", vocabulary.encode("text").alias("ids"))
    return ids.withColumn("text", vocabulary.decode("ids")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
