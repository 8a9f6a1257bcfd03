"""Token ids of whole texts, by a byte-level BPE vocabulary read with the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession

from folioflow.llm.shipping import Shipped

#: A space before more white space: here a word's ids depend on what follows it.
_SPACE_RUN = re.compile(r" \s")
#: The same for Arrow, whose ``\s`` knows ASCII only.
_ARROW_SPACE_RUN = f" [{''.join(c for c in map(chr, range(0x3001)) if c.isspace())}]"
#: A line end that the splitter keeps as a piece of its own.
_LINE_END = re.compile(r"(?<=\S)\n(?=[^\W\d_])")
#: Punctuation that the splitter cuts off a word in one piece.
_TAIL = ".,;:!?#$%&*"


def _byte_letters() -> dict[int, str]:
    """The letter that byte-level BPE writes for each byte: visible ones stand for themselves."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(0x100 + i) for i, b in enumerate(hidden)}


class TextEncoder(Shipped):
    """Encodes texts word by word, and keeps the ids of words it has seen.

    A byte-level BPE splitter starts a new piece at every space that stands
    before a visible character, so the ids of a text are those of its
    space-led words in a row.  Texts with runs of white space are encoded in
    one go.  Either way the ids equal
    ``Tokenizer.encode(text, add_special_tokens=False).ids``.
    """

    def __init__(self, tokenizer_json: str, keep_words: int = 300_000):
        self._json, self._keep = tokenizer_json, keep_words
        self._tokenizer, self._words, self._pieces = None, {}, {}
        self._seen, self._seen_ids = pa.array([], pa.string()), pa.array([], pa.binary())

    def arguments(self) -> tuple:
        return self._json, self._keep

    def _load(self) -> None:
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(self._json)
        self._merge, self._letters = self._tokenizer.model.tokenize, _byte_letters()
        self._packed = [struct.pack("<I", i) for i in range(max(self._tokenizer.get_vocab().values()) + 1)]

    def _encode(self, text: str) -> bytes:
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def _piece(self, piece: str) -> bytes:
        """Ids of what the splitter keeps in one piece: only the merges are left to do."""
        known = self._pieces.get(piece)
        if known is None:
            if piece.isascii() and piece.isprintable():
                letters = piece.replace(" ", self._letters[0x20])
            else:
                letters = piece.encode().decode("latin-1").translate(self._letters)
            known = b"".join([self._packed[t.id] for t in self._merge(letters)])
            if len(piece) <= 40:
                self._pieces[piece] = known
        return known

    def _line(self, word: str, lead: str) -> bytes:
        stem = word.rstrip(_TAIL)
        if stem.isalpha() and (stem.isascii() or max(stem) <= "\u052f"):
            ids = self._piece(lead + stem)
            return ids + self._piece(word[len(stem):]) if len(stem) < len(word) else ids
        return self._encode(lead + word)

    def _word(self, word: str) -> bytes:
        """Ids of a word and the space before it.  It may hold many lines, if these have no spaces."""
        stem = word.rstrip(_TAIL)
        if stem.isascii() and stem.isalpha():  # most words
            known, lead, tail = self._pieces.get, " " + stem, word[len(stem):]
            ids = known(lead) or self._piece(lead)
            return ids + (known(tail) or self._piece(tail)) if tail else ids
        first, *others = _LINE_END.split(word)
        parts = [self._line(first, " ")]
        for line in others:
            parts += self._piece("\n"), self._line(line, "")
        return b"".join(parts)

    def __call__(self, text: str | None) -> bytes:
        """The ids as little-endian unsigned 32-bit integers; none for a null or empty text."""
        if not text:
            return b""
        if self._tokenizer is None:
            self._load()
        if _SPACE_RUN.search(text):
            return self._encode(text)
        head, *words = text.split(" ")
        known = self._words
        for kept in (known, self._pieces):
            if len(kept) > self._keep:
                kept.clear()
        parts = [self._encode(head)]
        for word in words:
            ids = known.get(word)
            if ids is None:
                ids = self._word(word)
                if len(word) <= 40:
                    known[word] = ids
            parts.append(ids)
        return b"".join(parts)

    def _ids_of(self, words: pa.StringArray) -> tuple[pa.BinaryArray, np.ndarray]:
        """Ids of words seen so far, and where those of ``words`` stand; each of these is a different one."""
        places = pc.index_in(words, value_set=self._seen)
        new = words.filter(places.is_null())
        ids = pa.concat_arrays([self._seen_ids, pa.array([self._word(word) for word in new.to_pylist()], pa.binary())])
        places = places.fill_null(-1).to_numpy().astype(np.int64)
        places[places < 0] = np.arange(len(self._seen), len(ids))
        self._seen, self._seen_ids = pa.concat_arrays([self._seen, new]), ids
        if self._seen.nbytes + ids.nbytes > 128 * self._keep:
            self._seen, self._seen_ids = self._seen[:0], ids[:0]
        return ids, places

    def batches(self, texts: pa.Array, end: int, most_bytes: int = 1 << 23) -> Iterator[pa.BinaryArray]:
        """The ids of many texts as by calling the encoder, and ``end`` after each.

        Arrow finds the different words of some ``most_bytes`` of text at a
        time, so each is looked up once.
        """
        if self._tokenizer is None:
            self._load()
        texts = pc.fill_null(texts.cast(pa.string()), "")
        sizes = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // most_bytes
        cuts = [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), len(texts)]
        for start, stop in zip(cuts, cuts[1:]):
            if stop > start:
                yield self._batch(texts.slice(start, stop - start), end)

    def _batch(self, texts: pa.StringArray, end: int) -> pa.BinaryArray:
        if len(self._pieces) > self._keep:
            self._pieces.clear()
        whole = pc.match_substring_regex(texts, _ARROW_SPACE_RUN)
        lists = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        starts = lists.offsets.to_numpy().astype(np.int64)
        starts, words = starts - starts[0], lists.flatten()
        heads = pc.if_else(whole, texts, words.take(pa.array(starts[:-1]))).to_pylist()
        words = words.dictionary_encode()
        ids, places = self._ids_of(words.dictionary)
        ids = pa.concat_arrays([ids, pa.array([*map(self._encode, heads), struct.pack("<I", end)], pa.binary())])
        order = places[words.indices.to_numpy()]
        order[starts[:-1]] = np.arange(len(ids) - 1 - len(heads), len(ids) - 1)
        order = np.insert(order, starts[1:], len(ids) - 1)
        flat = ids.take(pa.array(order))
        ends = np.frombuffer(flat.buffers()[1], np.int32)[np.r_[0, starts[1:] + np.arange(1, len(starts))]]
        return pa.BinaryArray.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(ends), flat.buffers()[2]])


def text_encoder(spark: SparkSession, tokenizer_path: str | None = None) -> Broadcast:
    """A ``TextEncoder`` for tasks: each Python worker keeps its own from task to task.

    ``tokenizer_path`` is a ``tokenizers`` JSON file that the driver can read;
    by default ``byte_bpe_50k.json`` in the folder that the environment
    variable TOKENIZER_DIR names.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(TextEncoder(file.read()))
