"""Encoding texts to the tokens of a byte-level BPE vocabulary, and decoding them.

A text is cut into words by a fixed pattern, and each word starts as single bytes.  Of all neighbours, those whose merge
was learnt first are joined, the leftmost first, until none can be.  For a short word this needs no more than two
contiguous lists, the borders of its parts and the rank of each neighbouring pair: find the lowest rank, delete the border
there and look up the ranks beside it anew.  Words over ``LONG_WORD`` bytes keep their pairs in a heap instead, so that a word of
a million letters doesn't take a million scans.

Each process remembers the ids of the words that it has met, up to ``WORDS_KEPT``.  Added tokens of the vocabulary, such as
an end of text, are recognised inside texts and keep their own ids.  A null text counts as empty; an empty text has no tokens.
"""

from __future__ import annotations

import heapq
import json
import os
from array import array
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

LONG_WORD = 256
WORDS_KEPT = 500_000
SLICE_CHARS = 1 << 20

# How byte-level vocabularies cut texts: contractions, letters, digits and other signs, each with one space before it.
# White space is that of Unicode; some pattern libraries also count the separators U+001C to U+001F, this one must not.
WHITE = r"\p{White_Space}"
WORD = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{WHITE}\p{{L}}\p{{N}}]+|{WHITE}+(?![^{WHITE}])|{WHITE}+"
)
WORD_END = regex.compile(rf"[^{WHITE}](?={WHITE})")

NO_MERGE = 1 << 40


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files, with its byte: itself where it can be printed
    and isn't white, and the next free character from U+0100 on otherwise."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


class WordIds(dict):
    """The ids of each word, found when it is first asked for."""

    def __init__(self, encode):
        self.encode = encode

    def __missing__(self, word: str) -> tuple[int, ...]:
        ids = tuple(self.encode(word.encode()))
        if len(word) <= LONG_WORD:
            self[word] = ids
        return ids


class PairEncoder:
    """Encodes and decodes by a vocabulary file of the ``tokenizers`` library."""

    def __init__(self, vocabulary: bytes):
        found = json.loads(vocabulary)
        if found["model"]["type"] != "BPE" or found["normalizer"] or found["pre_tokenizer"]["type"] != "ByteLevel":
            raise ValueError("not a byte-level BPE vocabulary")
        byte = byte_characters()
        to_bytes = lambda token: bytes(byte[c] for c in token)
        pairs = (m.split(" ") if isinstance(m, str) else m for m in found["model"]["merges"])
        self.ranks = {(to_bytes(left), to_bytes(right)): rank for rank, (left, right) in enumerate(pairs)}
        self.ids = {to_bytes(token): i for token, i in found["model"]["vocab"].items()}
        added = found["added_tokens"]
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added):
            raise ValueError("added tokens that take in their surroundings are not supported")
        self.added = {t["content"]: t["id"] for t in added}
        longest_first = sorted(self.added, key=len, reverse=True)
        self.added_pattern = regex.compile("|".join(map(regex.escape, longest_first))) if added else None
        self.bytes = {i: token for token, i in self.ids.items()} | {i: t.encode() for t, i in self.added.items()}
        self.words = WordIds(self.word_ids)

    def word_ids(self, word: bytes) -> list[int]:
        borders = self.borders(word) if len(word) <= LONG_WORD else self.long_borders(word)
        return [self.ids[word[a:b]] for a, b in zip(borders, borders[1:])]

    def borders(self, word: bytes) -> list[int]:
        """Where the tokens of a short word begin, and its end."""
        rank = self.ranks.get
        borders = list(range(len(word) + 1))
        ranks = [rank((word[i : i + 1], word[i + 1 : i + 2]), NO_MERGE) for i in range(len(word) - 1)]
        while ranks and (lowest := min(ranks)) < NO_MERGE:
            at = ranks.index(lowest)
            del borders[at + 1], ranks[at]
            start, end = borders[at], borders[at + 1]
            joined = word[start:end]
            if at < len(ranks):
                ranks[at] = rank((joined, word[end : borders[at + 2]]), NO_MERGE)
            if at:
                ranks[at - 1] = rank((word[borders[at - 1] : start], joined), NO_MERGE)
        return borders

    def long_borders(self, word: bytes) -> list[int]:
        """The same for a long word, with the pairs in a heap by rank and place."""
        size = len(word)
        after = array("q", range(1, size + 2))  # where each part ends; 0 once it has been joined to the one before
        before = array("q", range(-1, size))

        def rank(at: int) -> int:
            middle = after[at]
            if not middle or middle >= size:
                return NO_MERGE
            return self.ranks.get((word[at:middle], word[middle : after[middle]]), NO_MERGE)

        heap = [r * NO_MERGE + at for at in range(size - 1) if (r := rank(at)) < NO_MERGE]
        heapq.heapify(heap)
        while heap:
            lowest, at = divmod(heapq.heappop(heap), NO_MERGE)
            if rank(at) != lowest:
                continue  # one of the two parts has changed since
            middle = after[at]
            after[at], after[middle] = after[middle], 0
            if after[at] < size:
                before[after[at]] = at
            for changed in (at, before[at]):
                if changed >= 0 and (r := rank(changed)) < NO_MERGE:
                    heapq.heappush(heap, r * NO_MERGE + changed)
        borders = [0]
        while borders[-1] < size:
            borders.append(after[borders[-1]])
        return borders

    def add_plain(self, text: str, out: array) -> None:
        """Append the ids of a text without added tokens, in slices that end where a word ends."""
        start = 0
        while start < len(text):
            found = WORD_END.search(text, start + SLICE_CHARS)
            end = found.end() if found else len(text)
            out.extend(chain.from_iterable(map(self.words.__getitem__, WORD.findall(text, start, end))))
            start = end

    def add_ids(self, text: str, out: array) -> None:
        """Append the ids of a text."""
        if len(self.words) > WORDS_KEPT:
            self.words.clear()
        start = 0
        for found in self.added_pattern.finditer(text) if self.added_pattern else ():
            self.add_plain(text[start : found.start()], out)
            out.append(self.added[found.group()])
            start = found.end()
        self.add_plain(text[start:], out)

    def encode(self, text: str) -> list[int]:
        """The ids of a text."""
        out = array("i")
        self.add_ids(text, out)
        return out.tolist()

    def decode(self, ids: list[int]) -> str:
        """The text of some ids; ids that the vocabulary lacks leave no text, and bytes that are no UTF-8 become U+FFFD."""
        return b"".join([token for i in ids if (token := self.bytes.get(i))]).decode("utf-8", "replace")


@cache
def _encoder(vocabulary: bytes) -> PairEncoder:
    return PairEncoder(vocabulary)


def read_vocabulary(path: str | None = None) -> bytes:
    """The vocabulary file's bytes (under two megabytes); by default ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), "rb") as f:
        return f.read()


def _ids(texts: pa.Array, vocabulary: bytes) -> pa.ListArray:
    encoder = _encoder(vocabulary)
    ids, bounds = array("i"), array("i", [0])
    for text in texts:
        encoder.add_ids(text.as_py() or "", ids)
        bounds.append(len(ids))
    return pa.ListArray.from_arrays(pa.array(np.frombuffer(bounds, np.int32)), pa.array(np.array(ids, np.int32)))


def _texts(ids: pa.ListArray, vocabulary: bytes) -> pa.Array:
    encoder = _encoder(vocabulary)
    values, bounds = ids.values.to_numpy(zero_copy_only=False), ids.offsets.to_numpy()
    return pa.array((encoder.decode(values[a:b].tolist()) for a, b in zip(bounds[:-1], bounds[1:])), pa.string())


IDS = T.ArrayType(T.IntegerType())


def encode(text: Column | str, vocabulary: bytes) -> Column:
    """The text's token ids as ``array<int>``."""
    return arrow_udf(lambda texts: _ids(texts, vocabulary), IDS)(text)


def decode(ids: Column | str, vocabulary: bytes) -> Column:
    """The text of each array of token ids.  Null counts as empty."""
    return arrow_udf(lambda arrays: _texts(arrays, vocabulary), T.StringType())(F.coalesce(ids, F.array().cast(IDS)))


def encode_and_decode(text: Column | str, vocabulary: bytes) -> Column:
    """A struct of the text's ``ids`` and the ``text`` that they decode to, in one pass over the data."""

    def both(texts: pa.Array) -> pa.Array:
        ids = _ids(texts, vocabulary)
        return pa.StructArray.from_arrays([ids, _texts(ids, vocabulary)], names=["ids", "text"])

    return arrow_udf(both, T.StructType([T.StructField("ids", IDS), T.StructField("text", T.StringType())]))(text)
