"""Encoding texts to the pieces of a SentencePiece BPE model, and decoding them.

The encoder doesn't replay merges over a text.  It rests on a property of byte-pair encoding: a sequence of pieces
is the encoding of its text exactly if every two neighbours are the encoding of theirs.  So each prefix of a text
has one last piece: of the vocabulary pieces that end there, the one that is compatible with the last piece of the
prefix before it.  An automaton over the vocabulary finds the pieces that end at each character; the table of last
pieces, read backwards, gives the encoding.  The time is linear in the text, also for a word of a million letters.

Texts are cut before each run of spaces, which no piece crosses, and each process remembers the encodings of the
words that it has met, up to ``WORDS_KEPT``, and which pairs of pieces are compatible.  A null text counts as empty; an empty text has no pieces.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from postline.llm.words import Block, blocks

SPACE = "▁"  # stands for a space inside pieces
WORDS_KEPT = 2_000_000
STEPS_KEPT = 250_000
TEXTS_AT_ONCE = 1000


class Words:
    """The ids of the words met so far, found by a 64-bit hash of the word; about 40 bytes each."""

    def __init__(self):
        self.keys, self.numbers = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.ids, self.starts = array("i"), array("q", [0])

    def missing(self, keys: np.ndarray) -> np.ndarray:
        """Which of the sorted ``keys`` are new."""
        if not len(self.keys):
            return np.ones(len(keys), dtype=bool)
        return self.keys[np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)] != keys

    def add(self, keys: np.ndarray, encoded: list[list[int]]) -> None:
        """Add new words by their sorted ``keys``."""
        first = len(self.starts) - 1
        for ids in encoded:
            self.ids.extend(ids)
            self.starts.append(len(self.ids))
        at = np.searchsorted(self.keys, keys)
        self.keys = np.insert(self.keys, at, keys)
        self.numbers = np.insert(self.numbers, at, np.arange(first, first + len(keys), dtype=np.int32))

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of known words start and end."""
        numbers = self.numbers[np.searchsorted(self.keys, keys)]
        starts = np.frombuffer(self.starts, np.int64)
        return starts[numbers], starts[numbers + 1]


class PieceEncoder:
    """Encodes by the table of last pieces; ids are those of the model."""

    def __init__(self, model: bytes):
        library = SentencePieceProcessor(model_proto=model)
        ids = range(library.get_piece_size())
        self.scores = {
            library.id_to_piece(i): library.get_score(i)
            for i in ids
            if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i) or library.is_unused(i))
        }
        if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.scores):
            raise ValueError("the model has pieces that go on after a space")
        self.ids = {piece: library.piece_to_id(piece) for piece in self.scores}
        self.byte_ids = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.unknown_id = library.unk_id()
        self.has_bytes = library.is_byte(self.byte_ids[0])
        self.end_id = library.eos_id()
        self.halves: dict[str, tuple[str, str]] = {}
        self.whole = {p for p in self.scores if self.merged(p) == [p]}  # others never come out of an encoding
        self.beginnings = {p[:i] for p in self.whole for i in range(len(p) + 1)}
        self.steps: dict[str, tuple[str, tuple[str, ...]]] = {}
        self.pairs: dict[tuple[str, str], bool] = {}
        self.words = Words()
        # A line break is in no piece of most models; then lines can be cut apart too.
        self.cut_lines = not any("\n" in p for p in self.scores)

    def merged(self, text: str) -> list[str]:
        """Byte-pair encoding by its definition: join the neighbours whose joint piece scores highest, the leftmost
        first, until none have one.  Used once for each piece, to learn its two halves."""
        parts = list(text)
        while len(parts) > 1:
            best = max(range(len(parts) - 1), key=lambda i: self.scores.get(parts[i] + parts[i + 1], -np.inf))
            if parts[best] + parts[best + 1] not in self.scores:
                break
            if len(parts) == 2:
                self.halves[text] = parts[0], parts[1]
            parts[best : best + 2] = [parts[best] + parts[best + 1]]
        return parts

    def fits(self, left: str, right: str) -> bool:
        """Whether no merge crosses the border of two neighbouring pieces.

        The merges on either side are undone, the latest first.  Each step gives two parts that met at the border
        for a while: their own merge must not come before the merge that used one of them up.
        """
        score, halves = self.scores.get, self.halves
        left_used = right_used = -np.inf
        while True:
            joint = score(left + right)
            if joint is not None and joint > left_used and joint >= right_used:
                return False
            left_made = score(left) if len(left) > 1 else np.inf
            right_made = score(right) if len(right) > 1 else np.inf
            if left_made < right_made:
                left, left_used = halves[left][1], left_made
            elif len(right) > 1:
                right, right_used = halves[right][0], right_made
            else:
                return True

    def advance(self, text: str) -> tuple[str, tuple[str, ...]]:
        """The automaton's state after ``text``: its longest end that begins a piece, with the pieces that end here,
        the longest first."""
        state = text
        while state not in self.beginnings:
            state = state[1:]
        ending = tuple(state[i:] for i in range(len(state)) if state[i:] in self.whole)
        if len(self.steps) >= STEPS_KEPT:
            self.steps.clear()
        self.steps[text] = state, ending
        return state, ending

    def pieces(self, text: str) -> list[str]:
        """The pieces of a text whose spaces are written as ``SPACE``; characters that no piece has stand alone."""
        steps, pairs = self.steps, self.pairs
        last, state = [""], ""
        for end, char in enumerate(text, 1):
            state, ending = steps.get(state + char) or self.advance(state + char)
            for piece in ending:
                if end == len(piece):
                    break
                pair = last[end - len(piece)], piece
                fits = pairs.get(pair)
                if fits is None:
                    fits = pairs[pair] = self.fits(*pair)
                if fits:
                    break
            else:
                piece = char
            last.append(piece)
        out = []
        end = len(text)
        while end:
            out.append(last[end])
            end -= len(out[-1])
        return out[::-1]

    def word_ids(self, word: str) -> list[int]:
        out = []
        for piece in self.pieces(word.replace(" ", SPACE)):
            if piece in self.ids:
                out.append(self.ids[piece])
            elif self.has_bytes:
                out.extend(self.byte_ids[b] for b in piece.encode())
            elif out[-1:] != [self.unknown_id]:
                out.append(self.unknown_id)
        return out

    def encode(self, texts: pa.Array, add_end: bool = True) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after the other, and where each text's begin (one more bound at the end)."""
        before, none = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
        out, sizes = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
        for at in range(0, len(texts), TEXTS_AT_ONCE):
            part = pc.fill_null(texts[at : at + TEXTS_AT_ONCE].cast(pa.large_string()), "")
            part = pc.replace_substring(part, SPACE, " ")
            # The library puts a space before each text that isn't empty.
            part = pc.if_else(pc.equal(part, none), none, pc.binary_join_element_wise(before, part, none))
            for block in blocks(part):
                ids, counts = self._encode_block(block, add_end)
                out.append(ids)
                sizes.append(counts)
        return np.concatenate(out), np.cumsum(np.concatenate(sizes))

    def _encode_block(self, block: Block, add_end: bool) -> tuple[np.ndarray, np.ndarray]:
        if len(self.words.keys) >= WORDS_KEPT:
            self.words = Words()
        if len(self.pairs) >= STEPS_KEPT:
            self.pairs.clear()
        space = np.r_[False, block.data == 0x20]
        first = space[1:] & ~space[:-1]
        if self.cut_lines:
            line = np.r_[False, block.data == 0x0A]
            first |= line[1:] | line[:-1]
        first[block.bounds[:-1][np.diff(block.bounds) > 0]] = True
        starts = np.flatnonzero(first)
        ends = np.r_[starts[1:], len(first)][: len(starts)]
        keys, example, which = np.unique(block.hashes(starts, ends), return_index=True, return_inverse=True)
        new = self.words.missing(keys)
        raw = block.data.tobytes()
        self.words.add(keys[new], [self.word_ids(raw[starts[i] : ends[i]].decode()) for i in example[new].tolist()])

        begin, end = (x[which] for x in self.words.look_up(keys))
        # Each text's end is one more word, whose id lies behind all others.
        known = np.frombuffer(self.words.ids, np.int32) if self.words.ids else np.zeros(0, np.int32)
        words_before = np.searchsorted(starts, block.bounds)
        if add_end:
            begin, end = np.insert(begin, words_before[1:], len(known)), np.insert(end, words_before[1:], len(known) + 1)
            words_before = words_before + np.arange(len(block) + 1)
        sizes = end - begin
        total = np.r_[0, np.cumsum(sizes)]
        places = np.repeat(begin - total[:-1], sizes) + np.arange(total[-1])
        return np.append(known, np.int32(self.end_id))[places], np.diff(total[words_before])


@cache
def _encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


@cache
def _library(model: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model)


def read_model(path: str | None = None) -> bytes:
    """The model file's bytes (under a megabyte); by default ``piece_bpe_32k.model`` in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def _ids(texts: pa.Array, model: bytes, add_end: bool) -> pa.ListArray:
    ids, bounds = _encoder(model).encode(texts, add_end)
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids))


def _texts(ids: pa.ListArray, model: bytes) -> pa.Array:
    library = _library(model)
    values, bounds = ids.values.to_numpy(), ids.offsets.to_numpy()
    return pa.array((library.decode(values[a:b].tolist()) for a, b in zip(bounds[:-1], bounds[1:])), pa.string())


IDS = T.ArrayType(T.IntegerType())


def encode(text: Column | str, model: bytes, add_end: bool = True) -> Column:
    """The text's piece ids as ``array<int>``, with the end id last if ``add_end``."""
    return arrow_udf(lambda texts: _ids(texts, model, add_end), IDS)(text)


def decode(ids: Column | str, model: bytes) -> Column:
    """The text of each array of piece ids; control ids such as the end leave no text.  Null counts as empty."""
    return arrow_udf(lambda arrays: _texts(arrays, model), T.StringType())(F.coalesce(ids, F.array().cast(IDS)))


def encode_and_decode(text: Column | str, model: bytes, add_end: bool = True) -> Column:
    """A struct of the text's ``ids`` and the ``text`` that they decode to, in one pass over the data."""

    def both(texts: pa.Array) -> pa.Array:
        ids = _ids(texts, model, add_end)
        return pa.StructArray.from_arrays([ids, _texts(ids, model)], names=["ids", "text"])

    return arrow_udf(both, T.StructType([T.StructField("ids", IDS), T.StructField("text", T.StringType())]))(text)
