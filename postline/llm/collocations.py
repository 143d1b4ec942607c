"""Phrases whose words occur together more often than each alone would suggest.

The corpus is indexed in shards of a few megabytes.  A shard's index is an FM-index over word numbers, one of the text and one
of the text read backwards: with both, every phrase is a pair of intervals, and one look at the letters of an interval gives
all words that follow the phrase, or precede it, with their counts.  Phrases are only followed up to ``max_words``, so the
suffixes need no further sorting than that.  The shards' counts are then summed.

A phrase can be cut into two parts in several ways; what counts is the cut that explains it best, by
``1000000 * f(phrase)**2 / (f(left) * f(right))``, rounded down.  A phrase that makes up no less than half of the occurrences of a part
of itself replaces that part.

A-Z count as a-z.  Phrases end at punctuation and line breaks.  Null texts have no words; texts without a language are one
group, ``und``.  Counts are exact at any size: no phrase is dropped before all shards have been summed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postline.llm.tables import stored
from postline.llm.words import blocks, give_back_memory, mix

SHARD_BYTES = 1 << 23
BUCKET_BYTES = 1 << 23
TEXTS_AT_ONCE = 500
RANKED_APART = 64

BREAKS = np.zeros(256, dtype=bool)
BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
BETWEEN = BREAKS.copy()
BETWEEN[[0x20, 0x09]] = True


def word_sequence(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """All words of the texts in order, as numbers from 1 on with 0 wherever phrases end, and the word of each number."""
    words, joined = [], []
    for block in blocks(texts):
        data = np.where((block.data >= ord("A")) & (block.data <= ord("Z")), block.data + 32, block.data).astype(np.uint8)
        inside = ~BETWEEN[data]
        starts, ends, firsts = block.runs(inside)
        bounds = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
        buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data[inside])]
        words.append(pa.Array.from_buffers(pa.large_string(), len(starts), buffers))
        passed = np.concatenate([[0], np.cumsum(BREAKS[data])])
        first = np.ones(len(starts), dtype=bool)
        first[1:] = passed[starts[1:]] != passed[starts[:-1]]
        first[firsts[:-1][np.diff(firsts) > 0]] = True
        joined.append(~first)
    coded = pa.chunked_array(words, pa.large_string()).combine_chunks().dictionary_encode()
    coded = coded.combine_chunks() if isinstance(coded, pa.ChunkedArray) else coded
    first = ~np.concatenate([*joined, np.zeros(0, dtype=bool)])
    sequence = np.zeros(len(first) + np.count_nonzero(first) + 1, dtype=np.int32)
    sequence[np.arange(len(first)) + np.cumsum(first)] = coded.indices.to_numpy() + 1
    return sequence, coded.dictionary


class Direction:
    """The index of a sequence for extending phrases by the word before them."""

    def __init__(self, sequence: np.ndarray, depth: int):
        order = np.arange(len(sequence))
        for k in reversed(range(depth)):  # by the first ``depth`` words, the last one first
            order = order[np.argsort(np.roll(sequence, -k)[order], kind="stable")]
        self.before = sequence[order - 1]
        self.place = np.empty_like(order)  # where the suffix that is one word longer stands
        self.place[np.argsort(self.before, kind="stable")] = np.arange(len(order))

    def extend(self, starts: np.ndarray, sizes: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, ...]:
        """All one-word extensions of the phrases whose intervals are given, ``others`` being their starts in the index of
        the other direction: which phrase, the word, and the extension's start here, its size and its start there."""
        total = np.concatenate([[0], np.cumsum(sizes)])
        phrase = np.repeat(np.arange(len(starts)), sizes)
        at = np.arange(total[-1]) + (starts - total[:-1])[phrase]
        key = phrase * (int(self.before.max(initial=0)) + 1) + self.before[at]
        order = np.argsort(key, kind="stable")
        firsts = np.flatnonzero(np.diff(key[order], prepend=-1))
        counts = np.diff(firsts, append=len(order))
        at, phrase = at[order[firsts]], phrase[order[firsts]]
        word = self.before[at]
        real = word > 0
        there = others[phrase] + firsts - total[phrase]
        return phrase[real], word[real], self.place[at[real]], counts[real], there[real]


def phrases(sequence: np.ndarray, max_words: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The different phrases of one word, of two, and so on: their words, a row each, and their counts."""
    forward, backward = Direction(sequence, max_words), Direction(sequence[::-1], max_words)
    counts = np.bincount(sequence, minlength=1)
    starts = np.cumsum(counts) - counts
    words, sizes, left, right = np.flatnonzero(counts[1:])[:, None] + 1, counts[1:], starts[1:], starts[1:]
    yield words, sizes
    for length in range(2, max_words + 1):
        if length % 2:
            phrase, word, left, sizes, right = forward.extend(left, sizes, right)
            words = np.column_stack([word, words[phrase]])
        else:
            phrase, word, right, sizes, left = backward.extend(right, sizes, left)
            words = np.column_stack([words[phrase], word])
        yield words, sizes


def shard_counts(texts: pa.Array, lang: str, max_words: int, n_buckets: int) -> Iterator[pa.RecordBatch]:
    """The phrase counts of one shard in few rows: per bucket, the phrases a line each and their counts.  The empty phrase
    stands for the number of words."""
    sequence, vocabulary = word_sequence(texts)
    if not len(vocabulary):
        return
    keys = np.concatenate([b.hashes(b.bounds[:-1], b.bounds[1:]) for b in blocks(vocabulary)])
    vocabulary = vocabulary.cast(pa.large_string())
    yield _row(lang, 0, pa.array([""], pa.large_string()), np.array([np.count_nonzero(sequence)]))
    for words, counts in phrases(sequence, max_words):
        # Phrases of any length that end alike share a bucket and stand side by side there, which compresses well.
        bucket = (mix(keys[words[:, -1] - 1] + keys[words[:, -2:][:, 0] - 1] * np.uint64(3)) % np.uint64(n_buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        bounds = np.searchsorted(bucket[order], np.arange(n_buckets + 1))
        for b in np.flatnonzero(np.diff(bounds)):
            own = order[bounds[b] : bounds[b + 1]]
            parts = [vocabulary.take(pa.array(column - 1)) for column in words[own].T]
            joined = parts[0] if len(parts) == 1 else pc.binary_join_element_wise(*parts, pa.scalar(" ", pa.large_string()))
            yield _row(lang, int(b), joined, counts[own])


def _row(lang: str, bucket: int, found: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
    lines = pc.binary_join(pa.ListArray.from_arrays([0, len(found)], found), pa.scalar("\n", found.type))
    columns = [pa.array([lang]), pa.array([bucket], pa.int32()), lines, pa.array([counts.astype("<i4").tobytes()])]
    return pa.record_batch(columns, names=["lang", "bucket", "phrases", "counts"])


def phrase_counts(docs: DataFrame, max_words: int, min_count: int, text: str = "text", lang: str = "lang") -> DataFrame:
    """``lang, phrase, f`` of all phrases of up to ``max_words`` words that occur ``min_count`` times or more in a language."""
    docs = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = size // BUCKET_BYTES + 1

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list[pa.Array]] = {}
        held: dict[str, int] = {}
        for batch in (b.slice(at, TEXTS_AT_ONCE) for b in batches for at in range(0, b.num_rows, TEXTS_AT_ONCE)):
            for name in pc.unique(batch["lang"]).to_pylist():
                own = batch["text"].filter(pc.equal(batch["lang"], name))
                waiting.setdefault(name, []).append(own)
                held[name] = held.get(name, 0) + own.nbytes
                if sum(held.values()) >= SHARD_BYTES:
                    for full in list(waiting):
                        yield from shard_counts(_joined(waiting.pop(full)), full, max_words, n_buckets)
                    held.clear()
                    give_back_memory()
        for name, texts in waiting.items():
            yield from shard_counts(_joined(texts), name, max_words, n_buckets)

    def add_up(found: pa.Table) -> pa.Table:
        lines = [pc.split_pattern(pa.array([p.as_py()]), "\n").flatten() for p in found["phrases"]]
        counts = [np.frombuffer(c.as_py(), "<i4").astype(np.int64) for c in found["counts"]]
        table = pa.table({"phrase": pa.chunked_array(lines), "n": pa.chunked_array([pa.array(c) for c in counts])})
        table = table.group_by("phrase", use_threads=False).aggregate([("n", "sum")])
        table = table.filter(pc.greater_equal(table["n_sum"], min_count))
        langs = pa.array([found["lang"][0].as_py()] * table.num_rows, pa.string())
        return pa.table([langs, table["phrase"].cast(pa.string()), table["n_sum"]], names=["lang", "phrase", "f"])

    shards = docs.mapInArrow(index, "lang string, bucket int, phrases string, counts binary")
    return shards.groupBy("lang", "bucket").applyInArrow(add_up, "lang string, phrase string, f bigint")


def _joined(texts: list[pa.Array]) -> pa.Array:
    return pa.concat_arrays([t.cast(pa.large_string()) for t in texts])


def _part(words: Column | str, start: Column, length: Column) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def collocations(docs: DataFrame, max_words: int = 3, min_count: int = 10, text: str = "text", lang: str = "lang") -> DataFrame:
    """``lang, phrase, a, l, r, n, score``: each phrase of two words or more that stays, how often it occurs (``a``), how
    often the two parts of its weakest cut do (``l``, ``r``), and the language's number of words (``n``).

    Equal scores of a phrase's cuts count for the shortest left part.  An empty table has no phrases.
    """
    counts = stored(phrase_counts(docs, max_words, min_count, text, lang), "phrase-counts")
    words = counts.select("*", F.split("phrase", " ").alias("words")).where(F.size("words") > 1)
    n_words = F.size("words")

    left, right = _part("words", F.lit(1), F.col("k")), _part("words", F.col("k") + 1, n_words - F.col("k"))
    cut = words.select("*", F.explode(F.sequence(F.lit(1), n_words - 1)).alias("k"))
    cut = cut.select("lang", "phrase", F.col("f").alias("a"), "k", left.alias("left"), right.alias("right"))
    side = lambda name, f: counts.select("lang", F.col("phrase").alias(name), F.col("f").alias(f))
    cut = cut.join(side("left", "l"), ["lang", "left"]).join(side("right", "r"), ["lang", "right"])
    score = F.expr("cast((1000000 * cast(a as decimal(16,0)) * a) div (cast(l as decimal(16,0)) * r) as bigint)")
    best = cut.groupBy("lang", "phrase").agg(F.min(F.struct(score.alias("score"), "k", "a", "l", "r")).alias("cut"))

    longer = words.where(n_words > 2).select("lang", "f", "words", F.explode(F.sequence(F.lit(2), n_words - 1)).alias("size"))
    inside = longer.select("lang", "f", "words", "size", F.explode(F.sequence(F.lit(1), n_words - F.col("size") + 1)).alias("start"))
    inside = inside.groupBy("lang", _part("words", F.col("start"), F.col("size")).alias("phrase")).agg(F.max("f").alias("within"))
    kept = best.join(inside, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("within") < 50 * F.col("cut.a"), F.lit(True)))

    # One language may hold most phrases, so its total is joined to each part of them.
    every_part = F.explode(F.sequence(F.lit(0), F.lit(RANKED_APART - 1))).alias("part")
    totals = counts.where(F.col("phrase") == "").select("lang", F.col("f").alias("n"), every_part)
    kept = kept.withColumn("part", _phrase_part())
    return kept.join(totals, ["lang", "part"]).select("lang", "phrase", "cut.a", "cut.l", "cut.r", "n", "cut.score")


def _phrase_part() -> Column:
    return F.pmod(F.xxhash64("phrase"), F.lit(RANKED_APART)).cast("int")


def strongest(found: DataFrame, k: int) -> DataFrame:
    """The first ``k`` phrases of each language with their ``rank``: by score, then by count, then in byte order.

    A language's phrases are first ranked in ``RANKED_APART`` parts, so no task gets more than the best of each part.
    """
    order = F.desc("score"), F.desc("a"), "phrase"
    apart = F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))
    best = found.withColumn("part", _phrase_part()).withColumn("rank", apart).where(F.col("rank") <= k).drop("part", "rank")
    return best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= k)
