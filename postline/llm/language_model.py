"""Scoring texts with an n-gram model learnt from the corpus, written as a weighted automaton.

The tokens of a text are its words, A-Z lower-cased, and one end.  After each word the automaton is in that word's
state.  For each pair of words seen in training an arc leads on with the smoothed probability of the second word after
the first.  For any other word the state's failure arc gives up the context at a price and leads to the root, which has
an arc for every known word and one for all unknown ones.  Reading a text once from left to right adds up its log
probability.  Arc and failure weights come from the same smoothing, so each state's probabilities sum to 1:

    P(w | h) = (count(h w) + MIXED * P(w)) / (count(h) + MIXED)
    P(w) = (1 - UNKNOWN) * count(w) / N, and UNKNOWN for all words not seen in training

The model grows with the corpus and is never in one place.  Documents are dealt into chunks of bounded size.  A chunk
asks for the counts of its own words and pairs only, in sorted runs of hashes; each run goes to the task that adds up
this range of hashes over all chunks and sends the totals back in the same order.  So every chunk gets exactly the part
of the automaton that its texts can reach.

Null texts count as empty and have just the end.  Words are compared by 64-bit hashes; pairs within a range by 32 bits,
which takes an unseen pair for a seen one about once in 5,000.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from postline.llm.tables import stored
from postline.llm.words import blocks, mix

CHUNK_TOKENS = 1_000_000
MIXED = 20.0
UNKNOWN = 0.02

END = np.uint64(0x5851F42D4C957F2D)
BEGIN = np.uint64(0x14057B7EF767814F)
HALF = np.uint64(32)


@arrow_udf(T.LongType())
def count_tokens(texts: pa.Array) -> pa.Array:
    counts = [np.diff(b.words()[2]) + 1 for b in blocks(texts)]
    return pa.array(np.concatenate(counts) if counts else [], pa.int64())


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of all texts one after the other, and where each text's begin (one more bound at the end)."""
    out, sizes = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for block in blocks(texts):
        starts, ends, firsts = block.words()
        out.append(np.insert(block.hashes(starts, ends, fold_case=True), firsts[1:], END))
        sizes.append(np.diff(firsts) + 1)
    return np.concatenate(out), np.cumsum(np.concatenate(sizes))


def _keys(tokens: np.ndarray, bounds: np.ndarray, n_ranges: int) -> tuple[np.ndarray, np.ndarray]:
    """Of each token, the key of the word and that of the pair with the word before it; pairs have their range in the
    upper half."""
    before = np.empty_like(tokens)
    before[1:] = tokens[:-1]
    before[bounds[:-1]] = BEGIN
    pairs = mix(before * np.uint64(0x9E3779B97F4A7C15) + tokens)
    return tokens, (_range_of(pairs, n_ranges) << HALF) | (pairs & np.uint64(0xFFFFFFFF))


def _range_of(keys: np.ndarray, n_ranges: int) -> np.ndarray:
    """Equal ranges of the upper 32 bits, so that sorted keys are sorted by range too."""
    return ((keys >> HALF) * np.uint64(n_ranges)) >> HALF


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values))


def _flat(column: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate([c.flatten().to_numpy() for c in column.chunks]) if column.num_chunks else np.zeros(0, np.int64)


def score_texts(
    docs: DataFrame, training: Column, id_column: str = "doc_id", text: str = "text", chunk_tokens: int = CHUNK_TOKENS
) -> DataFrame:
    """``id, n_tokens, n_known, train_tokens, base_score, score`` per document, learning from those where ``training``.

    ``n_known`` counts the tokens seen in training and ``train_tokens`` all tokens there.  ``score`` is the model's
    log10 probability of the text.  ``base_score`` is that of single words with half a count added to each and one
    unknown word, for comparison.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    sizes = rows.select("training", count_tokens("text").alias("n")).agg(
        F.sum("n"), F.sum(F.when(F.col("training"), F.col("n"))), F.sum(F.col("training").cast("bigint"))
    )
    all_tokens, train_tokens, train_texts = (x or 0 for x in sizes.first())
    n_parts = all_tokens // chunk_tokens + 1
    chunks = rows.withColumn("chunk", F.pmod(F.xxhash64("id"), F.lit(n_parts).cast("bigint")))

    def ask(chunk: pa.Table) -> pa.Table:
        tokens, bounds = _tokens(chunk["text"].combine_chunks())
        learnt = np.repeat(chunk["training"].to_numpy(), np.diff(bounds)).astype(np.float64)
        words, pairs = _keys(tokens, bounds, n_parts)
        columns, edges = [], np.arange(n_parts + 1, dtype=np.uint64)
        for keys, ranges in ((words, lambda k: _range_of(k, n_parts)), (pairs, lambda k: k >> HALF)):
            keys, at = np.unique(keys, return_inverse=True)
            counts = np.bincount(at, weights=learnt, minlength=len(keys)).astype(np.int32)
            columns.append((keys, counts, np.searchsorted(ranges(keys), edges)))
        (words, word_counts, word_bounds), (pairs, pair_counts, pair_bounds) = columns
        table = pa.table(
            {
                "chunk": pa.array(np.full(n_parts, chunk["chunk"][0].as_py()), pa.int64()),
                "part": pa.array(np.arange(n_parts), pa.int64()),
                "words": _lists(words.view(np.int64), word_bounds),
                "word_counts": _lists(word_counts, word_bounds),
                "pairs": _lists(pairs.astype(np.uint32).view(np.int32), pair_bounds),
                "pair_counts": _lists(pair_counts, pair_bounds),
            }
        )
        return table.filter(pa.array((np.diff(word_bounds) > 0) | (np.diff(pair_bounds) > 0)))

    def add_up(part: pa.Table) -> pa.Table:
        out = {"chunk": part["chunk"], "part": part["part"]}
        for name in ("word", "pair"):
            keys, at = np.unique(_flat(part[f"{name}s"]), return_inverse=True)
            totals = np.bincount(at, weights=_flat(part[f"{name}_counts"]), minlength=len(keys)).astype(np.int64)
            sizes = part[f"{name}s"].combine_chunks().value_lengths().to_numpy()
            out[f"{name}_totals"] = _lists(totals[at], np.concatenate([[0], np.cumsum(sizes)]))
            if name == "word":
                # Known words of this range, told once.
                known = np.zeros(part.num_rows, np.int64)
                known[0] = np.count_nonzero(totals)
                out["n_types"] = pa.array(known)
        return pa.table(out)

    def read(chunk: pa.Table, model: pa.Table) -> pa.Table:
        model = model.sort_by("part")
        tokens, bounds = _tokens(chunk["text"].combine_chunks())
        count, pair_count = (
            _flat(model[f"{name}_totals"])[np.unique(keys, return_inverse=True)[1]].astype(np.float64)
            for name, keys in zip(("word", "pair"), _keys(tokens, bounds, n_parts))
        )
        context = np.empty_like(count)
        context[1:] = count[:-1]
        context[bounds[:-1]] = train_texts
        root = np.where(count > 0, (1 - UNKNOWN) * count / max(train_tokens, 1), UNKNOWN)
        arc = np.log10((pair_count + MIXED * root) / (context + MIXED))
        failure = np.log10(MIXED / (context + MIXED)) + np.log10(root)
        steps = np.where(pair_count > 0, arc, failure)
        per_text = lambda values: np.add.reduceat(values, bounds[:-1])
        texts = {
            "id": chunk["id"],
            "n_tokens": np.diff(bounds),
            "n_known": per_text((count > 0).astype(np.int64)),
            "halves": per_text(np.log10(count + 0.5)),
            "score": per_text(steps),
            "n_types": np.concatenate([[model["n_types"].to_numpy().sum()], np.zeros(len(bounds) - 2, np.int64)]),
        }
        return pa.table(texts)

    id_type = rows.schema["id"].dataType.simpleString()
    asked = chunks.groupBy("chunk").applyInArrow(
        ask, "chunk bigint, part bigint, words array<bigint>, word_counts array<int>, pairs array<int>, pair_counts array<int>"
    )
    totals = asked.groupBy("part").applyInArrow(
        add_up, "chunk bigint, part bigint, word_totals array<bigint>, n_types bigint, pair_totals array<bigint>"
    )
    scored = chunks.groupBy("chunk").cogroup(totals.groupBy("chunk")).applyInArrow(
        read, f"id {id_type}, n_tokens bigint, n_known bigint, halves double, score double, n_types bigint"
    )
    scored = stored(scored, "text-scores")
    types = scored.agg(F.sum("n_types")).first()[0] or 0
    base = F.col("halves") - F.col("n_tokens") * F.log10(F.lit(train_tokens + 0.5 * (types + 1)))
    return scored.select(
        "id", "n_tokens", "n_known", F.lit(train_tokens).cast("bigint").alias("train_tokens"), base.alias("base_score"), "score"
    )
