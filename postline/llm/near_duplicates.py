"""Near-duplicate documents by HyperMinHash sketches, confirmed on full shingle sets.

A document is the set of its distinct word shingles.  Its sketch has ``BUCKETS`` buckets, each with its own hash
function, and keeps of each bucket's smallest hash only the count of leading zeros and the next ten bits.  Groups of
buckets (bands) that agree make two documents candidates.  Documents with a similarity of 0.8 agree in at least one
of the 36 bands but for one pair in a million.

No group of candidates is expanded into its pairs, however many copies it holds:

1. Documents with the same shingle set are one class from the start.
2. In each band group, every class is compared with the group's smallest one, the leader: first by the similarity
   that the sketches show, corrected for chance agreement of shortened hashes, then on the full sets.
3. The Jaccard distance obeys the triangle inequality.  A class with a similarity to the leader of less than 0.6 can't
   be linked with one that is linked with the leader.  Only classes in between, or unlike the leader, are still open,
   and only those are compared with each other, in blocks, unless they are connected already.

Words are compared with A-Z lower-cased.  A text with fewer words than a shingle has one shingle, all its words; a null
text or one without words has none, and is like no other.  Ids must be unique and not null.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from postline.llm.components import components
from postline.llm.tables import stored
from postline.llm.words import Block, blocks, mix, window_hashes

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
BANDS, BAND_BUCKETS = 36, 5
BUCKETS = BANDS * BAND_BUCKETS
MANTISSA_BITS = 10
BLOCK_MEMBERS = 512
PAIRS_AT_ONCE = 500
# The chance that two different smallest hashes look alike once shortened.
CHANCE = 0.18 / 2**MANTISSA_BITS
# Five standard deviations of the estimate below 0.8 and 0.6.
MAYBE_SIMILAR, MAYBE_IN_BETWEEN = 0.65, 0.41

_random = np.random.default_rng(19970617)
_FACTORS = _random.integers(0, 1 << 32, BUCKETS, dtype=np.uint32) | np.uint32(1)
_OFFSETS = _random.integers(0, 1 << 32, BUCKETS, dtype=np.uint32)


def shingle_sets(block: Block, size: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    starts, ends, firsts = block.words()
    words = block.hashes(starts, ends, fold_case=True)
    windows = window_hashes(words, size)
    out = []
    for a, b in zip(firsts[:-1], firsts[1:]):
        if b - a >= size:
            out.append(np.unique(windows[a : b - size + 1]))
        else:
            out.append(window_hashes(words[a:b], b - a) if b > a else words[:0])
    return out


def buckets(shingles: np.ndarray) -> np.ndarray:
    """The sketch of a set: leading zeros and mantissa of each bucket's smallest hash, in 16 bits."""
    low = np.full(BUCKETS, 0xFFFFFFFF, dtype=np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(short), 256):
        np.minimum(low, (short[i : i + 256, None] * _FACTORS + _OFFSETS).min(axis=0), out=low)
    # A double holds a number as exponent and mantissa, which is the same as leading zeros and what follows them.
    bits = (low + 1.0).view(np.uint64) >> np.uint64(52 - MANTISSA_BITS)
    return (bits - (np.uint64(1023) << np.uint64(MANTISSA_BITS))).astype(np.uint16)


def sketched(docs: DataFrame, size: int, id_column: str, text: str) -> DataFrame:
    """``id, n_shingles, same_set, buckets`` per document; ``same_set`` is a digest of the whole set."""

    @arrow_udf(
        T.StructType(
            [
                T.StructField("n_shingles", T.LongType()),
                T.StructField("same_set", T.BinaryType()),
                T.StructField("buckets", T.BinaryType()),
            ]
        )
    )
    def sketch(texts: pa.Array) -> pa.Array:
        counts, digests, rows = [], [], []
        for block in blocks(texts):
            for s in shingle_sets(block, size):
                counts.append(len(s))
                sums = np.array([len(s), s.sum(), mix(s + np.uint64(1)).sum()], dtype=np.uint64)
                digests.append(sums.tobytes())
                rows.append(buckets(s).tobytes() if len(s) else None)
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.array(digests, pa.binary()), pa.array(rows, pa.binary())],
            names=["n_shingles", "same_set", "buckets"],
        )

    return docs.select(F.col(id_column).alias("id"), sketch(F.col(text)).alias("s")).select("id", "s.*")


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint16).reshape(len(column), BUCKETS)


def _keys(rows: np.ndarray) -> np.ndarray:
    """One key per sketch and band: equal where all buckets of the band are."""
    rows = rows.reshape(-1, BANDS, BAND_BUCKETS).astype(np.uint64)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), rows.shape[:2])
    for k in range(BAND_BUCKETS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + rows[:, :, k])
    return keys.view(np.int64)


@arrow_udf(T.ArrayType(T.LongType()))
def band_keys(column: pa.Array) -> pa.Array:
    keys = _keys(_matrix(column))
    bounds = np.arange(0, keys.size + 1, BANDS, dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(keys.ravel()))


def _likeness(agreeing: np.ndarray) -> np.ndarray:
    """The Jaccard similarity that a number of agreeing buckets shows, less what chance adds."""
    return (agreeing / BUCKETS - CHANCE) / (1 - CHANCE)


@arrow_udf(T.DoubleType())
def estimated_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
    return pa.array(_likeness((_matrix(left) == _matrix(right)).sum(axis=1)))


def _similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if 100 * len(a) < percent * len(b):
        return False
    common = np.count_nonzero(b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a)
    return 100 * common >= percent * (len(a) + len(b) - common)


def _confirmed(pairs: DataFrame, docs: DataFrame, size: int, percent: int, id_column: str, text: str) -> DataFrame:
    """The pairs ``a, b`` whose full sets are similar enough."""

    @arrow_udf(T.BooleanType())
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for at in range(0, len(left), PAIRS_AT_ONCE):
            sides = [side[at : at + PAIRS_AT_ONCE].dictionary_encode() for side in (left, right)]
            sets = [[s for block in blocks(side.dictionary) for s in shingle_sets(block, size)] for side in sides]
            for i, j in zip(*(side.indices.to_pylist() for side in sides)):
                out.append(_similar(sets[0][i], sets[1][j], percent))
        return pa.array(out, pa.bool_())

    texts = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    with_texts = pairs.join(texts.toDF("a", "left"), "a").join(texts.toDF("b", "right"), "b")
    return with_texts.where(similar("left", "right")).select("a", "b")


def _links_inside(members: DataFrame, heads: DataFrame, docs: DataFrame, size: int, percent: int, id_column: str, text: str):
    """Links ``a, b`` between different components among the ``members`` (``band, id, component``) of each band group.

    A group is cut into blocks, and each two blocks are compared in one task.  The pairs that look most alike come
    first, and those that links have connected meanwhile are left out.  A pair is only looked at in the first band
    that it shares: were it not open there, it would be decided.
    """

    def compare(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("id")
        ids, band, blocks_of = cell["id"].to_numpy(), cell["band"][0].as_py(), cell["block"].to_numpy()
        rows = _matrix(cell["buckets"].combine_chunks())
        agreeing = np.zeros((len(ids), len(ids)), dtype=np.uint8)
        for column in np.ascontiguousarray(rows.T):
            agreeing += column[:, None] == column
        component = dict(enumerate(cell["component"].to_pylist()))
        alike = np.triu((_likeness(np.arange(BUCKETS + 1)) >= MAYBE_SIMILAR)[agreeing], 1)
        keys = _keys(rows)
        for earlier in range(int(np.argmax(keys[0] == band))):
            alike &= keys[:, earlier, None] != keys[:, earlier]
        if cell["low"][0].as_py() != cell["high"][0].as_py():
            alike &= blocks_of[:, None] != blocks_of
        first, second = np.nonzero(alike)
        order = np.argsort(-agreeing[first, second].astype(np.int16), kind="stable")

        parent = {c: c for c in component.values()}

        def root(c: int) -> int:
            while parent[c] != c:
                parent[c] = c = parent[parent[c]]
            return c

        texts, sets, out = cell["text"].combine_chunks(), {}, ([], [])
        for i, j in zip(first[order].tolist(), second[order].tolist()):
            one, other = root(component[i]), root(component[j])
            if one == other:
                continue
            for k in (i, j):
                if k not in sets:
                    sets[k] = shingle_sets(next(blocks(texts[k : k + 1])), size)[0]
            if _similar(sets[i], sets[j], percent):
                parent[one] = other
                out[0].append(ids[j])
                out[1].append(ids[i])
        return pa.table([pa.array(x, pa.int64()) for x in out], names=["a", "b"])

    sizes = members.groupBy("band").agg(F.ceil(F.count(F.lit(1)) / BLOCK_MEMBERS).alias("n_blocks"))
    placed = members.join(sizes, "band").withColumn("block", F.pmod(F.xxhash64("id"), F.col("n_blocks")))
    cells = placed.select("*", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("n_blocks") - 1)).alias("with")).select(
        "band", "id", "component", "block", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high")
    )
    texts = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    whole = cells.join(heads.join(texts, "id"), "id")
    return whole.groupBy("band", "low", "high").applyInArrow(compare, "a bigint, b bigint")


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    similar_percent: int = SIMILAR_PERCENT,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """``id, n_shingles, component_id, kept`` per document.

    Documents are linked if their shingle sets share at least ``similar_percent`` (80 or more) of all their shingles;
    ``component_id`` is the smallest id that links lead to, and only that document is ``kept``.
    """
    if not 80 <= similar_percent <= 100:
        raise ValueError("the bands find similarities of 80 percent or more")
    sketches = stored(sketched(docs, shingle_words, id_column, text), "sketches")
    some = sketches.where("n_shingles > 0")
    classes = stored(some.groupBy("same_set").agg(F.min("id").alias("class_id")), "shingle-classes")
    heads = stored(some.join(classes.select(F.col("class_id").alias("id")), "id", "left_semi").select("id", "buckets"), "class-heads")
    groups = heads.select("id", F.explode(band_keys("buckets")).alias("band"))
    groups = stored(groups, "bands")
    leaders = groups.groupBy("band").agg(F.min("id").alias("leader"), F.count(F.lit(1)).alias("n")).where("n > 1")
    led = stored(groups.join(leaders.drop("n"), "band").where("id != leader"), "band-members")
    pairs = led.select(F.col("id").alias("a"), F.col("leader").alias("b")).distinct()
    pairs = pairs.join(heads.toDF("a", "left"), "a").join(heads.toDF("b", "right"), "b")
    likeness = stored(pairs.select("a", "b", estimated_similarity("left", "right").alias("likeness")), "pair-likeness")
    maybe = likeness.where(F.col("likeness") >= MAYBE_SIMILAR).select("a", "b")
    links = stored(_confirmed(maybe, docs, shingle_words, similar_percent, id_column, text), "links")

    # What is still open: classes not linked with their leader, and in groups with one in between also those that are.
    judged = likeness.join(links.withColumn("linked", F.lit(True)), ["a", "b"], "left").select(
        F.col("a").alias("id"),
        F.col("b").alias("leader"),
        F.coalesce("linked", F.lit(False)).alias("linked"),
        (F.col("linked").isNull() & (F.col("likeness") >= MAYBE_IN_BETWEEN)).alias("between"),
    )
    members = stored(led.join(judged, ["id", "leader"]), "judged-members")
    open_groups = (
        members.groupBy("band")
        .agg(F.max("between").alias("any_between"), F.sum((~F.col("linked")).cast("int")).alias("n_unlinked"))
        .where("any_between or n_unlinked > 1")
    )
    found = components(links).toDF("id", "component")
    left_over = stored(
        members.join(open_groups, "band")
        .where("any_between or not linked")
        .join(found, "id", "left")
        .select("band", "id", F.coalesce("component", "id").alias("component")),
        "open-members",
    )
    more = _links_inside(left_over, heads, docs, shingle_words, similar_percent, id_column, text).distinct()
    found = components(links.union(more)).toDF("class_id", "component")

    named = classes.join(found, "class_id", "left").select("same_set", F.coalesce("component", "class_id").alias("component"))
    return sketches.join(named, "same_set", "left").select(
        "id",
        "n_shingles",
        F.coalesce("component", "id").alias("component_id"),
        (F.coalesce("component", "id") == F.col("id")).alias("kept"),
    )


def keep_one_of_each(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without those that are near duplicates of another with a smaller id, directly or in a chain."""
    dropped = near_duplicates(docs, id_column=id_column, text=text).where(~F.col("kept")).select(F.col("id").alias(id_column))
    return docs.join(dropped, id_column, "left_anti").select(*docs.columns)
