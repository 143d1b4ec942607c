"""Compressing vectors to a few small numbers.

Each vector is cut into equal parts.  The parts of one position share a codebook of up to 256 entries, and each part is
replaced by the number of its nearest entry.  Codebooks are learnt by rounds of Lloyd's method: assign all parts, then move
each entry to the mean of its parts.

Most entries soon stand still, so a round only looks at what can have changed.  Each part remembers its entry and the exact
distance.  If that entry has not moved, only entries that have can be nearer, and the part is compared with those alone.  If it
has moved, the part is compared with all.  Of equally near entries the first one counts, either way.

All arithmetic is on whole numbers and exact, for components up to 2**28.  Vectors that are null or hold a null take no part, nor
do those of another length than the one with the smallest id.  With fewer vectors than entries, codebooks are smaller.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postline.llm.tables import delete_folder
from postline.session import scratch_dir


def _exact(*arrays: np.ndarray) -> list[np.ndarray]:
    """The arrays as doubles if these hold every squared distance exactly, as they multiply much faster."""
    largest = max(int(np.abs(a).max(initial=0)) for a in arrays)
    return [a.astype(np.float64) for a in arrays] if 4 * largest**2 * arrays[0].shape[1] < 1 << 53 else list(arrays)


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part, the first of equals, and the squared distance."""
    parts, entries = _exact(parts, entries)
    squares = (parts**2).sum(axis=1)[:, None] - 2 * (parts @ entries.T) + (entries**2).sum(axis=1)
    found = squares.argmin(axis=1)
    return found, squares[np.arange(len(parts)), found].astype(np.int64)


def reassign(parts: np.ndarray, entries: np.ndarray, moved: np.ndarray, codes: np.ndarray, distances: np.ndarray) -> None:
    """Bring ``codes`` and ``distances`` up to date after the ``moved`` entries have changed."""
    lost = moved[codes]
    active = np.flatnonzero(moved)
    if len(active) and not lost.all():
        stay = np.flatnonzero(~lost)
        code, distance = nearest(parts[stay], entries[active])
        code = active[code]
        better = (distance < distances[stay]) | ((distance == distances[stay]) & (code < codes[stay]))
        codes[stay[better]], distances[stay[better]] = code[better], distance[better]
    codes[lost], distances[lost] = nearest(parts[lost], entries)


def _rows(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _lists(values: np.ndarray) -> pa.Array:
    bounds = np.arange(0, values.size + 1, values.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(values.reshape(-1)))


def compress(
    df: DataFrame,
    id_column: str = "vec_id",
    vector: str = "vector",
    n_parts: int = 4,
    n_entries: int = 256,
    rounds: int = 4,
    keep: tuple[str, ...] = (),
) -> tuple[DataFrame, np.ndarray]:
    """Each vector's ``id, codes, distances``, one code and squared distance per part, with the columns named in ``keep`` behind;
    and the codebooks, an array by part, entry and component.

    ``vector`` is an array of whole numbers.  Codebooks start as the parts of the vectors with the smallest ids.
    """
    spark = df.sparkSession
    kept = [F.col(name).alias(f"kept_{i}") for i, name in enumerate(keep)]
    rows = df.select(F.col(id_column).alias("id"), F.col(vector).cast("array<bigint>").alias("vector"), *kept)
    rows = rows.where(~F.exists("vector", F.isnull) & (F.size("vector") > 0))
    first = rows.select("id", "vector").orderBy("id", "vector").limit(n_entries).collect()
    width = len(first[0].vector) if first else n_parts
    if width % n_parts:
        raise ValueError(f"vectors of {width} components can't be cut into {n_parts} equal parts")
    books = np.array([r.vector for r in first if len(r.vector) == width], dtype=np.int64)
    books = np.ascontiguousarray(books.reshape(-1, n_parts, width // n_parts).transpose(1, 0, 2))
    state = rows.where(F.size("vector") == width).select(
        "*", F.array().cast("array<bigint>").alias("codes"), F.array().cast("array<bigint>").alias("distances")
    )

    folder = scratch_dir(spark, "vector-codes")
    moved = np.ones(books.shape[:2], dtype=bool)
    for turn in range(rounds + 1):
        state = state.mapInArrow(_assigner(books, moved), state.schema)
        state.write.parquet(f"{folder}/{turn}")
        state = spark.read.schema(state.schema).parquet(f"{folder}/{turn}")
        if turn:
            delete_folder(spark, f"{folder}/{turn - 1}")
        if turn == rounds:
            break
        means = _means(state, books)
        moved = (means != books).any(axis=2)
        books = means
        if not moved.any():
            break
    names = [F.col(f"kept_{i}").alias(name) for i, name in enumerate(keep)]
    return state.select("id", "codes", "distances", *names), books


def _assigner(books: np.ndarray, moved: np.ndarray):
    """A function that assigns the parts of all vectors in Arrow batches; those without codes are compared with all entries."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            parts = _rows(batch["vector"]).reshape(batch.num_rows, len(books), -1)
            codes = np.zeros(parts.shape[:2], dtype=np.int64)
            distances = np.zeros_like(codes)
            known = len(batch["codes"].flatten()) > 0
            if known:
                codes, distances = _rows(batch["codes"]).copy(), _rows(batch["distances"]).copy()
            for p, entries in enumerate(books):
                reassign(parts[:, p], entries, moved[p], codes[:, p], distances[:, p])
            columns = {name: batch[name] for name in batch.schema.names} | {"codes": _lists(codes), "distances": _lists(distances)}
            yield pa.record_batch(list(columns.values()), names=list(columns))

    return assign


def _means(state: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks with each entry moved to the mean of its parts, rounded down; unused entries stay."""
    n_parts, n_entries, width = books.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_parts * n_entries, width + 1), dtype=np.int64)
        for batch in batches:
            if batch.num_rows:
                places = (_rows(batch["codes"]) + np.arange(n_parts) * n_entries).reshape(-1)
                np.add.at(sums[:, 1:], places, _rows(batch["vector"]).reshape(len(places), width))
                sums[:, 0] += np.bincount(places, minlength=len(sums))
        used = np.flatnonzero(sums[:, 0])
        yield pa.record_batch([pa.array(used), *(pa.array(c) for c in sums[used].T)], names=names)

    names = ["place", *(f"s{i}" for i in range(width + 1))]
    partial = state.select("vector", "codes").mapInArrow(add_up, ", ".join(f"{name} bigint" for name in names))
    totals = partial.groupBy("place").agg(*[F.sum(name).alias(name) for name in names[1:]])
    means = books.copy().reshape(-1, width)
    for place, count, *sums in totals.collect():  # one row for each entry in use
        means[place] = np.array(sums) // count
    return means.reshape(books.shape)
