"""A keyed table that merges rewrite in part.

Rows are dealt to a fixed number of parts by a hash of their key.  A merge reads, combines and writes only the parts that its
rows belong to, and then adds a manifest that says which merge wrote each part last.  Readers follow the newest manifest.
It appears in one step, so an interrupted merge leaves the table as it was and can simply run again.  Of two merges at the
same time, the second to finish fails and changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postline.sinks.batches import last_batch, read_batches, write_batch

TABLE_PARTS = 16

# One row per part with the merge that wrote it, and one without a part for the table itself.
MANIFEST = "part int, merge int, parts int, columns string"


def _manifest(spark: SparkSession, folder: str) -> tuple[int, dict[int, int], int, StructType] | None:
    """The newest manifest: its number, the merge behind each part, the number of parts and the table's columns."""
    number = last_batch(spark, f"{folder}/manifests", 1 << 31)
    if number is None:
        return None
    rows = read_batches(spark, f"{folder}/manifests", MANIFEST, batch=number).collect()  # as many as the table has parts
    table = next(r for r in rows if r.part is None)
    return number, {r.part: r.merge for r in rows if r.part is not None}, table.parts, StructType.fromDDL(table.columns)


def _read_parts(spark: SparkSession, folder: str, merges: dict[int, int], columns: StructType) -> DataFrame:
    paths = [f"{folder}/rows/batch={merge}/part_no={part}" for part, merge in sorted(merges.items())]
    return spark.read.schema(columns).parquet(*paths) if paths else spark.createDataFrame([], columns)


def read_latest(spark: SparkSession, folder: str) -> DataFrame | None:
    """The table after its last merge, or None for a new table."""
    found = _manifest(spark, folder)
    return found and _read_parts(spark, folder, found[1], found[3])


def merge_by_key(
    spark: SparkSession,
    folder: str,
    rows: DataFrame,
    combine: Callable[[DataFrame], DataFrame],
    key: str,
    removed: DataFrame | None = None,
    newly_removed: DataFrame | None = None,
    parts: int = TABLE_PARTS,
) -> DataFrame:
    """Upsert ``rows`` into the table and return the table.

    ``combine`` reduces the union of the current rows and ``rows`` to one row per key; it must be idempotent, so merging the
    same rows twice leaves the table unchanged.  Keys in ``removed`` (a frame with the one column ``key``) are dropped after
    combining.  Rows that the table already has are only dropped for keys in ``newly_removed``, by default all of ``removed``.
    ``parts`` is set when the table is new; choose it so that a part fits into one task.
    """
    number, merges, parts, columns = _manifest(spark, folder) or (0, {}, parts, rows.schema)
    part = F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")
    touching = rows.select(key)
    if removed is not None:
        touching = touching.union((removed if newly_removed is None else newly_removed).select(key))
    touched = {r.part for r in touching.select(part.alias("part")).distinct().collect()}  # at most the number of parts
    current = _read_parts(spark, folder, {p: m for p, m in merges.items() if p in touched}, columns)
    merged = combine(current.unionByName(rows))
    if removed is not None:
        merged = merged.join(removed, key, "left_anti")

    # An interrupted merge has used up its number.
    number = max(number, last_batch(spark, f"{folder}/rows", 1 << 31) or 0) + 1
    dealt = merged.select(*columns.names, part.alias("part_no")).repartition(max(len(touched), 1), "part_no")
    write_batch(dealt, f"{folder}/rows", number, partition_by=("part_no",))
    written = read_batches(spark, f"{folder}/rows", "part_no int", batch=number).distinct().collect()
    merges = {p: m for p, m in merges.items() if p not in touched} | {r.part_no: number for r in written}
    manifest = [(p, m, None, None) for p, m in merges.items()] + [(None, None, parts, _ddl(columns))]
    if not write_batch(spark.createDataFrame(manifest, MANIFEST).coalesce(1), f"{folder}/manifests", number):
        raise RuntimeError(f"another merge has changed {folder} at the same time")
    return _read_parts(spark, folder, merges, columns)


def _ddl(columns: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in columns)
