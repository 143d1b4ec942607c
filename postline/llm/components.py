"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postline.llm.tables import stored


def _to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link each vertex's neighbours (only larger ones, or only smaller ones and itself) to its smallest one."""
    both = links.union(links.select("b", "a")).toDF("u", "v")
    near = both if larger_only else both.where("v < u")
    smallest = near.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    if larger_only:
        moved = near.where("v > u").join(smallest, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    else:
        moved = near.join(smallest, "u").select(F.col("v").alias("a"), F.col("m").alias("b")).union(smallest)
    return moved.where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``vertex, component`` for each vertex of the undirected ``links`` (columns ``a, b``), the component being its
    smallest vertex.

    Larger neighbours, then smaller ones, are linked to the smallest neighbour in turn, until every vertex is linked
    to its component's smallest only.  This takes about the logarithm of the longest chain in rounds, and a vertex
    with very many links is only ever counted and joined, never gathered.
    """
    links = stored(links.select("a", "b").where("a != b"), "component-links")
    state = lambda df: df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    before, now = None, state(links)
    while now != before:
        links = stored(_to_smallest(_to_smallest(links, True), False), "component-links")
        before, now = now, state(links)
    own = links.select("b", "b").distinct()
    return links.union(own).toDF("vertex", "component")
