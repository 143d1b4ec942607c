"""Ranking and top-k within windows.

Ranks use ``row_number`` over the window with a total order (count
descending, then key in ascending code-point order), so results are
deterministic.  With a rank limit Spark plans a ``WindowGroupLimit`` that
keeps only the best ``k`` rows per window before and after the shuffle.
Without one, the rows of all windows are sorted together, so that a window
with very many keys is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postline.operators.windows import with_positions

def rank_by_count(counts: DataFrame, key: str = "key", count: str = "n", k: int | None = None) -> DataFrame:
    """Rank every key of each window by ``count`` descending, ties by key
    ascending (binary strings compare by code point)."""
    order = F.col(count).desc(), F.col(key).asc()
    if k is None:
        ranked = with_positions(counts, "window_start", *order).withColumnRenamed("pos", "rank")
    else:
        rank = F.row_number().over(Window.partitionBy("window_start").orderBy(*order))
        ranked = counts.withColumn("rank", rank.cast("int")).where(F.col("rank") <= k)
    return ranked.select("window_start", "window_end", "rank", key, count)


def top_k_with_total(counts: DataFrame, key: str = "key", total: str = "distinct_keys", k: int = 10) -> DataFrame:
    """The ``k`` heaviest keys per window, with the window's distinct-key
    total before the cut.

    The total comes from a separate per-window aggregation joined on
    ``window_start``: a ``count(*) over (window)`` next to the rank would stop
    Spark from pruning to ``k`` rows before the shuffle.
    """
    top = rank_by_count(counts, key=key, k=k)
    # Counting keys with a positive count reads the counts themselves, so
    # both branches share one plan up to the keyed-count shuffle and Spark
    # reuses that exchange instead of scanning and shuffling twice.
    totals = counts.groupBy("window_start").agg(F.count_if(F.col("n") > 0).cast("bigint").alias(total))
    return top.join(totals, "window_start").select("window_start", "window_end", "rank", key, "n", total)
