"""Approximate window summaries with bounded error and bounded state.

- Medians use ``percentile_approx``, whose per-group sketch has a fixed size
  set by its accuracy.
- Distinct counts merge fixed-size HyperLogLog sketches built per pane, so a
  sliding window unions a few sketches instead of re-reading its rows.
- Heavy hitters come from frequency sketches of a fixed number of keys.  An
  estimate is off by at most 3.5 / 4096 of the window's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postline.functions.time import bucket_start, shift, sliding_starts
from postline.operators.ranking import rank_by_count
from postline.operators.windows import with_window

# percentile_approx accuracy: rank error at most n / accuracy.
MEDIAN_ACCURACY = 10_000

# HyperLogLog register count is 2**HLL_LG_K; relative error about
# 1.04 / sqrt(2**HLL_LG_K), 0.4% at 16.
HLL_LG_K = 16

# Keys that a frequency sketch tracks; it then has 4096 places.
TRACKED_KEYS = 3000


def approx_median(df: DataFrame, ts: str, value: str, seconds: int = 5, accuracy: int = MEDIAN_ACCURACY) -> DataFrame:
    """``n`` and an approximate median of ``value`` per tumbling window."""
    return (
        with_window(df, ts, seconds)
        .groupBy("window_start", "window_end")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n"),
            F.percentile_approx(value, 0.5, accuracy).cast("double").alias("approx_median"),
        )
    )


def approx_distinct(df: DataFrame, ts: str, key: str, size: int = 10, slide: int = 5) -> DataFrame:
    """Rows and estimated distinct ``key`` values per sliding window; the
    estimate never exceeds the row count."""
    panes = df.groupBy(bucket_start(ts, slide).alias("pane")).agg(
        F.count(F.lit(1)).alias("rows"), F.hll_sketch_agg(key, HLL_LG_K).alias("sketch")
    )
    windows = panes.select(F.explode(sliding_starts("pane", size, slide)).alias("window_start"), "rows", "sketch")
    return windows.groupBy("window_start").agg(
        F.sum("rows").cast("bigint").alias("n_lines"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch", True)).alias("_est"),
    ).select(
        "window_start",
        shift("window_start", size).alias("window_end"),
        "n_lines",
        F.least(F.col("_est"), F.col("n_lines")).cast("bigint").alias("distinct_estimate"),
    )


def heavy_hitters(
    df: DataFrame, ts: str, key: str, size: int, slide: int, k: int = 10, tracked: int = TRACKED_KEYS, key_name: str = "key"
) -> DataFrame:
    """Approximate top ``k`` keys per sliding window with estimated counts.

    Each pane keeps one frequency sketch of at most ``tracked`` keys, and a
    window combines its panes' sketches, so neither ever holds all keys.
    """
    panes = df.groupBy(bucket_start(ts, slide).alias("pane")).agg(
        F.expr(f"approx_top_k_accumulate(`{key}`, {tracked})").alias("sketch")
    )
    windows = panes.select(F.explode(sliding_starts("pane", size, slide)).alias("window_start"), "sketch")
    best = windows.groupBy("window_start").agg(F.expr(f"approx_top_k_combine(sketch, {tracked})").alias("sketch"))
    rows = best.select(
        "window_start",
        shift("window_start", size).alias("window_end"),
        F.explode(F.expr(f"approx_top_k_estimate(sketch, {k})")).alias("found"),
    ).select("window_start", "window_end", F.col("found.item").alias(key_name), F.col("found.count").alias("n_estimate"))
    return rank_by_count(rows, key=key_name, count="n_estimate", k=k)
