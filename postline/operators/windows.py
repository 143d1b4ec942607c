"""Windowed aggregations: keyed counts, tumbling statistics, volumes,
running totals and exact order statistics.

Sliding windows are built from panes: rows are first counted per
``(pane, key)`` with a map-side partial aggregation, and only those pane
counts are copied into the ``size / slide`` windows that cover the pane.
A 60 s window sliding by 5 s therefore copies one row per distinct pane key
twelve times instead of every input row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postline.functions.time import bucket_start, shift, sliding_starts


def with_window(df: DataFrame, ts: str, seconds: int) -> DataFrame:
    """Add ``window_start`` and ``window_end`` of the tumbling window."""
    return df.withColumn("window_start", bucket_start(ts, seconds)).withColumn(
        "window_end", shift("window_start", seconds)
    )


def pane_key_counts(df: DataFrame, ts: str, key: str, slide: int = 5, key_name: str = "key") -> DataFrame:
    """Occurrences of each ``key`` per pane of ``slide`` seconds: ``pane, <key_name>, n``."""
    panes = df.select(bucket_start(ts, slide).alias("pane"), F.col(key).alias(key_name))
    return panes.groupBy("pane", key_name).agg(F.count(F.lit(1)).alias("n"))


def windows_of_panes(panes: DataFrame, size: int = 10, slide: int = 5, key_name: str = "key") -> DataFrame:
    """Counts per sliding window from counts per pane: ``window_start, window_end, <key_name>, n``."""
    if size == slide:
        windows = panes.withColumnRenamed("pane", "window_start")
    else:
        windows = (
            panes.select(F.explode(sliding_starts("pane", size, slide)).alias("window_start"), key_name, "n")
            .groupBy("window_start", key_name)
            .agg(F.sum("n").alias("n"))
        )
    return windows.select("window_start", shift("window_start", size).alias("window_end"), key_name, F.col("n").cast("bigint"))


def sliding_key_counts(
    df: DataFrame, ts: str, key: str, size: int = 10, slide: int = 5, key_name: str = "key"
) -> DataFrame:
    """Occurrences of each ``key`` per window of ``size`` seconds starting
    every ``slide`` seconds: ``window_start, window_end, <key_name>, n``."""
    return windows_of_panes(pane_key_counts(df, ts, key, slide, key_name), size, slide, key_name)


def distinct_per_window(counts: DataFrame, name: str = "distinct_keys") -> DataFrame:
    """From keyed window counts: ``n_lines`` (all rows) and the number of
    distinct keys per window."""
    return counts.groupBy("window_start", "window_end").agg(
        F.sum("n").cast("bigint").alias("n_lines"), F.count(F.lit(1)).cast("bigint").alias(name)
    )


def tumbling_stats(df: DataFrame, ts: str, seconds: int, *aggs) -> DataFrame:
    """Aggregates per tumbling window, keyed on ``window_start``."""
    return with_window(df, ts, seconds).groupBy("window_start", "window_end").agg(*aggs)


def bucket_volume(df: DataFrame, ts: str, seconds: int = 2) -> DataFrame:
    """Rows per non-empty tumbling bucket: ``window_start, window_end, n``."""
    return tumbling_stats(df, ts, seconds, F.count(F.lit(1)).cast("bigint").alias("n"))


# Running totals are computed in blocks of this many seconds of window
# starts, so no single task has to order the whole history.
RUNNING_BLOCK_SECONDS = 86_400


def running_total(volume: DataFrame, order: str = "window_start", value: str = "n", name: str = "running") -> DataFrame:
    """Cumulative sum of ``value`` in ``order``.

    Rows are grouped into day blocks; block totals are prefixed over the
    (few) blocks, and each block runs its own cumulative sum in parallel.
    """
    blocked = volume.withColumn("_block", F.floor(F.unix_seconds(order) / F.lit(RUNNING_BLOCK_SECONDS)))
    totals = blocked.groupBy("_block").agg(F.sum(value).alias("_block_total"))
    offsets = totals.select(
        "_block",
        F.coalesce(
            F.sum("_block_total").over(Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    within = F.sum(value).over(
        Window.partitionBy("_block").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        blocked.withColumn("_within", within)
        .join(offsets, "_block")
        .withColumn(name, (F.col("_offset") + F.col("_within")).cast("bigint"))
        .drop("_block", "_within", "_offset")
    )


def with_positions(df: DataFrame, group: str, *order) -> DataFrame:
    """Add each row's 1-based position ``pos`` within ``group`` by the columns
    ``order``, and the group's number of rows ``n_rows``.

    The rows are range-partitioned and sorted on the group and the order, so a
    large group is spread over many tasks instead of one.  Each task's rows
    get increasing ids; per ``(group, task)`` counts, prefixed within each
    group, turn them into positions.  Only the small count table is joined
    back.  Equal rows may take their positions in any order.
    """
    ordered = df.orderBy(group, *order).withColumn("_id", F.monotonically_increasing_id())
    ordered = ordered.withColumn("_task", F.shiftright("_id", 33))
    spans = ordered.groupBy(group, "_task").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(group).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select(
        group,
        "_task",
        "_first",
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"),
        F.sum("_rows").over(Window.partitionBy(group)).alias("_n"),
    )
    return ordered.join(spans, [group, "_task"]).select(
        *df.columns,
        (F.col("_offset") + F.col("_id") - F.col("_first") + 1).cast("int").alias("pos"),
        F.col("_n").cast("bigint").alias("n_rows"),
    )


def ordered_positions(df: DataFrame, group: str, value: str) -> DataFrame:
    """Each value's 1-based position by ascending ``value`` within ``group``,
    with the group's size ``n``."""
    return with_positions(df.select(group, value), group, value).select(group, "pos", F.col("n_rows").alias("n"), value)


def exact_median_stats(df: DataFrame, group: str, value: str) -> DataFrame:
    """``n``, minimum, exact median and maximum of ``value`` per ``group``.

    The median is the middle value for odd ``n`` and the mean of the two
    middle values for even ``n``; it is read off :func:`ordered_positions`,
    so no group is ever held in one aggregation buffer.
    """
    pos = ordered_positions(df, group, value)
    lo = F.floor((F.col("n") + 1) / 2)
    hi = F.floor(F.col("n") / 2) + 1
    picked = pos.where((F.col("pos") == 1) | (F.col("pos") == F.col("n")) | (F.col("pos") == lo) | (F.col("pos") == hi))
    return picked.groupBy(group).agg(
        F.first("n").alias("n"),
        F.min(value).alias("min_value"),
        F.avg(F.when((F.col("pos") == lo) | (F.col("pos") == hi), F.col(value))).alias("median_value"),
        F.max(value).alias("max_value"),
    )


def counted_median_stats(counts: DataFrame, group: str, value: str, count: str = "n") -> DataFrame:
    """``n``, mean, minimum, exact median and maximum per ``group`` from the number of times each ``value`` occurs.

    Values are cut into blocks of one unit, so a group with very many values is spread over many tasks.  Each block's counts
    are added up in order and start from the total of the blocks before it.
    """
    block = F.coalesce(F.floor(value), F.lit(-(1 << 62)))  # null values come first
    blocked = counts.select(group, value, count, block.alias("_block"))
    spans = blocked.groupBy(group, "_block").agg(F.sum(count).alias("_rows"))
    earlier = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select(
        group,
        "_block",
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"),
        F.sum("_rows").over(Window.partitionBy(group)).alias("_n"),
    )
    upto = F.sum(count).over(Window.partitionBy(group, "_block").orderBy(value).rowsBetween(Window.unboundedPreceding, 0))
    placed = blocked.withColumn("_within", upto).join(spans, [group, "_block"])
    last = F.col("_offset") + F.col("_within")
    holds = lambda position: (last >= position) & (last - F.col(count) < position)
    middle = lambda position: F.max(F.when(holds(position), F.col(value)))
    return placed.groupBy(group).agg(
        F.max("_n").alias("n"),
        (F.sum(F.col(value) * F.col(count)) / F.sum(count)).alias("mean_value"),
        F.min(value).alias("min_value"),
        ((middle(F.floor((F.col("_n") + 1) / 2)) + middle(F.floor(F.col("_n") / 2) + 1)) / 2).alias("median_value"),
        F.max(value).alias("max_value"),
    )


# The running maximum orders rows within blocks of this many seconds.
MAX_BLOCK_SECONDS = 60


def max_before(rows: DataFrame, time_col: str, tie_col: str, value: str, name: str, block_seconds: int = MAX_BLOCK_SECONDS) -> DataFrame:
    """Add ``name``: the largest ``value`` over all rows strictly before each
    row in ``(time_col, tie_col)`` order; null for the first row.

    Rows are cut into time blocks: each block orders only its own rows, and
    the maxima of earlier blocks come from a table with one row per block.
    """
    blocked = rows.withColumn("_block", F.floor(F.unix_seconds(time_col) / F.lit(block_seconds)))
    block_max = blocked.groupBy("_block").agg(F.max(value).alias("_bmax"))
    prefix = block_max.select(
        "_block", F.max("_bmax").over(Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)).alias("_prefix")
    )
    within = F.max(value).over(
        Window.partitionBy("_block").orderBy(time_col, tie_col).rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        blocked.withColumn("_within", within)
        .join(prefix, "_block")
        .withColumn(name, F.greatest("_prefix", "_within"))
        .drop("_block", "_within", "_prefix")
    )
