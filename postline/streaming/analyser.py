"""The analyser as continuous streams over a landing folder of dump files.

Landed files hold whole dump files, and the file source picks them up in
modification-time order.  Each batch is summed up per pane, the step by which
windows slide.  Only these sums wait for the windows that cover them, and a
window is written once, whole, when the stream's time has passed its end, so the
sink only ever grows.  How files are grouped into batches changes no result.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postline import schemas
from postline.functions.text import utf16_length
from postline.functions.time import bucket_start, shift, sliding_starts
from postline.operators.features import with_text_features
from postline.operators.prepare import filter_min_length
from postline.operators.ranking import top_k_with_total
from postline.operators.reports import popular_lines_report
from postline.operators.windows import counted_median_stats, pane_key_counts, windows_of_panes
from postline.plans.analyser import (
    LATENESS_DELAY_SECONDS,
    OPERATIONS,
    count_late,
    kept_per_file,
    late_per_file,
    prepare,
    tag_occurrences,
    watermarks_met,
)
from postline.sinks.batches import read_batches, write_batch
from postline.sources.files import number_lines, scan_lines, stream_landed_table
from postline.streaming.runner import (
    Completed,
    StreamRun,
    Waiting,
    read_waiting,
    run_batches,
    run_in_order,
    write_waiting,
)

# How far a line's time may lie behind the newest line before its window closes.
DELAY_SECONDS = 10

# Size of the files in a micro-batch.  A batch costs seconds whatever it holds, so many small files should share one.
BYTES_PER_TRIGGER = 128 << 20

# Set to limit micro-batches by their number of files instead.
FILES_PER_TRIGGER = None


def dump_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """Landed dump lines as a stream: ``file_name, line_no, arrived_at,
    file_time, value``."""
    return stream_landed_table(spark, folder, schemas.DUMP_LINES, files_per_trigger or FILES_PER_TRIGGER, BYTES_PER_TRIGGER)


def follow_lines(
    spark: SparkSession, folder: str, sink: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The lines of a watched folder, as :func:`postline.sources.files.read_lines` gives them: append the lines of all files that are new to ``sink`` and return its content.

    The checkpoint records the files already read, so each is read once, also after a restart.
    """

    def add(batch: DataFrame, number: int) -> None:
        write_batch(number_lines(batch, folder), sink, number)

    run_batches(scan_lines(spark, folder, True, max_files_per_trigger), add, checkpoint)
    return read_batches(spark, sink, "file_name string, line_no int, ts timestamp, text string")


@dataclass
class ArrivalWindows:
    """Windows over lines whose time is that of their arrival.

    ``sums`` turns lines (``arrived_at, value``) into sums per pane of ``slide`` seconds, with the pane's start as ``bucket``.
    ``windows`` makes windows of the sums of several batches, and ``finish`` the result of those that have closed.
    """

    size: int
    slide: int
    sums: Callable[[DataFrame], DataFrame]
    windows: Callable[[DataFrame], DataFrame]
    finish: Callable[[DataFrame], DataFrame]


def _line_panes(lines: DataFrame) -> DataFrame:
    return pane_key_counts(filter_min_length(lines, "value"), "arrived_at", "value", 5).withColumnRenamed("pane", "bucket")


def _tag_panes(lines: DataFrame) -> DataFrame:
    tags = tag_occurrences(lines.select(F.col("arrived_at").alias("ts"), "value"))
    return pane_key_counts(tags, "ts", "tag", 5, key_name="tag").withColumnRenamed("pane", "bucket")


def _mean_panes(lines: DataFrame) -> DataFrame:
    """Counts of each character mean: what waits grows with the different values, one row each."""
    means = with_text_features(filter_min_length(lines, "value"), "value", vectorized=True)
    return pane_key_counts(means, "arrived_at", "char_mean", 5, key_name="char_mean").withColumnRenamed("pane", "bucket")


def _statistic_panes(lines: DataFrame) -> DataFrame:
    kept = filter_min_length(lines, "value").select(bucket_start("arrived_at", 10).alias("window_start"), "value")
    return _add_statistics(_statistic_rows(kept)).withColumnRenamed("window_start", "bucket")


def _key_windows(size: int, key: str) -> Callable[[DataFrame], DataFrame]:
    return lambda sums: windows_of_panes(sums.withColumnRenamed("bucket", "pane"), size, 5, key_name=key)


def _statistic_windows(sums: DataFrame) -> DataFrame:
    return _add_statistics(sums.withColumnRenamed("bucket", "window_start")).withColumn("window_end", shift("window_start", 10))


def batch_median(values: DataFrame, size: int = 5) -> DataFrame:
    """``mean2`` and ``median`` of closed windows: count, mean, minimum, exact median and maximum of the character means."""
    stats = counted_median_stats(values, "window_start", "char_mean")
    named = [F.col(f"{name}_value").alias(f"{name}_char_mean") for name in ("mean", "min", "median", "max")]
    return stats.select("window_start", shift("window_start", size).alias("window_end"), F.col("n").cast("bigint").alias("n"), *named)


def popular_lines_windows() -> ArrivalWindows:
    """The ten most repeated lines of each sliding window, with its number of distinct lines."""
    return ArrivalWindows(10, 5, _line_panes, _key_windows(10, "key"), top_k_with_total)


def hashtag_windows(size: int = 60) -> ArrivalWindows:
    """The ten heaviest hashtags of each sliding window, with its number of distinct tags."""
    ranked = lambda closed: top_k_with_total(closed, key="tag", total="distinct_tags")
    return ArrivalWindows(size, 5, _tag_panes, _key_windows(size, "tag"), ranked)


def statistics_windows() -> ArrivalWindows:
    """``average``, ``max``, ``sum`` and ``stdev`` per tumbling window."""
    return ArrivalWindows(10, 10, _statistic_panes, _statistic_windows, _statistics)


def median_windows() -> ArrivalWindows:
    """``mean2`` and ``median`` per tumbling window."""
    return ArrivalWindows(5, 5, _mean_panes, _key_windows(5, "char_mean"), batch_median)


# -- runs into a sink -------------------------------------------------------------


def _run_arrived(spark: SparkSession, lines: DataFrame, windows: ArrivalWindows, sink: str, checkpoint: str) -> StreamRun:
    """Stream ``lines`` and add each window's result to ``sink`` as it closes."""

    def write(done: Completed, number: int) -> int:
        made = windows.windows(done.rows)
        # Kept, as ranks, totals and medians each read the closed windows more than once.
        closed = made.where((F.col("window_end") > done.since) & (F.col("window_end") <= done.until)).persist()
        write_batch(windows.finish(closed), sink, number)
        closed.unpersist()
        return 0

    keep = windows.size - windows.slide
    lines = lines.select("arrived_at", "value")
    run_in_order(spark, lines, "arrived_at", windows.slide, windows.sums, write, f"{sink}-open", checkpoint, keep, DELAY_SECONDS, counted=True)
    nothing = windows.sums(spark.createDataFrame([], "arrived_at timestamp, value string"))
    return StreamRun(read_batches(spark, sink, windows.finish(windows.windows(nothing)).schema))


def run_popular_lines(spark: SparkSession, folder: str, sink: str, checkpoint: str) -> StreamRun:
    """As windows close, their ten most repeated lines and distinct totals go to ``sink``."""
    return _run_arrived(spark, dump_stream(spark, folder), popular_lines_windows(), sink, checkpoint)


def run_popular_lines_report(spark: SparkSession, folder: str, sink: str, checkpoint: str) -> StreamRun:
    """The report text of each sliding window, written as the window closes."""
    report = lambda closed: popular_lines_report(top_k_with_total(closed))
    return _run_arrived(spark, dump_stream(spark, folder), replace(popular_lines_windows(), finish=report), sink, checkpoint)


def run_hashtag_trends(spark: SparkSession, folder: str, sink: str, checkpoint: str, size: int = 60) -> StreamRun:
    """As sliding windows close, their ten heaviest tags and distinct totals go to ``sink``."""
    return _run_arrived(spark, dump_stream(spark, folder), hashtag_windows(size), sink, checkpoint)


RISING_COLUMNS = (
    "window_start timestamp, window_end timestamp, rank int, tag string, n bigint, previous_n bigint, increase bigint"
)


def rising_hashtags(panes: DataFrame, size: int = 60, slide: int = 5, k: int = 10) -> DataFrame:
    """From tag counts per pane, the ``k`` tags of each window whose use grew most since the window before it, which ended
    where it starts."""
    counts = windows_of_panes(panes, size, slide, key_name="tag")
    before = counts.select(shift("window_start", size).alias("window_start"), "tag", F.col("n").alias("previous_n"))
    both = counts.join(before, ["window_start", "tag"], "left").withColumn("previous_n", F.coalesce("previous_n", F.lit(0)))
    grown = both.withColumn("increase", F.col("n") - F.col("previous_n")).where("increase > 0")
    rank = F.row_number().over(Window.partitionBy("window_start").orderBy(F.desc("increase"), "tag"))
    top = grown.withColumn("rank", rank).where(F.col("rank") <= k)
    return top.select("window_start", "window_end", "rank", "tag", "n", "previous_n", "increase")


def run_rising_hashtags(spark: SparkSession, folder: str, sink: str, checkpoint: str, size: int = 60, slide: int = 5) -> StreamRun:
    """Trends as they start: per sliding window, the hashtags whose use grew most, written as soon as a later pane begins.

    Tag counts per pane wait for the windows that need them, those of the two windows compared.
    """

    def tag_counts(lines: DataFrame) -> DataFrame:
        tags = tag_occurrences(lines.select(F.col("arrived_at").alias("ts"), "value"))
        return pane_key_counts(tags, "ts", "tag", slide, key_name="tag").withColumnRenamed("pane", "bucket")

    def rank(done: Completed, number: int) -> int:
        rising = rising_hashtags(done.rows.withColumnRenamed("bucket", "pane"), size, slide)
        write_batch(rising.where((F.col("window_end") > done.since) & (F.col("window_end") <= done.until)), sink, number)
        return 0

    lines = dump_stream(spark, folder).select("arrived_at", "value")
    run_in_order(spark, lines, "arrived_at", slide, tag_counts, rank, f"{sink}-open", checkpoint, 2 * size - slide, counted=True)
    return StreamRun(read_batches(spark, sink, RISING_COLUMNS))


# Which column of the window statistics answers each operation.
STATISTICS = {"average": "avg_char_mean", "max": "max_char_sum", "sum": "total_length", "stdev": "rms_deviation"}


def operation_rows(closed: DataFrame, operation: str) -> DataFrame:
    """An operation's results of closed windows as ``operation, window_start, window_end, rank, key, n, value``."""
    if operation == "count":
        rows = closed.withColumn("value", F.col("distinct_keys"))
    else:
        if operation == "median":
            values = [F.col(f"{name}_char_mean") for name in ("min", "median", "max")]
        else:
            values = [F.col(STATISTICS.get(operation, "mean_char_mean")).cast("double")]
        rows = closed.select("window_start", "window_end", "n", F.posexplode(F.array(*values)).alias("place", "value"))
        rows = rows.withColumn("rank", F.col("place") + 1).withColumn("key", F.lit(None).cast("string"))
    return rows.select(
        F.lit(operation).alias("operation"), "window_start", "window_end", "rank", "key", "n", F.col("value").cast("double").alias("value")
    )


def operation_report(rows: DataFrame) -> DataFrame:
    """Report text of an operation's windows: ``operation, window_start, line_no, line``."""
    line = F.when(F.col("key").isNotNull(), F.format_string("(%d,%s)", "n", "key")).otherwise(F.format_string("%s: %f", "operation", "value"))
    return rows.select("operation", "window_start", F.col("rank").alias("line_no"), line.alias("line"))


def run_analyse(
    spark: SparkSession, folder: str, sink: str, checkpoint: str, operation: str, sample_n: int = 1, partitions: int | None = None
) -> StreamRun:
    """One named operation over a repeatable sample of one line in ``sample_n``, its lines spread over ``partitions``.

    As windows close, their rows go to ``sink``; :func:`operation_report` renders them.
    """
    if operation not in OPERATIONS:
        raise ValueError(f"unknown operation {operation!r}; expected one of {', '.join(OPERATIONS)}")
    if operation == "count":
        windows = popular_lines_windows()
    else:
        windows = statistics_windows() if operation in STATISTICS else median_windows()
    rows = lambda closed: operation_rows(windows.finish(closed), operation)
    lines = prepare(dump_stream(spark, folder), sample_n, partitions)
    return _run_arrived(spark, lines, replace(windows, finish=rows), sink, checkpoint)


def run_window_stats(spark: SparkSession, folder: str, sink: str, checkpoint: str) -> StreamRun:
    """The four window statistics, written as windows close."""
    return _run_arrived(spark, dump_stream(spark, folder), statistics_windows(), sink, checkpoint)


def run_batch_median(spark: SparkSession, folder: str, sink: str, checkpoint: str) -> StreamRun:
    """Mean, extremes and exact median of each 5 s window's character means, written as windows close."""
    return _run_arrived(spark, dump_stream(spark, folder), median_windows(), sink, checkpoint)


@dataclass
class EventWindows:
    """What an event-time stream makes of the lines in its windows.

    ``rows`` turns lines (``window_start, value``) into rows that ``add_up`` can add to each other, and to sums of earlier rows.
    ``finish`` makes the result of closed windows.
    """

    size: int
    slide: int
    rows: Callable[[DataFrame], DataFrame]
    add_up: Callable[[DataFrame], DataFrame]
    finish: Callable[[DataFrame], DataFrame]


def _statistic_rows(lines: DataFrame) -> DataFrame:
    sums = F.col("char_mean").alias("sum_char_mean"), F.col("char_sum").cast("bigint").alias("max_char_sum")
    lengths = F.col("text_length").cast("bigint").alias("total_length"), F.col("squared_deviation").alias("sum_sq_dev")
    return with_text_features(lines, "value", vectorized=True).select("window_start", F.lit(1).cast("bigint").alias("n"), *sums, *lengths)


def _add_statistics(rows: DataFrame) -> DataFrame:
    return rows.groupBy("window_start").agg(
        *[(F.max if name == "max_char_sum" else F.sum)(name).alias(name) for name in rows.columns if name != "window_start"]
    )


def _statistics(sums: DataFrame) -> DataFrame:
    mean = lambda name: F.col(name) / F.col("n")
    return sums.select(
        "window_start", "window_end", "n", mean("sum_char_mean").alias("avg_char_mean"), "max_char_sum", "total_length",
        F.sqrt(mean("sum_sq_dev")).alias("rms_deviation"),
    )


LATE_WINDOW_STATS = EventWindows(10, 10, _statistic_rows, _add_statistics, _statistics)
LATE_TOTAL_LENGTH = EventWindows(
    10,
    10,
    lambda lines: lines.select("window_start", F.lit(1).cast("bigint").alias("n"), utf16_length("value").cast("bigint").alias("total_length")),
    _add_statistics,
    lambda sums: sums.select("window_start", "window_end", "n", "total_length"),
)
LATE_POPULAR_LINES = EventWindows(
    10,
    5,
    lambda lines: lines.select("window_start", F.col("value").alias("key"), F.lit(1).cast("bigint").alias("n")),
    lambda rows: rows.groupBy("window_start", "key").agg(F.sum("n").alias("n")),
    top_k_with_total,
)


LATE_COLUMNS = "file_name string, arrived_at timestamp, watermark timestamp, n_kept bigint, n_late bigint"


def _run_late(spark: SparkSession, folder: str, windows: EventWindows, sink: str, checkpoint: str) -> StreamRun:
    """Run windows in event time (``file_time``), and write how many lines of each file came too late beside them.

    Each file meets the watermark that all files before it gave, also those of its own batch.  Sums of open windows wait for the
    next batch.
    """
    opened, late = f"{sink}-open", f"{sink}-late"
    end = shift("window_start", windows.size)
    finish = lambda sums: windows.finish(sums.withColumn("window_end", end))
    shape = windows.add_up(windows.rows(spark.createDataFrame([], "window_start timestamp, value string")))

    def handle(batch: DataFrame, number: int) -> None:
        session = batch.sparkSession  # its shuffles have few partitions
        before = read_waiting(session, opened, number, shape, "window_start")
        counts = kept_per_file(batch, windows.slide).persist()
        files = watermarks_met(counts, earlier=before.reached).persist()
        newest = files.agg(F.max(F.unix_micros("newest"))).first()[0]
        if newest is None:
            files.unpersist()
            counts.unpersist()
            return
        newest = max(newest, newest if before.reached is None else before.reached)
        kept = filter_min_length(batch, "value").join(files.select("file_name", "arrived_at", "watermark"), ["file_name", "arrived_at"])
        starts = F.explode(sliding_starts(bucket_start("file_time", windows.slide), windows.size, windows.slide))
        in_time = kept.select(starts.alias("window_start"), "value", "watermark").where(F.col("watermark").isNull() | (end > F.col("watermark")))
        rows = windows.rows(in_time)
        sums = windows.add_up(rows if before.rows is None else before.rows.union(rows)).persist()
        closed = end <= F.timestamp_micros(F.lit(newest - LATENESS_DELAY_SECONDS * 1_000_000))
        write_batch(finish(sums.where(closed)), sink, number)
        write_batch(count_late(counts, files), late, number)
        write_waiting(session, opened, number, Waiting(sums.where(~closed), newest))
        sums.unpersist()
        files.unpersist()
        counts.unpersist()

    run_batches(dump_stream(spark, folder).drop("line_no"), handle, checkpoint)
    return StreamRun(read_batches(spark, sink, finish(shape).schema), read_batches(spark, late, LATE_COLUMNS))


def run_late_lines(spark: SparkSession, folder: str, slide: int, sink: str, checkpoint: str) -> DataFrame:
    """Per landed file, the watermark it met and how many of its lines were late, written once each.

    Batches hand on the newest time that they have seen, so no file is read again.
    """
    reached = f"{sink}-reached"

    def count(batch: DataFrame, number: int) -> None:
        last = read_batches(spark, reached, "newest bigint", batch=number - 1)
        earlier = last.first()
        write_batch(late_per_file(batch, slide=slide, earlier=earlier and earlier.newest), sink, number)
        newest = filter_min_length(batch, "value").select(F.unix_micros("file_time").alias("newest")).union(last)
        write_batch(newest.agg(F.max("newest").alias("newest")), reached, number)

    run_batches(dump_stream(spark, folder), count, checkpoint)
    return read_batches(spark, sink, LATE_COLUMNS)


def run_late_total_length(spark: SparkSession, folder: str, sink: str, checkpoint: str) -> StreamRun:
    """Line count and total UTF-16 length per window in event time."""
    return _run_late(spark, folder, LATE_TOTAL_LENGTH, sink, checkpoint)


def run_late_window_stats(spark: SparkSession, folder: str, sink: str, checkpoint: str) -> StreamRun:
    """The four window statistics in event time."""
    return _run_late(spark, folder, LATE_WINDOW_STATS, sink, checkpoint)


def run_late_popular_lines(spark: SparkSession, folder: str, sink: str, checkpoint: str) -> StreamRun:
    """Popular lines in event time."""
    return _run_late(spark, folder, LATE_POPULAR_LINES, sink, checkpoint)
