"""The analyser: windowed statistics and popular lines of a text dump.

The dump arrives as lines with an arrival time.  Every operation keeps the
lines longer than three UTF-16 units, may sample one line in ``n`` by the
line's identity, and then aggregates per window:

- ``count``: the ten most repeated lines per 10 s window sliding by 5 s,
  with the window's distinct-line total;
- ``average``, ``max``, ``sum``, ``stdev``: statistics of the lines'
  character values per tumbling 10 s window;
- ``mean2``, ``median``: per 5 s batch.

Each ``analyse_*`` job takes ``(spark, base_dir)`` and reads ``dump_lines``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postline.functions.text import DEVIATION_CENTER, hashtags, words
from postline.operators import approx
from postline.operators.features import with_text_features
from postline.operators.prepare import filter_min_length, rebalance, sample_one_in
from postline.operators.ranking import rank_by_count, top_k_with_total
from postline.operators.reports import hashtag_report, popular_lines_report, stats_report
from postline.functions.posts import sample_key
from postline.functions.time import bucket_start, shift, sliding_starts
from postline.operators.windows import (
    counted_median_stats,
    distinct_per_window,
    max_before,
    exact_median_stats,
    ordered_positions,
    sliding_key_counts,
    tumbling_stats,
    with_window,
)
from postline.session import scratch_dir
from postline.sinks.batches import publish
from postline.sources.tables import read_table

# Analyser windows, in seconds.
COUNT_SIZE, COUNT_SLIDE = 10, 5
STATS_SIZE = 10
BATCH_SIZE = 5
TOP_K = 10

# Sampling seed of the repeatable one-in-n sampler.
SAMPLE_SEED = 42

OPERATIONS = ("count", "average", "max", "sum", "stdev", "mean2", "median")


def dump_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The landed dump lines, timed by arrival: ``file_name, line_no, ts,
    value``."""
    return read_table(spark, base_dir, "dump_lines").select(
        "file_name", "line_no", F.col("arrived_at").alias("ts"), "value"
    )


def prepare(lines: DataFrame, sample_n: int = 1, partitions: int | None = None, seed: int = SAMPLE_SEED) -> DataFrame:
    """Keep lines longer than three units, then sample one in ``sample_n``.

    Both steps are row filters and run inside the scan's stage; an optional
    rebalance comes after them so it shuffles only the kept rows.
    """
    kept = sample_one_in(filter_min_length(lines, "value"), sample_n, seed)
    return rebalance(kept, partitions) if partitions else kept


# -- count ------------------------------------------------------------------


def line_counts(lines: DataFrame, size: int = COUNT_SIZE, slide: int = COUNT_SLIDE) -> DataFrame:
    """Occurrences of each exact line per sliding window."""
    return sliding_key_counts(lines, "ts", "value", size, slide)


def popular_lines(lines: DataFrame, k: int = TOP_K, size: int = COUNT_SIZE, slide: int = COUNT_SLIDE) -> DataFrame:
    """The ``k`` most repeated lines per sliding window with the distinct
    total."""
    return top_k_with_total(line_counts(lines, size, slide), key="key", total="distinct_keys", k=k)


# -- statistics ---------------------------------------------------------------


def _features(lines: DataFrame) -> DataFrame:
    return with_text_features(lines.select("ts", "value"), "value")


def avg_char_mean(lines: DataFrame, seconds: int = STATS_SIZE) -> DataFrame:
    return tumbling_stats(
        _features(lines),
        "ts",
        seconds,
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.sum("char_mean").alias("sum_char_mean"),
    ).withColumn("avg_char_mean", F.col("sum_char_mean") / F.col("n"))


def max_char_sum(lines: DataFrame, seconds: int = STATS_SIZE) -> DataFrame:
    return tumbling_stats(
        _features(lines),
        "ts",
        seconds,
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.max("char_sum").cast("bigint").alias("max_char_sum"),
    )


def total_length(lines: DataFrame, seconds: int = STATS_SIZE) -> DataFrame:
    return tumbling_stats(
        _features(lines),
        "ts",
        seconds,
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.sum("text_length").cast("bigint").alias("total_length"),
    )


def rms_deviation(lines: DataFrame, seconds: int = STATS_SIZE, center: float = DEVIATION_CENTER) -> DataFrame:
    """Root-mean-square distance of the character means from ``center``,
    dividing by ``n``."""
    feats = with_text_features(lines.select("ts", "value"), "value", center=center)
    return tumbling_stats(
        feats,
        "ts",
        seconds,
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.sum("squared_deviation").alias("sum_sq_dev"),
    ).withColumn("rms_deviation", F.sqrt(F.col("sum_sq_dev") / F.col("n")))


def char_mean_stddev(lines: DataFrame, seconds: int = STATS_SIZE) -> DataFrame:
    """Population standard deviation of the character means around the
    window's own mean."""
    return tumbling_stats(
        _features(lines),
        "ts",
        seconds,
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.avg("char_mean").alias("mean_char_mean"),
        F.stddev_pop("char_mean").alias("stddev_char_mean"),
    )


def batch_mean(lines: DataFrame, seconds: int = BATCH_SIZE) -> DataFrame:
    return tumbling_stats(
        _features(lines),
        "ts",
        seconds,
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.avg("char_mean").alias("mean_char_mean"),
    )


def batch_median(lines: DataFrame, seconds: int = BATCH_SIZE) -> DataFrame:
    """Count, minimum, exact median and maximum of the character means per
    batch."""
    feats = with_window(_features(lines), "ts", seconds)
    stats = exact_median_stats(feats, "window_start", "char_mean")
    return stats.select(
        "window_start",
        F.timestamp_micros(F.unix_micros("window_start") + F.lit(seconds * 1_000_000)).alias("window_end"),
        "n",
        F.col("min_value").alias("min_char_mean"),
        F.col("median_value").alias("median_char_mean"),
        F.col("max_value").alias("max_char_mean"),
    )


def sorted_batch_values(lines: DataFrame, seconds: int = BATCH_SIZE) -> DataFrame:
    """Every character mean of each batch at its ascending position."""
    feats = with_window(_features(lines), "ts", seconds)
    pos = ordered_positions(feats, "window_start", "char_mean")
    return pos.select(
        "window_start",
        F.timestamp_micros(F.unix_micros("window_start") + F.lit(seconds * 1_000_000)).alias("window_end"),
        "pos",
        "char_mean",
    )


def analyse(lines: DataFrame, operation: str, sample_n: int = 1, partitions: int | None = None) -> DataFrame:
    """Run one analyser operation over raw lines (``ts, value`` and the
    identity columns ``file_name, line_no``)."""
    if operation not in OPERATIONS:
        raise ValueError(f"unknown operation {operation!r}; expected one of {', '.join(OPERATIONS)}")
    kept = prepare(lines, sample_n, partitions)
    if operation == "count":
        return popular_lines(kept)
    if operation == "average":
        return avg_char_mean(kept)
    if operation == "max":
        return max_char_sum(kept)
    if operation == "sum":
        return total_length(kept)
    if operation == "stdev":
        return rms_deviation(kept)
    if operation == "mean2":
        return batch_mean(kept)
    return batch_median(kept)


# -- jobs over the dump_lines table ---------------------------------------------


def analyse_popular_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Analyser ``count`` over the whole dump, written as a table and read back."""
    return publish(popular_lines(prepare(dump_lines(spark, base_dir))), scratch_dir(spark, "popular-lines"))


def analyse_sampled_popular_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Analyser ``count`` over a repeatable one-in-four sample of the dump."""
    return popular_lines(prepare(dump_lines(spark, base_dir), sample_n=4))


def analyse_avg_char_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    return avg_char_mean(prepare(dump_lines(spark, base_dir)))


def analyse_max_char_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    return max_char_sum(prepare(dump_lines(spark, base_dir)))


def analyse_total_length(spark: SparkSession, base_dir: str) -> DataFrame:
    return total_length(prepare(dump_lines(spark, base_dir)))


def analyse_rms_deviation(spark: SparkSession, base_dir: str) -> DataFrame:
    return rms_deviation(prepare(dump_lines(spark, base_dir)))


def analyse_batch_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    return batch_mean(prepare(dump_lines(spark, base_dir)))


def analyse_batch_median(spark: SparkSession, base_dir: str) -> DataFrame:
    return batch_median(prepare(dump_lines(spark, base_dir)))


def analyse_dispatch(spark: SparkSession, base_dir: str, operation: str = "count", sample_n: int = 1, partitions: int = 8) -> DataFrame:
    """The analyser's entry point: one named operation, a sampling
    denominator and a partition count."""
    return analyse(dump_lines(spark, base_dir), operation, sample_n, partitions)


def window_char_mean_stddev(spark: SparkSession, base_dir: str) -> DataFrame:
    return char_mean_stddev(prepare(dump_lines(spark, base_dir)))


def window_key_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return line_counts(prepare(dump_lines(spark, base_dir)))


def window_distinct_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return distinct_per_window(line_counts(prepare(dump_lines(spark, base_dir))))


def rank_lines_by_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every line of each sliding window, ranked by count."""
    return rank_by_count(line_counts(prepare(dump_lines(spark, base_dir))))


def sort_batch_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return sorted_batch_values(prepare(dump_lines(spark, base_dir)))


def popular_lines_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The popular-lines report text per sliding window, written as a table and read back."""
    ranked = popular_lines(prepare(dump_lines(spark, base_dir)))
    return publish(popular_lines_report(ranked), scratch_dir(spark, "popular-lines-report"))


def window_summary(lines: DataFrame, seconds: int = STATS_SIZE, center: float = DEVIATION_CENTER) -> DataFrame:
    """All four tumbling statistics (``average``, ``max``, ``sum``,
    ``stdev``) of each window in one aggregation."""
    feats = with_text_features(lines.select("ts", "value"), "value", center=center)
    return tumbling_stats(
        feats,
        "ts",
        seconds,
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.sum("char_mean").alias("sum_char_mean"),
        F.max("char_sum").cast("bigint").alias("max_char_sum"),
        F.sum("text_length").cast("bigint").alias("total_length"),
        F.sum("squared_deviation").alias("sum_sq_dev"),
    ).select(
        "window_start",
        "window_end",
        "n",
        "sum_char_mean",
        (F.col("sum_char_mean") / F.col("n")).alias("avg_char_mean"),
        "max_char_sum",
        "total_length",
        "sum_sq_dev",
        F.sqrt(F.col("sum_sq_dev") / F.col("n")).alias("rms_deviation"),
    )


def batch_summary(lines: DataFrame, seconds: int = BATCH_SIZE) -> DataFrame:
    """Mean, count, minimum, exact median and maximum per batch window."""
    means = batch_mean(lines, seconds).select("window_start", "mean_char_mean")
    return batch_median(lines, seconds).join(means, "window_start")


def stats_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report text of the six statistics operations per window, written as a table and read back."""
    kept = prepare(dump_lines(spark, base_dir))
    return publish(stats_report(window_summary(kept), batch_summary(kept)), scratch_dir(spark, "statistics-report"))


# -- words and hashtags -----------------------------------------------------------


def tag_occurrences(lines: DataFrame) -> DataFrame:
    """One row per hashtag occurrence: ``ts, tag`` (no length filter)."""
    return lines.select("ts", F.explode(hashtags("value")).alias("tag"))


def trending_hashtags(lines: DataFrame, size: int, slide: int = COUNT_SLIDE, k: int = TOP_K) -> DataFrame:
    counts = sliding_key_counts(tag_occurrences(lines), "ts", "tag", size, slide, key_name="tag")
    return top_k_with_total(counts, key="tag", total="distinct_tags", k=k)


def trending_hashtags_60s(spark: SparkSession, base_dir: str) -> DataFrame:
    return trending_hashtags(dump_lines(spark, base_dir), 60)


def trending_hashtags_10s(spark: SparkSession, base_dir: str) -> DataFrame:
    return trending_hashtags(dump_lines(spark, base_dir), 10)


def hashtag_report_60s(spark: SparkSession, base_dir: str) -> DataFrame:
    """The report text of trending hashtags per 60 s window, written as a table and read back."""
    return publish(hashtag_report(trending_hashtags_60s(spark, base_dir), 60), scratch_dir(spark, "hashtag-report"))


def hashtag_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct hashtag over the whole dump: occurrences and lines."""
    lines = read_table(spark, base_dir, "dump_lines")
    per_line = lines.select("file_name", "line_no", F.explode(hashtags("value")).alias("tag")).groupBy(
        "file_name", "line_no", "tag"
    ).agg(F.count(F.lit(1)).alias("k"))
    return per_line.groupBy("tag").agg(
        F.sum("k").cast("bigint").alias("n"), F.count(F.lit(1)).cast("bigint").alias("n_lines")
    )


def popular_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most frequent words longer than three units per sliding
    window."""
    tokens = dump_lines(spark, base_dir).select("ts", F.explode(words("value")).alias("value"))
    counts = sliding_key_counts(filter_min_length(tokens, "value"), "ts", "value", COUNT_SIZE, COUNT_SLIDE, key_name="word")
    return top_k_with_total(counts, key="word", total="distinct_words", k=TOP_K)


# -- approximate summaries --------------------------------------------------------


def approx_batch_median(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_median(_features(prepare(dump_lines(spark, base_dir))), "ts", "char_mean", BATCH_SIZE)


def approx_distinct_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_distinct(prepare(dump_lines(spark, base_dir)), "ts", "value", COUNT_SIZE, COUNT_SLIDE)


def approx_popular_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.heavy_hitters(prepare(dump_lines(spark, base_dir)), "ts", "value", COUNT_SIZE, COUNT_SLIDE, TOP_K)


def approx_top_hashtags_60s(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.heavy_hitters(
        tag_occurrences(dump_lines(spark, base_dir)), "ts", "tag", 60, COUNT_SLIDE, TOP_K, key_name="tag"
    )


# -- lateness -------------------------------------------------------------------

# Event-time streams close a window once the newest event time, less this
# delay, passes its end.
LATENESS_DELAY_SECONDS = 10


def late_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per dump file, how many of its kept lines an event-time stream drops as late."""
    return late_per_file(read_table(spark, base_dir, "dump_lines"))


def kept_per_file(lines: DataFrame, slide: int = STATS_SIZE) -> DataFrame:
    """Kept lines per dump file and bucket of their time: ``file_name, arrived_at, bucket, newest, n``.

    A few rows per file, from which its watermark and its late lines both follow.
    """
    kept = filter_min_length(lines.select("file_name", "arrived_at", "file_time", "value"), "value")
    return kept.groupBy("file_name", "arrived_at", bucket_start("file_time", slide).alias("bucket")).agg(
        F.max("file_time").alias("newest"), F.count(F.lit(1)).cast("bigint").alias("n")
    )


def watermarks_met(counts: DataFrame, delay: int = LATENESS_DELAY_SECONDS, earlier: int | None = None) -> DataFrame:
    """Per dump file with kept lines: ``file_name, arrived_at, newest, n_kept, watermark``, from :func:`kept_per_file`.

    The watermark before a file is the largest ``file_time`` of kept lines in
    all earlier files, by arrival, less ``delay``.  Where lines were read before
    these, ``earlier`` is the largest ``file_time`` among them, in microseconds.
    """
    files = counts.groupBy("file_name", "arrived_at").agg(F.max("newest").alias("newest"), F.sum("n").alias("n_kept"))
    marked = max_before(files, "arrived_at", "file_name", "newest", "_before")
    if earlier is not None:
        marked = marked.withColumn("_before", F.greatest("_before", F.timestamp_micros(F.lit(earlier))))
    return marked.select("file_name", "arrived_at", "newest", "n_kept", shift("_before", -delay).alias("watermark"))


def late_per_file(
    lines: DataFrame,
    size: int = STATS_SIZE,
    slide: int = STATS_SIZE,
    delay: int = LATENESS_DELAY_SECONDS,
    earlier: int | None = None,
) -> DataFrame:
    """Per dump file with kept lines: the watermark it meets in an
    event-time stream (``file_time``, files in arrival order) and how many
    of its kept lines fall only in windows that have already closed.

    A line is late when its last window ends at or before the watermark (see
    :func:`watermarks_met`).  This is what the event-time streams drop,
    computed over the whole table at once.
    """
    counts = kept_per_file(lines, slide)
    return count_late(counts, watermarks_met(counts, delay, earlier), size)


def count_late(counts: DataFrame, files: DataFrame, size: int = STATS_SIZE) -> DataFrame:
    """The late lines of each of the ``files`` that :func:`watermarks_met` gives for ``counts``, as in :func:`late_per_file`."""
    file = ["file_name", "arrived_at"]
    late = F.when(shift("bucket", size) <= F.col("watermark"), F.col("n")).otherwise(0)
    each = counts.select(*file, "bucket", "n").join(files.drop("newest"), file)
    return each.groupBy(*file, "watermark", "n_kept").agg(F.sum(late).alias("n_late")).select(*file, "watermark", "n_kept", "n_late")


# -- choosing a sample ------------------------------------------------------------

SAMPLE_DENOMINATORS = (2, 4, 8, 16)


def _per_sample(rows: DataFrame, window: Column | str = "window_start") -> DataFrame:
    """Copy sums of lines to each of the ``samples`` that hold the lines; ``sample`` is the window and the denominator."""
    return rows.withColumn("denominator", F.explode("samples")).withColumn("sample", F.struct(window, "denominator"))


def _window_answers(lines: DataFrame) -> DataFrame:
    """One row per operation, window and sample: ``operation, sample, answer``; total lengths are scaled up."""
    feats = with_text_features(lines.select("ts", "value", "samples"), "value")
    sums = {"sum_char_mean": "char_mean", "total_length": "text_length", "sum_sq_dev": "squared_deviation"}
    parts = with_window(feats, "ts", STATS_SIZE).groupBy("window_start", "samples").agg(
        F.count(F.lit(1)).alias("n"), F.max("char_sum").alias("max_char_sum"), *[F.sum(c).alias(name) for name, c in sums.items()]
    )
    stats = _per_sample(parts).groupBy("sample").agg(F.max("max_char_sum").alias("max_char_sum"), *[F.sum(c).alias(c) for c in ("n", *sums)])
    stats = stats.select(
        "sample",
        F.explode(
            F.create_map(
                F.lit("average"), F.col("sum_char_mean") / F.col("n"),
                F.lit("max"), F.col("max_char_sum").cast("double"),
                F.lit("sum"), (F.col("total_length") * F.col("sample.denominator")).cast("double"),
                F.lit("stdev"), F.sqrt(F.col("sum_sq_dev") / F.col("n")),
            )
        ).alias("operation", "answer"),
    )
    values = with_window(feats, "ts", BATCH_SIZE).groupBy("window_start", "char_mean", "samples").agg(F.count(F.lit(1)).alias("n"))
    medians = counted_median_stats(_per_sample(values), "sample", "char_mean")
    return stats.unionByName(medians.select("sample", F.lit("median").alias("operation"), F.col("median_value").alias("answer")))


def _window_lists(lines: DataFrame) -> DataFrame:
    """The most repeated lines of each window and sample: ``operation, sample, answer``."""
    panes = lines.groupBy(bucket_start("ts", COUNT_SLIDE).alias("pane"), F.col("value").alias("key"), "samples").agg(F.count(F.lit(1)).alias("n"))
    windows = panes.withColumn("window_start", F.explode(sliding_starts("pane", COUNT_SIZE, COUNT_SLIDE)))
    counts = _per_sample(windows).groupBy("sample", "key").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("sample").orderBy(F.desc("n"), "key"))
    top = counts.withColumn("rank", rank).where(F.col("rank") <= TOP_K)
    return top.groupBy("sample").agg(F.collect_list("key").alias("answer")).select(F.lit("count").alias("operation"), "sample", "answer")


def sampling_errors(lines: DataFrame, denominators: tuple[int, ...] = SAMPLE_DENOMINATORS) -> DataFrame:
    """How far each operation's answers on a one-in-``n`` sample lie from those on all lines.

    ``operation, denominator, windows, missed, mean_error, max_error``: ``missed`` counts the windows without a sampled
    line; over the others the error is the relative distance of the answers.  For ``count`` it is the share of the most
    repeated lines that the sample's own list lacks.

    Lines are summed up once, by the samples that hold them; each sample's answers are made of these sums.
    """
    key = sample_key(SAMPLE_SEED, "file_name", "line_no")
    held = [F.when(F.col("_key") % n == 0, F.lit(n)) for n in (1, *denominators)]
    kept = prepare(lines).withColumn("_key", key).withColumn("samples", F.array_compact(F.array(*held)))

    def errors(answers: DataFrame, error: Callable[[Column, Column], Column]) -> DataFrame:
        by_sample = F.map_from_entries(F.collect_list(F.struct("sample.denominator", "answer"))).alias("answers")
        windows = answers.groupBy("operation", "sample.window_start").agg(by_sample)
        each = windows.select("operation", "answers", F.explode(F.array(*map(F.lit, denominators))).alias("denominator"))
        full, sampled = F.element_at("answers", F.lit(1)), F.element_at("answers", F.col("denominator"))
        return each.select("operation", "denominator", error(full, sampled).alias("error"))

    distance = lambda full, sampled: F.when(sampled == full, 0.0).otherwise(F.try_divide(F.abs(sampled - full), F.abs(full)))
    lacking = lambda full, sampled: 1 - F.when(sampled.isNotNull(), F.size(F.array_intersect(full, sampled))) / F.size(full)
    return (
        errors(_window_answers(kept), distance)
        .unionByName(errors(_window_lists(kept), lacking))
        .groupBy("operation", "denominator")
        .agg(
            F.count(F.lit(1)).alias("windows"),
            F.sum(F.col("error").isNull().cast("bigint")).alias("missed"),
            F.avg("error").alias("mean_error"),
            F.max("error").alias("max_error"),
        )
    )


def sampling_error(spark: SparkSession, base_dir: str) -> DataFrame:
    """The errors of samples of one line in 2, 4, 8 and 16."""
    return sampling_errors(dump_lines(spark, base_dir))
