"""The analyser's console reports, rendered as rows of text per window.

Each window's report is a header line (``line_no`` 0) followed by one line
per result row, so a report table can be written to any sink and printed in
``(window_start, line_no)`` order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Report headers, as the analyser prints them.
POPULAR_LINES_HEADER = "Popular words in the last 10 seconds (%d total)"
HASHTAGS_HEADER = "Popular topics in last %d seconds (%d total):"


def _with_header(rows: DataFrame, header) -> DataFrame:
    heads = rows.where(F.col("rank") == 1).select("window_start", F.lit(0).alias("line_no"), header.alias("line"))
    body = rows.select("window_start", F.col("rank").cast("int").alias("line_no"), F.col("_line").alias("line"))
    return heads.unionByName(body)


def popular_lines_report(top: DataFrame) -> DataFrame:
    """Report of a popular-lines result: the distinct total, then
    ``(n,key)`` per rank."""
    rows = top.withColumn("_line", F.format_string("(%d,%s)", "n", "key"))
    return _with_header(rows, F.format_string(POPULAR_LINES_HEADER, "distinct_keys"))


def hashtag_report(top: DataFrame, seconds: int = 60) -> DataFrame:
    """Report of a trending-hashtag result: the distinct total, then
    ``<tag> (<n> tweets)`` per rank (``n`` counts occurrences)."""
    rows = top.withColumn("_line", F.format_string("%s (%d tweets)", "tag", "n"))
    return _with_header(rows, F.format_string(HASHTAGS_HEADER, F.lit(seconds), "distinct_tags"))


def _lines(operation: str, *texts) -> list:
    return [
        F.struct(F.lit(operation).alias("operation"), F.lit(i).alias("line_no"), text.alias("line"))
        for i, text in enumerate(texts)
    ]


def stats_report(summary: DataFrame, batches: DataFrame) -> DataFrame:
    """Reports of the six statistics operations, one block per operation and
    window: ``operation, window_start, line_no, line``.

    ``summary`` holds one row per 10 s window (``n, sum_char_mean,
    avg_char_mean, max_char_sum, total_length, sum_sq_dev, rms_deviation``)
    and ``batches`` one row per 5 s batch (``n, mean_char_mean,
    min_char_mean, median_char_mean, max_char_mean``).  Each row renders all
    of its blocks at once and is exploded into lines, so every input is read
    once, not once per operation.
    """
    size = F.lit("Result array size: 1")
    ten = _lines(
        "average",
        size,
        F.format_string("Average word char value: %f", "avg_char_mean"),
        F.format_string("(%s,%d)", "sum_char_mean", "n"),
    ) + _lines(
        "max", size, F.format_string("Max word char value: %d", "max_char_sum"), F.col("max_char_sum").cast("string")
    ) + _lines(
        "sum", size, F.format_string("Sum of word lengths: %d", "total_length"), F.col("total_length").cast("string")
    ) + _lines(
        "stdev", size, F.format_string("STDEV: %f", "rms_deviation"), F.format_string("(%s,%d)", "sum_sq_dev", "n")
    )
    five = _lines("mean2", F.concat(F.lit("MEAN2: "), F.col("mean_char_mean").cast("string"))) + _lines(
        "median",
        F.format_string("Result array size: %d", "n"),
        F.format_string("First: %f, Median: %f, Last: %f", "min_char_mean", "median_char_mean", "max_char_mean"),
    )
    rows = summary.select("window_start", F.explode(F.array(*ten)).alias("r")).unionByName(
        batches.select("window_start", F.explode(F.array(*five)).alias("r"))
    )
    return rows.select("r.operation", "window_start", "r.line_no", "r.line")
