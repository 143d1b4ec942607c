"""Row-level operators: projections, filters, samplers and splitters.

None of these shuffles except :func:`rebalance`; they stay inside one
whole-stage-codegen span with the scan, so filters on scan columns reach the
Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postline.functions.posts import geotagged, sample_key
from postline.functions.text import hashtags, line_pieces, utf16_length, words

# The analyser keeps lines strictly longer than this many UTF-16 units.
MIN_LENGTH_EXCLUSIVE = 3


def filter_min_length(df: DataFrame, text: str = "value", longer_than: int = MIN_LENGTH_EXCLUSIVE) -> DataFrame:
    """Keep rows whose text is longer than ``longer_than`` UTF-16 units,
    untrimmed; null text is dropped."""
    return df.where(utf16_length(text) > F.lit(longer_than))


def _check_n(n: int) -> None:
    if not isinstance(n, int) or n < 1:
        raise ValueError(f"the sampling denominator must be an integer of at least 1, not {n!r}")


def sample_one_in(df: DataFrame, n: int, seed: int = 42, id_cols: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Repeatable 1-in-``n`` sample keyed on each row's identity.

    A row is kept when the hash key of ``'<seed>:<id...>'`` is a multiple of
    ``n``; copies of a text are sampled independently, so window counts stay
    unbiased.  Counts are not scaled back up.
    """
    _check_n(n)
    if n == 1:
        return df
    return df.where(F.pmod(sample_key(seed, *id_cols), F.lit(n)) == 0)


def sample_one_in_random(df: DataFrame, n: int, seed: int | None = None) -> DataFrame:
    """Keep each row independently with probability ``1/n``; unseeded runs
    differ."""
    _check_n(n)
    if n == 1:
        return df
    return df.where(F.rand(seed) < F.lit(1.0 / n))


def rebalance(df: DataFrame, partitions: int) -> DataFrame:
    """Spread rows round-robin over ``partitions`` partitions of about equal
    size; no row changes."""
    if partitions < 1:
        raise ValueError("partitions must be at least 1")
    return df.repartition(partitions)


def post_text(posts: DataFrame) -> DataFrame:
    """Each delivered post as ``post_id, ts, text`` with ``ts`` its creation
    time."""
    return posts.select("post_id", F.col("created_at").alias("ts"), "text")


def split_lines(posts: DataFrame, keep: tuple[str, ...] = ("post_id", "received_at")) -> DataFrame:
    """One row per line of each non-null text, with its 0-based ``line_no``.

    Breaks are CRLF, LF or CR; empty pieces are kept, as re-reading a dump
    would give them.
    """
    return posts.where(F.col("text").isNotNull()).select(
        *keep, F.posexplode(line_pieces("text")).alias("line_no", "text")
    ).withColumn("line_no", F.col("line_no").cast("int"))


def split_words(lines: DataFrame, text: str = "value", keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """One row per non-empty space-separated token, ``pos`` 1-based among
    the line's tokens."""
    return lines.select(*keep, F.posexplode(words(text)).alias("pos", "token")).withColumn(
        "pos", (F.col("pos") + 1).cast("int")
    )


def extract_hashtags(lines: DataFrame, text: str = "value", keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """One row per hashtag token exactly as written, ``pos`` 1-based among
    the line's tags."""
    return lines.select(*keep, F.posexplode(hashtags(text)).alias("pos", "tag")).withColumn(
        "pos", (F.col("pos") + 1).cast("int")
    )


def drop_geotagged(posts: DataFrame) -> DataFrame:
    """Drop posts whose JSON form would carry the bounding-box marker."""
    return posts.where(~geotagged("text"))
