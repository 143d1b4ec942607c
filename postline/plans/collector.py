"""The collector: delivered posts projected, tracked, archived and counted.

A post may be delivered more than once; deliveries of one ``post_id`` share
everything but ``received_at``.  Jobs that count or archive posts take each
post once, at its first delivery; row-level projections keep every delivery.

Each job takes ``(spark, base_dir)`` and reads ``posts`` (and
``track_phrases`` where it tracks keywords).  Jobs that write a dump, an
archive or a keyed table write into a new folder under the session's shared
checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postline.functions.posts import POST_COLUMNS
from postline.operators.keywords import phrase_volume, track_keywords
from postline.operators.posts import (
    batch_volume,
    first_deliveries,
    posts_to_json,
    running_volume,
    with_batch,
    within_quota,
)
from postline.operators.prepare import drop_geotagged, filter_min_length, post_text, split_lines
from postline.plans.analyser import popular_lines
from postline.session import scratch_dir
from postline.sinks.files import read_archive, read_dump, write_archive, write_text_dump
from postline.sinks.tables import merge_by_key
from postline.sources.tables import read_table


def _posts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "posts").select(*POST_COLUMNS)


def _phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "track_phrases")


# -- projections and filters over every delivery ------------------------------


def post_text_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every delivery as ``post_id, ts, text``."""
    return post_text(_posts(spark, base_dir))


def split_lines_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every delivery's text cut into its lines, as a dump would hold them."""
    return split_lines(_posts(spark, base_dir))


def track_keywords_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deliveries whose text matches a tracked phrase."""
    kept = track_keywords(_posts(spark, base_dir).select("post_id", "received_at", "text"), _phrases(spark, base_dir))
    return kept.select("post_id", "received_at", "text")


def tracked_phrase_volume_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct matching posts per tracked phrase."""
    return phrase_volume(_posts(spark, base_dir), _phrases(spark, base_dir))


def drop_geotagged_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deliveries whose JSON form carries no bounding-box marker."""
    return drop_geotagged(_posts(spark, base_dir)).select("post_id", "received_at")


def posts_to_json_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every delivery serialised as one JSON line."""
    return posts_to_json(_posts(spark, base_dir))


# -- volumes and quota ----------------------------------------------------------


def batch_volume_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts per two-second arrival batch."""
    return batch_volume(_posts(spark, base_dir))


def running_volume_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts per two-second batch and the running total."""
    return running_volume(_posts(spark, base_dir))


def collect_quota_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The posts of the whole batches collected before the quota is passed."""
    posts = first_deliveries(_posts(spark, base_dir).select("post_id", "received_at"))
    return within_quota(posts).select("post_id", "received_at", "bucket_start")


# -- keyed table ----------------------------------------------------------------

MERGED_COLUMNS = (
    "post_id",
    "created_at",
    "first_received_at",
    "last_received_at",
    "user_id",
    "lang",
    "text",
    "place",
)


def combine_deliveries(rows: DataFrame) -> DataFrame:
    """Reduce merged rows to one per ``post_id``: the earliest first
    delivery, the latest last delivery and the content of the first.

    Reducing its own output again changes nothing, so re-merging the same
    deliveries leaves a table unchanged.
    """
    content = ["created_at", "user_id", "lang", "text", "place"]
    return rows.groupBy("post_id").agg(
        F.min_by(F.struct(*content), F.col("first_received_at")).alias("_c"),
        F.min("first_received_at").alias("first_received_at"),
        F.max("last_received_at").alias("last_received_at"),
    ).select(
        "post_id",
        "_c.created_at",
        "first_received_at",
        "last_received_at",
        "_c.user_id",
        "_c.lang",
        "_c.text",
        "_c.place",
    )


def as_merge_rows(posts: DataFrame) -> DataFrame:
    """Deliveries in the merged table's shape, one delivery each."""
    return posts.select(
        "post_id",
        "created_at",
        F.col("received_at").alias("first_received_at"),
        F.col("received_at").alias("last_received_at"),
        "user_id",
        "lang",
        "text",
        "place",
    )


def merge_posts_into(spark: SparkSession, folder: str, posts: DataFrame) -> DataFrame:
    """Upsert deliveries into the post table kept under ``folder``."""
    return merge_by_key(spark, folder, as_merge_rows(posts), combine_deliveries, "post_id")


def merge_posts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """All deliveries upserted into a new post table, one row per post."""
    return merge_posts_into(spark, scratch_dir(spark, "posts-table"), _posts(spark, base_dir))


# -- archives and dumps -----------------------------------------------------------


def archive(spark: SparkSession, posts: DataFrame, folder: str, batch: str | int = "posts") -> DataFrame:
    """Write posts as JSON lines into per-bucket folders and read the archive back.  Running it again under the same name
    of ``batch`` adds nothing."""
    write_archive(posts_to_json(with_batch(posts), keep=("batch_ms", "post_id")), folder, batch)
    return read_archive(spark, folder)


def write_archive_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every delivery archived under its two-second bucket's folder."""
    return archive(spark, _posts(spark, base_dir), scratch_dir(spark, "archive"))


def archive_posts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each non-geotagged post archived once, at its first delivery."""
    posts = drop_geotagged(first_deliveries(_posts(spark, base_dir)))
    return archive(spark, posts, scratch_dir(spark, "archive"))


def archive_until_quota_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-geotagged posts archived in whole buckets until more than the
    quota are archived."""
    posts = within_quota(drop_geotagged(first_deliveries(_posts(spark, base_dir)))).select(*POST_COLUMNS)
    return archive(spark, posts, scratch_dir(spark, "archive"))


def dump(spark: SparkSession, texts: DataFrame, folder: str, batch: str | int = "posts") -> DataFrame:
    """Append texts to a dump folder and read the folder back as lines.  Running it again under the same name of ``batch``
    adds nothing."""
    write_text_dump(texts, folder, batch)
    return read_dump(spark, folder)


def write_text_dump_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every delivery's text appended to a new dump folder, read back."""
    return dump(spark, _posts(spark, base_dir).select("text"), scratch_dir(spark, "dump"))


def tracked_posts(posts: DataFrame, phrases: DataFrame) -> DataFrame:
    """Each post once, with text, when its text matches a tracked phrase."""
    once = first_deliveries(posts.select("post_id", "received_at", "text")).where(F.col("text").isNotNull())
    return track_keywords(once, phrases)


def collect_posts_to_dump_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The collector over posts: tracked posts' text appended to a dump."""
    kept = tracked_posts(_posts(spark, base_dir), _phrases(spark, base_dir))
    return dump(spark, kept.select("text"), scratch_dir(spark, "dump"))


def post_lines(spark: SparkSession, posts: DataFrame, folder: str, batch: str | int = "posts") -> DataFrame:
    """The analyser's lines of posts, by way of a text dump: ``ts, value``.

    Each post's lines are appended once, at its first delivery, whose time in microseconds stands before each line with a
    tab between.  So lines keep their time without a folder for every few seconds.
    """
    once = first_deliveries(posts.select("post_id", "received_at", "text"))
    timed = F.concat_ws("\t", F.unix_micros("received_at"), "text")
    write_text_dump(split_lines(once, keep=("received_at",)).select(timed.alias("text")), folder, batch)
    tab = F.instr("value", "\t")
    return read_dump(spark, folder).select(
        F.timestamp_micros(F.left("value", tab - 1).cast("bigint")).alias("ts"), F.substr("value", tab + 1).alias("value")
    )


def popular_post_lines_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Collector to analyser: the most repeated post lines per sliding
    window, by arrival."""
    lines = post_lines(spark, _posts(spark, base_dir), scratch_dir(spark, "dump"))
    return popular_lines(filter_min_length(lines, "value"))
