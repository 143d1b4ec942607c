"""What lies behind the trends: hashtags that are used together, and who first posted the lines that others repeat."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postline.functions.text import hashtags, line_pieces
from postline.operators.posts import first_deliveries
from postline.operators.prepare import filter_min_length
from postline.sources.tables import read_table

RELATED_TAGS = 10


def related(lines: DataFrame, k: int = RELATED_TAGS) -> DataFrame:
    """For each hashtag the ``k`` others most closely used with it: ``tag, rank, related_tag, n_both, similarity``.

    ``n_both`` lines hold both tags; ``similarity`` is their share of the lines that hold either.  Lines with the same tags
    are counted first and paired once, so a line that a tenth of all posts repeat makes its pairs only once.
    """
    tags = F.array_sort(F.array_distinct(hashtags("value")))
    sets = lines.select(tags.alias("tags")).where(F.size("tags") > 0).groupBy("tags").agg(F.count(F.lit(1)).alias("n"))
    totals = sets.select(F.explode("tags").alias("tag"), "n").groupBy("tag").agg(F.sum("n").alias("total"))
    later = F.slice("tags", F.col("place") + 2, F.size("tags"))
    pairs = (
        sets.select("n", "tags", F.posexplode("tags").alias("place", "tag"))
        .select("n", "tag", F.explode(later).alias("other"))
        .groupBy("tag", "other")
        .agg(F.sum("n").alias("n_both"))
        .join(totals, "tag")
        .join(totals.toDF("other", "other_total"), "other")
    )
    similarity = F.col("n_both") / (F.col("total") + F.col("other_total") - F.col("n_both"))
    both_ways = F.explode(F.array(*[F.struct(F.col(a).alias("tag"), F.col(b).alias("related_tag")) for a, b in (("tag", "other"), ("other", "tag"))]))
    ways = pairs.select(both_ways.alias("way"), "n_both", similarity.alias("similarity")).select("way.*", "n_both", "similarity")
    rank = F.row_number().over(Window.partitionBy("tag").orderBy(F.desc("similarity"), "related_tag"))
    return ways.withColumn("rank", rank).where(F.col("rank") <= k).select("tag", "rank", "related_tag", "n_both", "similarity")


def related_hashtags(spark: SparkSession, base_dir: str) -> DataFrame:
    """What else to track: the ten closest companions of every hashtag in the dump."""
    return related(read_table(spark, base_dir, "dump_lines"))


def repeated_lines(posts: DataFrame) -> DataFrame:
    """Each line that several posts hold, with its first post and how many posts and authors repeat it.

    ``line, n_posts, n_authors, max_author_posts, first_post_id, first_user_id, first_created_at, last_created_at``.  A post
    counts once, as first delivered, however often it says the line.  Counts are made per author first, so neither a line nor
    an author that many posts share gathers in one task.
    """
    once = first_deliveries(posts.select("post_id", "received_at", "created_at", "user_id", "text"))
    lines = once.select("post_id", "created_at", "user_id", F.explode(F.array_distinct(line_pieces("text"))).alias("line"))
    by_author = filter_min_length(lines, "line").groupBy("line", "user_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.struct("created_at", "post_id", "user_id")).alias("first"),
        F.max("created_at").alias("last"),
    )
    found = by_author.groupBy("line").agg(
        F.sum("n").alias("n_posts"),
        F.count("user_id").alias("n_authors"),
        F.max("n").alias("max_author_posts"),
        F.min("first").alias("first"),
        F.max("last").alias("last_created_at"),
    )
    return found.where("n_posts > 1").select(
        "line",
        "n_posts",
        "n_authors",
        "max_author_posts",
        F.col("first.post_id").alias("first_post_id"),
        F.col("first.user_id").alias("first_user_id"),
        F.col("first.created_at").alias("first_created_at"),
        "last_created_at",
    )


def trace_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Who is behind the popular lines of the collected posts."""
    return repeated_lines(read_table(spark, base_dir, "posts"))
