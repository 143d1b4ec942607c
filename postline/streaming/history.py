"""A lasting history of hashtag use per minute, which late files correct."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postline.functions.text import hashtags
from postline.functions.time import bucket_start
from postline.sinks.tables import merge_by_key, read_latest
from postline.streaming.analyser import dump_stream
from postline.streaming.runner import run_batches

# The history is dealt to this many parts by the hour, so a batch rewrites the few parts of the hours that it touches.
HISTORY_PARTS = 256
HISTORY_COLUMNS = "minute_start timestamp, tag string, n bigint, last_arrived_at timestamp"


def tags_per_minute(lines: DataFrame) -> DataFrame:
    """Occurrences of each hashtag per minute of ``file_time``, and when the last of them arrived."""
    tags = lines.select(bucket_start("file_time", 60).alias("minute_start"), "arrived_at", F.explode(hashtags("value")).alias("tag"))
    return tags.groupBy("minute_start", "tag").agg(
        F.count(F.lit(1)).alias("n"), F.max("arrived_at").alias("last_arrived_at")
    )


def add_up(rows: DataFrame) -> DataFrame:
    """One row per minute and tag from the history's rows and those of a batch.

    A row names the last batch that it counts.  If that is the batch being added, the batch is replayed after a failure: the
    history's row, which is the larger one, has it already.
    """
    newest = F.max("last_arrived_at").alias("last_arrived_at")
    once = rows.groupBy("hour", "minute_start", "tag", "batch").agg(F.max("n").alias("n"), newest)
    return once.groupBy("hour", "minute_start", "tag").agg(F.sum("n").alias("n"), newest, F.max("batch").alias("batch"))


def run_hashtag_history(spark: SparkSession, folder: str, table: str, checkpoint: str) -> DataFrame:
    """Add all new files of ``folder`` to the history in ``table``, however late they are, and return the history."""

    def add(lines: DataFrame, number: int) -> None:
        counts = tags_per_minute(lines).select(
            bucket_start("minute_start", 3600).alias("hour"), "*", F.lit(number).cast("bigint").alias("batch")
        )
        merge_by_key(spark, table, counts, add_up, "hour", parts=HISTORY_PARTS)

    run_batches(dump_stream(spark, folder), add, checkpoint)
    history = read_latest(spark, table)
    if history is None:
        return spark.createDataFrame([], HISTORY_COLUMNS)
    return history.select("minute_start", "tag", "n", "last_arrived_at")
