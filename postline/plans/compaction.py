"""Housekeeping of the text dump: many small landed files become few large ones per hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postline.functions.time import bucket_start
from postline.session import scratch_dir
from postline.sinks.batches import read_batches, write_batch
from postline.sources.tables import read_table

# How a file is named that has landed a second time.
SECOND_LANDING = " (1).txt"

# Lines per compacted file.
FILE_LINES = 1_000_000


def landed_once(lines: DataFrame) -> DataFrame:
    """Leave out files that landed twice: those named as a second landing whose original holds the same lines.

    Files are compared by the number of lines and two sums of 64-bit hashes of them, so no file is gathered in one place.
    """
    line = F.xxhash64("line_no", "value"), F.xxhash64("value", F.lit("second"), "line_no")
    whole = lambda h: F.sum(h.cast("decimal(20,0)"))
    content = F.struct(F.count(F.lit(1)).alias("n"), whole(line[0]).alias("a"), whole(line[1]).alias("b"))
    files = lines.select("file_name", "line_no", "value").distinct().groupBy("file_name").agg(content.alias("content"))
    again = files.where(F.col("file_name").endswith(SECOND_LANDING)).withColumn(
        "original", F.concat(F.expr(f"left(file_name, length(file_name) - {len(SECOND_LANDING)})"), F.lit(".txt"))
    )
    originals = files.select(F.col("file_name").alias("original"), "content")
    copies = again.join(originals, ["original", "content"]).select("file_name")
    return lines.join(copies, "file_name", "left_anti")


def dealt_to_files(kept: DataFrame) -> DataFrame:
    """Add the number of the ``file`` within its hour that each line goes to."""
    sizes = kept.groupBy("hour").agg(F.ceil(F.count(F.lit(1)) / FILE_LINES).alias("n_files"))
    # There is one size for each hour.  Were the lines shuffled to meet them, a busy hour would go to a single task.
    return kept.join(F.broadcast(sizes), "hour").withColumn("file", F.pmod(F.xxhash64("file_name", "line_no"), F.col("n_files")))


def compact(spark: SparkSession, lines: DataFrame, folder: str, batch: str | int = "dump") -> DataFrame:
    """Write the dump's lines to one folder per hour of arrival, in few files, and read them back with their ``hour``.

    A busy hour is cut into several files.  Running it again under the same name of ``batch`` adds nothing, and compacting the
    result changes nothing.
    """
    kept = landed_once(lines).withColumn("hour", F.unix_seconds(bucket_start("arrived_at", 3600)))
    write_batch(dealt_to_files(kept).repartition("hour", "file").select(*kept.columns), folder, batch, partition_by=("hour",))
    return read_batches(spark, folder, kept.schema).select(F.timestamp_seconds("hour").alias("hour"), *lines.columns)


def compact_dump(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole dump compacted into a new folder."""
    columns = "file_name", "line_no", "arrived_at", "file_time", "value"
    return compact(spark, read_table(spark, base_dir, "dump_lines").select(*columns), scratch_dir(spark, "compacted-dump"))
