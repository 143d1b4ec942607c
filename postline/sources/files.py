"""Readers for landed files: text-dump folders and JSON-lines post files.

A text-dump folder holds UTF-8 files that writers append lines to.  Large
files are read by several tasks, and yet every line keeps its 1-based position
in its file.  Line breaks are LF, CRLF or CR; a break at the
end of a file ends the last line and opens no new one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postline import schemas
from postline.functions.posts import JSON_TIMESTAMP_FORMAT


def _relative(path_col, root: str):
    """Path of a file relative to ``root``, whatever URI form Spark shows.

    Spark reports file paths as URIs, so they are percent-decoded (a literal
    '+' stays a '+') before the root is cut off.
    """
    root = root.rstrip("/")
    if root.startswith("file:"):
        root = "/" + root[len("file:") :].lstrip("/")
    decoded = F.try_url_decode(F.replace(path_col, F.lit("+"), F.lit("%2B")))
    pattern = r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?/*" + _quote(root.lstrip("/")) + "/"
    return F.regexp_replace(decoded, pattern, "")


def _quote(text: str) -> str:
    return "".join("\\" + c if not c.isalnum() and c != "/" else c for c in text)


def scan_lines(spark: SparkSession, folder: str, streaming: bool, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines as Spark's tasks read them, with the file and the part of it that each comes from."""
    reader = (spark.readStream if streaming else spark.read).format("text").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    file = {"path": "file_path", "modified": "file_modification_time", "split": "file_block_start"}
    return reader.load(folder).select("value", *[F.col(f"_metadata.{column}").alias(name) for name, column in file.items()])


def number_lines(scanned: DataFrame, folder: str) -> DataFrame:
    """Give lines their numbers: their place in their part of the file, after the lines of the parts before it."""
    rows = scanned.withColumn("_id", F.monotonically_increasing_id())
    parts = rows.groupBy("path", "split").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    earlier = Window.partitionBy("path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("path", "split", "_first", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_before"))
    return rows.join(parts, ["path", "split"]).select(
        _relative(F.col("path"), folder).alias("file_name"),
        (F.col("_before") + F.col("_id") - F.col("_first") + 1).cast("int").alias("line_no"),
        F.timestamp_millis(F.unix_millis("modified")).alias("ts"),
        F.col("value").alias("text"),
    )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One row per line of every file under ``folder``.

    Columns: ``file_name`` (path relative to ``folder``), ``line_no``
    (1-based), ``ts`` (the file's modification time, millisecond precision)
    and ``text`` (the line without its break).
    """
    return number_lines(scan_lines(spark, folder, streaming=False), folder)


def read_posts(
    spark: SparkSession, folder: str, streaming: bool = False, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Landed JSON-lines post files, read with the declared posts schema.

    No schema is inferred: a field absent from an object is null, and a
    value of another type makes that field null.
    """
    reader = spark.readStream if streaming else spark.read
    reader = reader.schema(schemas.POSTS).option("timestampFormat", JSON_TIMESTAMP_FORMAT).option("mode", "PERMISSIVE")
    if streaming and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.json(folder)


def stream_landed_table(
    spark: SparkSession, folder: str, schema, max_files_per_trigger: int | None = 1, max_bytes_per_trigger: int | None = None
) -> DataFrame:
    """A stream of Parquet files landing in ``folder``, oldest file first.

    Each landed file is one delivery of rows (a dump file's lines, a feed
    segment, a batch of posts).  With ``max_files_per_trigger=1`` every file
    is its own micro-batch.  ``max_bytes_per_trigger`` limits micro-batches by
    the size of their files instead, so many small files make few of them.
    """
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    elif max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return reader.parquet(folder)
