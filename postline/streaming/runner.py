"""Running streams into sinks and reading the sinks back.

Plain streams go to Spark's own file sink.  Streams that need more than one query step per batch are handled batch by batch;
what they write goes to folders that hold each batch once (:mod:`postline.sinks.batches`), so a batch that is replayed after
a failure repeats nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from postline.functions.time import bucket_start
from postline.sinks.batches import delete_batch, last_batch, read_batches, write_batch


@dataclass
class StreamRun:
    """What a finished run left behind: the sink's rows and, for a stream in
    event time, the late lines dropped by each batch."""

    result: DataFrame
    late: DataFrame | None = None


def _state_partitions(spark: SparkSession) -> int:
    """Two partitions per core, or fewer if the session's shuffles have fewer."""
    return min(int(spark.conf.get("spark.sql.shuffle.partitions")), 2 * spark.sparkContext.defaultParallelism)


# Streams may be started from several threads.
_starting = Lock()


def _start(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a stream over everything available now, its state in few partitions.

    Every batch loads and commits each partition of the state, which takes time even for an empty one.  A stream takes its
    number of partitions from the session when it first starts, and keeps it in its checkpoint.
    """
    with _starting:
        shuffled = spark.conf.get("spark.sql.shuffle.partitions")
        spark.conf.set("spark.sql.shuffle.partitions", _state_partitions(spark))
        try:
            return writer.trigger(availableNow=True).start()
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", shuffled)


def start_available(spark: SparkSession, df: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Start to append everything available now to a Parquet folder; see :func:`run_available`."""
    writer = df.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
    return _start(spark, writer.outputMode("append"))


def run_available(spark: SparkSession, df: DataFrame, sink: str, checkpoint: str) -> StreamRun:
    """Append everything available now to a Parquet folder, then return the folder's content.

    The file sink records each committed batch in its own log, so a batch
    replayed after a failure is written at most once.
    """
    start_available(spark, df, sink, checkpoint).awaitTermination()
    return StreamRun(spark.read.schema(df.schema).parquet(sink))


def run_batches(
    df: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str, finished: Callable[[], bool] = lambda: False
) -> None:
    """Call ``handle`` with each batch and its number, until the input is used up or ``finished`` says that the rest isn't wanted.

    A batch is kept while it is handled, so the state behind it is moved on only once.  It is coalesced for that: Spark knows
    how the rows of a stream with state are partitioned, and then doesn't see that both sides of a self-join are the kept batch.
    """
    spark = df.sparkSession

    def kept(batch: DataFrame, number: int) -> None:
        batch.persist()
        handle(batch, number)
        batch.unpersist()

    writer = df.coalesce(_state_partitions(spark)).writeStream.foreachBatch(kept)
    query = _start(spark, writer.option("checkpointLocation", checkpoint).outputMode("append"))
    while not query.awaitTermination(1):
        if finished():
            query.stop()


@dataclass
class Waiting:
    """What a batch hands on to the next one: rows that wait for more input, how far the stream has got, and a running number."""

    rows: DataFrame | None = None
    reached: int | None = None
    total: int = 0


def open_schema(rows: DataFrame) -> StructType:
    """The columns of waiting rows."""
    return StructType([*rows.schema, StructField("reached", LongType()), StructField("total", LongType())])


def read_waiting(spark: SparkSession, folder: str, number: int, rows: DataFrame, mark: str) -> Waiting:
    """What the batch before ``number`` handed on, with the columns of ``rows``; a row without a ``mark`` only says how far it got."""
    last = last_batch(spark, folder, number)
    if last is None:
        return Waiting()
    held = read_batches(spark, folder, open_schema(rows), batch=last)
    return Waiting(held.where(F.col(mark).isNotNull()).select(*rows.columns), *held.select("reached", "total").first())


def write_waiting(spark: SparkSession, folder: str, number: int, waiting: Waiting) -> None:
    """Hand on to the batch after ``number``.  Only the last batch can be replayed, and it starts from the one before, so what is
    older is deleted."""
    last = last_batch(spark, folder, number)
    end = spark.range(1, numPartitions=1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in waiting.rows.schema])
    progress = [F.lit(v).cast("bigint").alias(n) for n, v in (("reached", waiting.reached), ("total", waiting.total))]
    write_batch(waiting.rows.union(end).select("*", *progress), folder, number)
    if last is not None and (older := last_batch(spark, folder, last)) is not None:
        delete_batch(spark, folder, older)


@dataclass
class Completed:
    """What a batch completes: rows of all buckets that ended with it, and of those kept for longer windows.

    ``since`` and ``until`` are where the last batch and this one have got to, as literals; ``total`` is the number that the last
    batch handed on.
    """

    rows: DataFrame
    since: Column
    until: Column
    total: int


def run_in_order(
    spark: SparkSession,
    df: DataFrame,
    ts: str,
    seconds: int,
    prepare: Callable[[DataFrame], DataFrame],
    complete: Callable[[Completed, int], int],
    work: str,
    checkpoint: str,
    keep_seconds: int = 0,
    delay_seconds: int = 0,
    finished: Callable[[], bool] = lambda: False,
    counted: bool = False,
) -> None:
    """Handle a stream whose time ``ts`` is the time of arrival, in whole buckets of ``seconds``.

    Files come in the order in which their rows arrived.  So a bucket is complete as soon as a later one has begun, or
    ``delay_seconds`` after that, a multiple of ``seconds``, where stragglers are to be waited for.  ``prepare`` turns a batch into rows with a column ``bucket``, which may be counts.
    ``complete`` gets those of completed buckets, writes what it makes of them under the batch's number, and returns the
    number to hand on to the next batch.  Rows of the open bucket, and of ``keep_seconds`` before it, wait under ``work``.
    Counts are kept while they are handled (``counted``), as they are read for completed buckets and again for those that wait.
    """

    opened = f"{work}/open"

    def handle(batch: DataFrame, number: int) -> None:
        newest = batch.agg(F.max(F.unix_micros(bucket_start(ts, seconds)))).first()[0]
        if newest is None:
            return
        newest -= delay_seconds * 1_000_000
        rows = prepare(batch)
        # Counts go through the batch's own session, whose shuffles have as few partitions as the stream's state.
        session = batch.sparkSession if counted else spark
        before = read_waiting(session, opened, number, rows, "bucket")
        since = -(1 << 62) if before.reached is None else before.reached
        if before.rows is not None:
            newest = max(newest, since)
            rows = before.rows.union(rows)
        if counted:
            rows.persist()
        instant = lambda micros: F.timestamp_micros(F.lit(micros).cast("bigint"))
        until = instant(newest)
        total = complete(Completed(rows.where(F.col("bucket") < until), instant(since), until, before.total), number)
        waiting = rows.where(F.col("bucket") >= instant(newest - keep_seconds * 1_000_000))
        write_waiting(session, opened, number, Waiting(waiting, newest, total))
        if counted:
            rows.unpersist()

    run_batches(df, handle, checkpoint, finished)
