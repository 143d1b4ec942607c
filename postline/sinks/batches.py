"""Folders that grow by batches, each written exactly once.

A batch is written to a hidden folder and then renamed to ``batch=<name>``.  The name is therefore the record that the batch is
whole: readers never see half of one, and writing a batch that is there already does nothing.  A job that failed can run
again from the start, under the same names, and repeats nothing that it had finished.

``batch`` is a partition column to Spark, so ``spark.read`` on the folder gives all batches.  The file system must rename
folders in one step, as HDFS and mounted disks do.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _open(spark: SparkSession, path: str):
    """The file system of ``path`` and the path as Hadoop knows it."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def has_batch(spark: SparkSession, folder: str, batch: str | int) -> bool:
    files, path = _open(spark, f"{folder}/batch={batch}")
    return files.exists(path)


def write_batch(
    df: DataFrame, folder: str, batch: str | int, file_format: str = "parquet", partition_by: tuple[str, ...] = ()
) -> bool:
    """Write ``df`` as one batch of ``folder``, unless it has that batch; tells whether anything was written."""
    spark = df.sparkSession
    if has_batch(spark, folder, batch):
        return False
    hidden = f"{folder}/_writing-{uuid.uuid4().hex}"
    df.write.partitionBy(*partition_by).format(file_format).save(hidden)
    files, source = _open(spark, hidden)
    if not files.rename(source, _open(spark, f"{folder}/batch={batch}")[1]):
        raise RuntimeError(f"batch {batch} of {folder} could not be put in place")
    return True


def last_batch(spark: SparkSession, folder: str, before: int) -> int | None:
    """The highest number below ``before`` among the batches of a folder."""
    files, path = _open(spark, folder)
    names = [f.getPath().getName() for f in files.listStatus(path)] if files.exists(path) else []
    numbers = [int(name.removeprefix("batch=")) for name in names if name.startswith("batch=")]
    return max((n for n in numbers if n < before), default=None)


def delete_batch(spark: SparkSession, folder: str, batch: str | int) -> None:
    """Delete a batch that this run's job wrote and has no more use for."""
    files, path = _open(spark, f"{folder}/batch={batch}")
    files.delete(path, True)


def read_batches(
    spark: SparkSession, folder: str, schema: T.StructType | str, file_format: str = "parquet", batch: str | int | None = None
) -> DataFrame:
    """The rows of one batch, or of all; none if it or the folder doesn't exist."""
    path = folder if batch is None else f"{folder}/batch={batch}"
    files, found = _open(spark, path)
    if not files.exists(found):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).format(file_format).load(path)
    return rows if batch is not None else rows.drop("batch")


def publish(df: DataFrame, folder: str, batch: str | int = "all") -> DataFrame:
    """Write a result as the named batch of a table and return it as the table holds it; a repeated job writes nothing."""
    write_batch(df, folder, batch)
    return read_batches(df.sparkSession, folder, df.schema, batch=batch)
