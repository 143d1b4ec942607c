"""Small helpers for operators that need a table more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postline.session import scratch_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the session's shared checkpoint folder and read it back.

    Later steps then start from files that outlive lost executors, and Spark knows the table's true size when it
    picks a join.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made in this run and that nothing will read again."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
