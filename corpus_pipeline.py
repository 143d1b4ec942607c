"""From raw documents to training tokens, in five stages.

``run(spark, base_dir)`` reads ``documents`` below ``base_dir`` and applies the stages in order.  Each stage's result is
written to a new folder under the session's ``spark.checkpoint.dir`` and read back, so that a lost executor costs no more
than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postline.llm import host_quality, mixing, near_duplicates, piece_tokenizer, pseudonyms
from postline.llm.tables import stored
from postline.sources.tables import read_table


def reject_junk(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject, stricter on hosts that fail often."""
    return host_quality.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, that with the smallest id."""
    return near_duplicates.keep_one_of_each(docs)


def hide_personal_values(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace personal values by pseudonyms of the same format, and count the characters anew."""
    hidden = pseudonyms.pseudonymize(docs, pseudonyms.session_key(spark))
    return hidden.withColumn("n_chars", F.coalesce(F.length("text").cast("bigint"), "n_chars"))


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat or thin the sources towards even shares and shuffle the corpus.  Repeated documents keep their id."""
    return mixing.mix_sources(docs).select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The piece ids of each document, an end id last: ``doc_id, source, n_tokens, ids``."""
    ids = piece_tokenizer.encode("text", piece_tokenizer.read_model())
    return docs.select("doc_id", "source", ids.alias("ids")).select(
        "doc_id", "source", F.size("ids").cast("bigint").alias("n_tokens"), "ids"
    )


STAGES = [
    ("quality rules", reject_junk),
    ("near duplicates", drop_near_duplicates),
    ("personal values", hide_personal_values),
    ("source mixing", mix_sources),
    ("tokens", tokenize),
]


# Rows that Spark hands to Python at once: whole documents, so fewer than by default.
BATCH_SETTING, BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch", "1000"


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    before = spark.conf.get(BATCH_SETTING)
    spark.conf.set(BATCH_SETTING, BATCH_ROWS)
    try:
        docs = read_table(spark, base_dir, "documents")
        for name, stage in STAGES:
            docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-"))
        return docs
    finally:
        spark.conf.set(BATCH_SETTING, before)
