"""Row-level jobs over the landed dump lines: filters, samplers, tokenizers,
text features and rebalancing.

None of these aggregates; each runs as one scan stage (plus one shuffle for
``rebalance``), so it scales with the input and never gathers a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postline.operators.features import with_text_features
from postline.operators.prepare import (
    extract_hashtags,
    filter_min_length,
    rebalance,
    sample_one_in,
    sample_one_in_random,
    split_words,
)
from postline.sources.tables import read_table

# Sampling parameters of the analyser's one-in-N sampler.
SAMPLE_N = 4
SAMPLE_SEED = 42

# Partition count of the rebalance job.
REBALANCE_PARTITIONS = 8


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "dump_lines")


def filter_min_length_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dump lines longer than three UTF-16 units."""
    return filter_min_length(_lines(spark, base_dir).select("file_name", "line_no", "value"), "value")


def sample_one_in_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """A repeatable one-in-four sample keyed on ``(file_name, line_no)``."""
    return sample_one_in(_lines(spark, base_dir).select("file_name", "line_no", "value"), SAMPLE_N, SAMPLE_SEED)


def sample_one_in_random_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """An unseeded one-in-four Bernoulli sample of the dump lines."""
    return sample_one_in_random(_lines(spark, base_dir).select("file_name", "line_no", "value"), SAMPLE_N)


def rebalance_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every dump line, spread round-robin over eight partitions."""
    return rebalance(_lines(spark, base_dir), REBALANCE_PARTITIONS)


def split_words_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-empty space-separated tokens of every dump line."""
    return split_words(_lines(spark, base_dir), "value")


def extract_hashtags_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every hashtag token of every dump line, as written."""
    return extract_hashtags(_lines(spark, base_dir), "value")


def text_features_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """UTF-16 length, character sum, mean and squared deviation per line."""
    feats = with_text_features(_lines(spark, base_dir).select("file_name", "line_no", "value"), "value")
    return feats.select("file_name", "line_no", "text_length", "char_sum", "char_mean", "squared_deviation")
