"""Per-line text features used by the analyser's statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postline.functions.text import DEVIATION_CENTER, char_mean, squared_deviation, utf16_stats


def with_text_features(
    df: DataFrame, text: str = "value", center: float = DEVIATION_CENTER, vectorized: bool = False
) -> DataFrame:
    """Add ``text_length``, ``char_sum``, ``char_mean`` and
    ``squared_deviation``.

    Length and sum are computed once per row in one struct; ``char_mean`` is
    null for an empty text and so is its deviation.
    """
    stats = df.withColumn("_stats", utf16_stats(text, vectorized=vectorized))
    return (
        stats.withColumn("text_length", F.col("_stats.text_length"))
        .withColumn("char_sum", F.col("_stats.char_sum"))
        .drop("_stats")
        .withColumn("char_mean", char_mean("char_sum", "text_length"))
        .withColumn("squared_deviation", squared_deviation("char_mean", center))
    )
