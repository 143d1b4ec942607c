"""Mixing sources to target weights by repeating documents.

A source that should take a larger share of the corpus than it has is repeated, one that should take less is
thinned.  Each document gets a number of copies drawn from a Poisson distribution whose mean is its source's
repetition rate: target share over actual share, by characters.  The draw inverts the distribution at a point that is
a hash of the document's id and a seed, so it needs no state, any lost task repeats it exactly, and documents are
chosen independently of each other.  The copies of all sources are then shuffled into one random order.

Documents without a source form a source of their own.  Rows that share an id get the same number of copies.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from postline.llm.tables import free_name, stored


@arrow_udf(T.ArrayType(T.DoubleType()))
def poisson_steps(means: pa.Array) -> pa.Array:
    """The chances of at most 0, 1, 2, ... copies, as far as doubles tell them from 1."""
    out = []
    for mean in means.to_numpy(zero_copy_only=False):
        k = np.arange(int(mean + 12 * np.sqrt(mean) + 30))
        logs = np.concatenate([[0.0], np.cumsum(np.log(k[1:]))])
        steps = np.cumsum(np.exp(k * np.log(mean) - mean - logs)) if mean > 0 else np.ones(1)
        out.append(steps[: int(np.searchsorted(steps, 1 - 2.0**-53)) + 1])
    return pa.array(out, pa.list_(pa.float64()))


def hash_fraction(*columns: Column | str) -> Column:
    """A number from 0 (included) to 1 (excluded) that only depends on the columns' values."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) * F.lit(2.0**-53)


def repetition_rates(
    docs: DataFrame,
    weights: dict[str | None, float] | None = None,
    flatten: float = 0.5,
    epochs: float = 1.0,
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """``source, n_docs, n_chars, weight, rate`` per source.

    ``weights`` gives each source's share of the result, on any scale; a source that it leaves out gets none.
    Without it, shares are the actual ones to the power ``flatten``: 1 keeps them, 0 makes all sources equal.  The
    result is expected to have ``epochs`` times the characters of ``docs``.
    """
    sizes = stored(
        docs.groupBy(F.col(source).alias("source")).agg(
            F.count(F.lit(1)).alias("n_docs"),
            F.coalesce(F.sum(F.length(text)), F.lit(0)).cast("bigint").alias("n_chars"),
        ),
        "source-sizes",
    )
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow(F.col("n_chars").cast("double"), F.lit(flatten)))
    else:
        rows = [(k, float(v)) for k, v in weights.items()]
        given = docs.sparkSession.createDataFrame(rows, "given string, weight double")
        weighted = sizes.join(given, F.col("source").eqNullSafe(F.col("given")), "left").drop("given")
        weighted = weighted.withColumn("weight", F.coalesce("weight", F.lit(0.0)))
    chars, weight = weighted.where("n_chars > 0").agg(F.sum("n_chars"), F.sum("weight")).first()
    rate = F.lit(epochs * (chars or 0) / (weight or 1.0)) * F.col("weight") / F.col("n_chars")
    # A source without a character has no share to set; its documents stay as they are.
    return weighted.withColumn("rate", F.when(F.col("n_chars") > 0, rate).otherwise(F.lit(1.0)))


def mix_sources(
    docs: DataFrame,
    weights: dict[str | None, float] | None = None,
    flatten: float = 0.5,
    epochs: float = 1.0,
    seed: int = 0,
    id_column: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """``docs`` repeated to the target weights and shuffled, with a last column ``copy`` (from 1)."""
    key, copy = free_name(docs, "source_key"), free_name(docs, "copy")
    steps, order = f"{key}_steps", f"{key}_order"
    rates = repetition_rates(docs, weights, flatten, epochs, source, text)
    rates = stored(rates.select(F.col("source").alias(key), poisson_steps("rate").alias(steps)), "source-copies")
    at = hash_fraction(F.col(id_column), F.lit(seed))
    copies = F.size(F.filter(steps, lambda step: step <= at))
    repeated = (
        docs.join(rates, F.col(source).eqNullSafe(F.col(key)))
        .withColumn(copy, copies)
        .where(F.col(copy) > 0)
        .select(*docs.columns, F.explode(F.sequence(F.lit(1), copy)).alias(copy))
    )
    return (
        repeated.withColumn(order, F.xxhash64(id_column, copy, F.lit(seed + 1)))
        .repartition(order)
        .sortWithinPartitions(order)
        .drop(order)
    )
