"""Quality rules whose strictness depends on the host a document comes from.

Every document is measured by page rules: too few words, repeated phrases, repeated lines, symbols, capitals and
odd word lengths.  Failures are counted per host, and each host's failure rate is drawn towards the rate of all
hosts by a beta prior fitted to the hosts themselves, so that a host with three pages isn't judged on three pages.
The verdict on a host then decides about its documents:

- A document that fails a basic rule (too short, or mostly repeated phrases) is rejected on any host.
- A document that fails one of the other rules is rejected if its host fails often; elsewhere it is kept, as a
  stray table or code listing on a sound host is no sign of junk.
- A document that fails no rule is kept on any host.

Null or empty texts have no words and fail.  Documents without a host are judged together, as one host.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from postline.llm.tables import free_name, stored
from postline.llm.words import SPACE, Block, blocks, mix, owner_of, window_hashes

SYMBOLS = np.zeros(256, dtype=bool)
SYMBOLS[list(b"#*$%&|<>")] = True

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# The rules that count only on hosts that fail often.
MAX_SYMBOLS_PER_WORD = 0.1
MAX_REPEATED_SHARE = 0.2
MAX_DUPLICATE_LINES = 0.3
MAX_CAPITALS = 0.3
WORD_LENGTHS = (3.0, 10.0)
# A host is watched when more than this share of its pages is expected to fail a rule.
MAX_HOST_FAILURES = 0.1

MEASURES = ("n_words", "word_chars", "n_symbols", "n_capitals", "n_lines", "n_dup_lines", "n_repeat_words")


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Flags the items whose key occurs more than once."""
    order = np.argsort(keys)
    same = np.zeros(len(keys) + 1, dtype=bool)
    same[1:-1] = keys[order[1:]] == keys[order[:-1]]
    flags = np.empty(len(keys), dtype=bool)
    flags[order] = same[1:] | same[:-1]
    return flags


def _measure(block: Block) -> list[np.ndarray]:
    data = block.data
    starts, ends, firsts = block.words()
    owner = owner_of(firsts)
    n_words = np.diff(firsts)

    windows = window_hashes(block.hashes(starts, ends), 3)
    whole = owner[2:] == owner[: len(windows)] if len(windows) else np.zeros(0, dtype=bool)
    at = np.flatnonzero(whole)
    at = at[_repeated(mix(windows[at] + owner[at].astype(np.uint64)))]
    covered = np.zeros(len(starts), dtype=bool)
    for k in range(3):
        covered[at + k] = True

    line_starts, line_ends, _ = block.runs(data != 0x0A)
    with_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[with_word], line_ends[with_word]
    line_owner = np.searchsorted(block.bounds, line_starts, side="right") - 1
    keys = mix(block.hashes(line_starts, line_ends) + line_owner.astype(np.uint64))
    distinct = np.bincount(line_owner[np.unique(keys, return_index=True)[1]], minlength=len(block))
    n_lines = np.bincount(line_owner, minlength=len(block))

    return [
        n_words,
        block.count(~SPACE[data] & (data & 0xC0 != 0x80)),
        block.count(SYMBOLS[data]),
        block.count((data >= ord("A")) & (data <= ord("Z"))),
        n_lines,
        n_lines - distinct,
        np.bincount(owner[covered], minlength=len(block)),
    ]


@arrow_udf(T.StructType([T.StructField(m, T.LongType()) for m in MEASURES]))
def measure(texts: pa.Array) -> pa.Array:
    """The page measures of each text."""
    parts = [_measure(b) for b in blocks(texts)]
    columns = [np.concatenate([p[i] for p in parts]) if parts else [] for i in range(len(MEASURES))]
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], names=list(MEASURES))


def failed_basic(m: str):
    """Whether the measures in column ``m`` fail a rule that holds on every host."""
    n = F.col(f"{m}.n_words")
    return (n < MIN_WORDS) | (100 * F.col(f"{m}.n_repeat_words") > MAX_REPEATED_PERCENT * n)


def failed_any(m: str):
    """Whether the measures in column ``m`` fail any rule."""
    n, chars = F.col(f"{m}.n_words"), F.col(f"{m}.word_chars")
    return (
        failed_basic(m)
        | (F.col(f"{m}.n_symbols") > MAX_SYMBOLS_PER_WORD * n)
        | (F.col(f"{m}.n_repeat_words") > MAX_REPEATED_SHARE * n)
        | (F.col(f"{m}.n_dup_lines") > MAX_DUPLICATE_LINES * F.col(f"{m}.n_lines"))
        | (F.col(f"{m}.n_capitals") > MAX_CAPITALS * chars)
        | ~chars.between(WORD_LENGTHS[0] * n, WORD_LENGTHS[1] * n)
    )


def host_failures(docs: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """``host, n_docs, n_failed, failure_rate`` per host, the rate shrunk by the fitted prior.

    The prior's mean is the failure rate of all documents.  Its weight, in documents, follows from how much more
    the hosts' rates differ than chance would make them; if they differ no more, every host gets the mean.
    """
    measured = docs.select(F.col(host).alias("host"), measure(F.col(text)).alias("m"))
    hosts = stored(
        measured.groupBy("host").agg(
            F.count(F.lit(1)).alias("n_docs"), F.sum(failed_any("m").cast("bigint")).alias("n_failed")
        ),
        "host-failures",
    )
    n, x = F.col("n_docs"), F.col("n_failed")
    total = hosts.agg(F.sum(n), F.sum(x), F.count(F.lit(1)), F.sum(x * x / n)).first()
    docs_all, failed, n_hosts, squares = total
    mean = failed / docs_all if docs_all else 0.0
    chance = mean * (1 - mean)
    between = (squares / docs_all - mean**2) - chance * n_hosts / docs_all if docs_all else 0.0
    if between > 0:
        weight = F.lit(max(chance / between - 1, 0.0))
        rate = (x + weight * mean) / (n + weight)
    else:
        rate = F.lit(mean)
    return hosts.withColumn("failure_rate", rate.cast("double"))


def judge(docs: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """``docs`` with a last column ``quality`` (lengthened if taken): the page measures, ``base_failed``,
    ``host_rate`` and ``kept``."""
    name, key = free_name(docs, "quality"), free_name(docs, "host_key")
    rates = host_failures(docs, text, host).select(F.col("host").alias(key), F.col("failure_rate").alias(f"{key}_rate"))
    joined = docs.join(rates, F.col(host).eqNullSafe(F.col(key)), "left").withColumn(name, measure(F.col(text)))
    rate = F.col(f"{key}_rate")
    kept = ~failed_basic(name) & (~failed_any(name) | (rate <= MAX_HOST_FAILURES))
    verdict = F.struct(f"{name}.*", failed_basic(name).alias("base_failed"), rate.alias("host_rate"), kept.alias("kept"))
    return joined.select(*[docs[c] for c in docs.columns], verdict.alias(name))


def keep_good(docs: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """The documents that :func:`judge` keeps, with their own columns."""
    judged = judge(docs, text, host)
    return judged.where(F.col(f"{judged.columns[-1]}.kept")).drop(judged.columns[-1])
