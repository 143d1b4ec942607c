"""Column expressions over post and line text.

Lengths and character values follow UTF-16 code units, the unit in which the
analysed text is measured: a character above U+FFFF counts as two units (its
surrogate pair), and its character value is the sum of the two surrogates.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A line break inside post text: CRLF counts once, a lone CR or LF counts too.
LINE_BREAK = r"\r\n|\r|\n"

# Fixed centre of the analyser's deviation statistic.
DEVIATION_CENTER = 1892.162961

# A keyword term is a run of letters, digits and underscores.
TERM_SEPARATOR = r"[^\p{L}\p{N}_]+"

# 0xD800 + 0xDC00: the sum of the two surrogate bases of a pair.
_SURROGATE_BASES = 0xD800 + 0xDC00


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf16_length(text: Column | str) -> Column:
    """Length in UTF-16 code units; null for null."""
    return F.shiftright(F.octet_length(F.encode(_col(text), "UTF-16BE")), 1).cast(
        "bigint"
    )


def char_sum(text: Column | str) -> Column:
    """Sum of the UTF-16 code unit values of a text, spaces included.

    ``ascii`` of a one-character string is its full code point; a code point
    above U+FFFF contributes its high and low surrogates instead.
    """
    chars = F.transform(F.split(_col(text), ""), lambda c: F.ascii(c))
    return F.aggregate(
        chars,
        F.lit(0).cast("bigint"),
        lambda acc, p: acc
        + F.when(
            p > 0xFFFF,
            F.lit(_SURROGATE_BASES)
            + F.shiftright(p - 0x10000, 10)
            + ((p - 0x10000).bitwiseAND(F.lit(0x3FF))),
        ).otherwise(p),
    )


def utf16_stats_arrow(values: pa.Array) -> pa.Array:
    """UTF-16 length and code unit sum of every string in an Arrow array.

    Adds up the UTF-8 bytes of the whole batch with numpy and corrects that
    for characters outside ASCII, so plain text costs a few passes over its bytes.
    """
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    values = values.cast(pa.large_string())
    n = len(values)
    offsets = np.frombuffer(values.buffers()[1], dtype=np.int64)[
        values.offset : values.offset + n + 1
    ]
    start, stop = int(offsets[0]), int(offsets[-1])
    offsets = offsets - start
    data_buf = values.buffers()[2]
    raw = (
        np.frombuffer(data_buf, dtype=np.uint8)[start:stop]
        if data_buf is not None and stop > start
        else np.zeros(0, dtype=np.uint8)
    )
    high = np.flatnonzero(raw >= 0x80)
    is_lead = raw[high] >= 0xC0
    lead = high[is_lead]
    # A character's later bytes; what lies behind a shorter one isn't used.
    b0 = raw[lead].astype(np.int64)
    b1, b2, b3 = (raw[np.minimum(lead + k, len(raw) - 1)].astype(np.int64) & 0x3F for k in (1, 2, 3))
    cp = np.where(
        b0 < 0xE0,
        ((b0 & 0x1F) << 6) | b1,
        np.where(
            b0 < 0xF0,
            ((b0 & 0x0F) << 12) | (b1 << 6) | b2,
            ((b0 & 0x07) << 18) | (b1 << 12) | (b2 << 6) | b3,
        ),
    )
    wide = cp > 0xFFFF
    rest = cp - 0x10000
    # What each byte outside ASCII adds beyond one unit of its own value.
    more_sum, more_units = -raw[high].astype(np.int64), np.full(len(high), -1)
    more_sum[is_lead] += np.where(wide, _SURROGATE_BASES + (rest >> 10) + (rest & 0x3FF), cp)
    more_units[is_lead] += np.where(wide, 2, 1)
    # Prefix sums cut at each row's ends give exact integer totals per row.
    between = lambda added, cuts: np.diff(np.concatenate([[0], np.cumsum(added, dtype=np.int64)])[cuts])
    cuts = np.searchsorted(high, offsets)
    sums = between(raw, offsets) + between(more_sum, cuts)
    lengths = np.diff(offsets) + between(more_units, cuts)
    mask = values.is_null().to_numpy(zero_copy_only=False)
    return pa.StructArray.from_arrays(
        [pa.array(lengths, mask=mask), pa.array(sums, mask=mask)],
        names=["text_length", "char_sum"],
    )


_UTF16_STATS = T.StructType(
    [
        T.StructField("text_length", T.LongType()),
        T.StructField("char_sum", T.LongType()),
    ]
)
_utf16_stats_udf = F.arrow_udf(utf16_stats_arrow, _UTF16_STATS)


def utf16_stats(text: Column | str, vectorized: bool = False) -> Column:
    """Struct of ``text_length`` and ``char_sum``.

    The default builds both from built-in expressions and stays in the JVM.
    ``vectorized=True`` computes both in one Arrow batch pass, which is
    faster on long texts at the price of shipping the text to Python workers.
    """
    if vectorized:
        return _utf16_stats_udf(_col(text))
    return F.struct(
        utf16_length(text).alias("text_length"), char_sum(text).alias("char_sum")
    )


def char_mean(total: Column | str, length: Column | str) -> Column:
    """Character sum divided by length; null for an empty text."""
    return F.try_divide(_col(total).cast("double"), _col(length).cast("double"))


def squared_deviation(mean: Column | str, center: float = DEVIATION_CENTER) -> Column:
    """Squared distance of a character mean from a fixed centre."""
    return F.pow(_col(mean) - F.lit(center), F.lit(2.0))


def line_pieces(text: Column | str) -> Column:
    """The pieces of a text between line breaks, empty pieces included."""
    return F.split(_col(text), LINE_BREAK, -1)


def space_tokens(text: Column | str) -> Column:
    """Tokens cut at every U+0020 space, empty tokens included."""
    return F.split(_col(text), " ", -1)


def words(text: Column | str) -> Column:
    """Non-empty tokens cut at U+0020 spaces; tabs stay inside tokens."""
    return F.filter(space_tokens(text), lambda t: t != F.lit(""))


def hashtags(text: Column | str) -> Column:
    """Space-separated tokens that start with '#', exactly as written."""
    return F.filter(space_tokens(text), lambda t: t.startswith("#"))


def terms(text: Column | str) -> Column:
    """Lower-cased keyword terms: runs of letters, digits and underscores."""
    return F.filter(
        F.split(F.lower(_col(text)), TERM_SEPARATOR, -1), lambda t: t != F.lit("")
    )
