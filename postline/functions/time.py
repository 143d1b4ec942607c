"""Epoch-aligned time buckets as column expressions.

Every window in the library is epoch-aligned and half-open, ``[start, end)``.
Bucket arithmetic is done on microseconds since the epoch, which keeps it
exact and inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _micros(seconds: int) -> int:
    if seconds <= 0:
        raise ValueError(f"a window length must be positive, not {seconds}")
    return int(seconds) * 1_000_000


def bucket_start(ts: Column | str, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` holding ``ts``."""
    us = F.unix_micros(_col(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(_micros(seconds))))


def shift(ts: Column | str, seconds: int) -> Column:
    """``ts`` moved by a whole number of seconds (negative moves back)."""
    return F.timestamp_micros(F.unix_micros(_col(ts)) + F.lit(int(seconds) * 1_000_000))


def epoch_millis(ts: Column | str) -> Column:
    """Milliseconds since the epoch, as a 64-bit integer."""
    return F.unix_millis(_col(ts))


def sliding_starts(pane: Column | str, size: int, slide: int) -> Column:
    """Starts of every sliding window (``size`` long, every ``slide``) that
    contains the pane of length ``slide`` starting at ``pane``.

    ``size`` must be a multiple of ``slide``; a pane then lies in exactly
    ``size / slide`` windows.
    """
    if size % slide:
        raise ValueError("window size must be a multiple of the slide")
    copies = size // slide
    return F.transform(
        F.sequence(F.lit(0), F.lit(copies - 1)),
        lambda k: F.timestamp_micros(
            F.unix_micros(_col(pane)) - k.cast("bigint") * F.lit(_micros(slide))
        ),
    )
