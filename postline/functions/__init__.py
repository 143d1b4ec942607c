"""Column expressions: text measures, tokens, time buckets, JSON form and
sampling keys."""

from postline.functions.posts import (
    GEO_MARKER,
    JSON_OPTIONS,
    POST_COLUMNS,
    geotagged,
    post_json,
    sample_key,
)
from postline.functions.text import (
    DEVIATION_CENTER,
    LINE_BREAK,
    TERM_SEPARATOR,
    char_mean,
    char_sum,
    hashtags,
    line_pieces,
    space_tokens,
    squared_deviation,
    terms,
    utf16_length,
    utf16_stats,
    words,
)
from postline.functions.time import bucket_start, epoch_millis, shift, sliding_starts

__all__ = [
    "DEVIATION_CENTER",
    "GEO_MARKER",
    "JSON_OPTIONS",
    "LINE_BREAK",
    "POST_COLUMNS",
    "TERM_SEPARATOR",
    "bucket_start",
    "char_mean",
    "char_sum",
    "epoch_millis",
    "geotagged",
    "hashtags",
    "line_pieces",
    "post_json",
    "sample_key",
    "shift",
    "sliding_starts",
    "space_tokens",
    "squared_deviation",
    "terms",
    "utf16_length",
    "utf16_stats",
    "words",
]
