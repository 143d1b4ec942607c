"""Column expressions over posts: JSON form, geotag marker, sampling keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Marker whose presence in a post's JSON form marks it as geotagged.
GEO_MARKER = "boundingBoxCoordinates"

# Post columns in the order they are serialised.
POST_COLUMNS = ("post_id", "created_at", "received_at", "user_id", "lang", "text", "place")

# Timestamps in JSON are ISO-8601 UTC text with microseconds.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
JSON_OPTIONS = {"timestampFormat": JSON_TIMESTAMP_FORMAT, "ignoreNullFields": "true"}


def post_json(columns: tuple[str, ...] = POST_COLUMNS) -> Column:
    """One-line JSON object of a post; null fields, nested ones too, are omitted."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]), JSON_OPTIONS)


def geotagged(text: Column | str = "text") -> Column:
    """True when the post's JSON form would contain the geotag marker.

    That happens when the place has a bounding box (an empty list included)
    or when any string field holds the marker.  The test reads the fields
    directly instead of serialising the row; the marker has no characters
    that JSON escaping would change, so both views agree.
    """
    text = F.col(text) if isinstance(text, str) else text
    strings = [
        text,
        F.col("lang"),
        F.col("place.id"),
        F.col("place.fullName"),
        F.col("place.countryCode"),
    ]
    in_strings = F.greatest(*[F.coalesce(s.contains(GEO_MARKER), F.lit(False)) for s in strings])
    return F.col("place.boundingBoxCoordinates").isNotNull() | in_strings


def sample_key(seed: int, *identity: Column | str) -> Column:
    """Unsigned 32-bit integer from the first 8 hex digits of the MD5 of
    ``'<seed>:<id1>:<id2>...'``; it depends on a row's identity only."""
    parts = [F.lit(str(seed))] + [
        (F.col(c) if isinstance(c, str) else c).cast("string") for c in identity
    ]
    return F.conv(F.substring(F.md5(F.concat_ws(":", *parts)), 1, 8), 16, 10).cast("bigint")
