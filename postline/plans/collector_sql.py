"""Reference SQL (DuckDB dialect) for the collector's table jobs.

Each constant states, over the input tables registered as views under their
own names, what the Spark job of the same name computes.
"""

from __future__ import annotations

from postline.plans.analyser_sql import _sliding_counts, _top10, _u16len

_FIRST = "SELECT post_id, min(received_at) AS received_at FROM posts GROUP BY post_id"

POST_TEXT_SQL = "SELECT post_id, created_at AS ts, text FROM posts"

SPLIT_LINES_SQL = (
    "SELECT post_id, received_at, CAST(generate_subscripts(pieces, 1) - 1 AS INTEGER) AS line_no, unnest(pieces) AS text "
    "FROM (SELECT post_id, received_at, regexp_split_to_array(text, '\\r\\n|\\r|\\n') AS pieces FROM posts "
    "WHERE text IS NOT NULL)"
)

BATCH_VOLUME_SQL = (
    "SELECT to_timestamp(b * 2) AS window_start, to_timestamp(b * 2 + 2) AS window_end, count(*) AS n "
    f"FROM (SELECT epoch_us(received_at) // 2000000 AS b FROM ({_FIRST})) GROUP BY b"
)

RUNNING_VOLUME_SQL = (
    "SELECT window_start, window_end, n, CAST(sum(n) OVER (ORDER BY window_start) AS BIGINT) AS running "
    f"FROM ({BATCH_VOLUME_SQL})"
)

COLLECT_QUOTA_SQL = (
    f"WITH p AS ({_FIRST}), "
    "v AS (SELECT epoch_us(received_at) // 2000000 AS b, count(*) AS n FROM p GROUP BY 1), "
    "k AS (SELECT b FROM (SELECT b, sum(n) OVER (ORDER BY b) - n AS before FROM v) WHERE before <= 100) "
    "SELECT p.post_id, p.received_at, to_timestamp(k.b * 2) AS bucket_start "
    "FROM p JOIN k ON epoch_us(p.received_at) // 2000000 = k.b"
)

# The JSON form of a post holds the marker when its place has a bounding box
# or any string field holds the word.
_GEOTAGGED = (
    "(place.boundingBoxCoordinates IS NOT NULL "
    "OR coalesce(contains(text, 'boundingBoxCoordinates'), false) "
    "OR coalesce(contains(lang, 'boundingBoxCoordinates'), false) "
    "OR coalesce(contains(place.id, 'boundingBoxCoordinates'), false) "
    "OR coalesce(contains(place.fullName, 'boundingBoxCoordinates'), false) "
    "OR coalesce(contains(place.countryCode, 'boundingBoxCoordinates'), false))"
)

DROP_GEOTAGGED_SQL = f"SELECT post_id, received_at FROM posts WHERE NOT {_GEOTAGGED}"

MERGE_POSTS_SQL = (
    "SELECT post_id, arg_min_null(created_at, received_at) AS created_at, min(received_at) AS first_received_at, "
    "max(received_at) AS last_received_at, arg_min_null(user_id, received_at) AS user_id, arg_min_null(lang, received_at) AS lang, "
    "arg_min_null(text, received_at) AS text, arg_min_null(place, received_at) AS place FROM posts GROUP BY post_id"
)

# Lower-cased terms: runs of letters, digits and underscores.
_TERMS = "list_filter(regexp_split_to_array(lower({x}), '[^\\p{{L}}\\p{{N}}_]+'), lambda t: t <> '')"


def _terms(x: str) -> str:
    return _TERMS.format(x=x)


_PHRASES = (
    "SELECT phrase_id, phrase, list_filter(l, lambda x, i: list_position(l, x) = i) AS terms "
    f"FROM (SELECT phrase_id, phrase, {_terms('phrase')} AS l FROM track_phrases) WHERE len(l) > 0"
)

TRACK_KEYWORDS_SQL = (
    "SELECT post_id, received_at, text FROM posts p WHERE EXISTS ("
    f"SELECT 1 FROM ({_PHRASES}) ph WHERE p.text IS NOT NULL AND list_has_all({_terms('p.text')}, ph.terms))"
)

TRACKED_PHRASE_VOLUME_SQL = (
    "SELECT ph.phrase_id, ph.phrase, ph.terms, count(DISTINCT p.post_id) AS n_posts "
    f"FROM ({_PHRASES}) ph LEFT JOIN (SELECT post_id, {_terms('text')} AS t FROM posts WHERE text IS NOT NULL) p "
    "ON list_has_all(p.t, ph.terms) GROUP BY ph.phrase_id, ph.phrase, ph.terms"
)

_POST_LINES = (
    "SELECT ts, value FROM (SELECT received_at AS ts, unnest(regexp_split_to_array(text, '\\r\\n|\\r|\\n')) AS value "
    "FROM (SELECT post_id, arg_min_null(text, received_at) AS text, min(received_at) AS received_at FROM posts "
    f"GROUP BY post_id) WHERE text IS NOT NULL) WHERE {_u16len('value')} > 3"
)

POPULAR_POST_LINES_SQL = _top10(_sliding_counts(_POST_LINES, "value", 10, 5), 5, 10, "key", "distinct_keys")

REPEATED_LINES_SQL = (
    "WITH once AS (SELECT DISTINCT ON (post_id) post_id, created_at, user_id, text FROM posts ORDER BY post_id, received_at), "
    "lines AS (SELECT post_id, created_at, user_id, unnest(list_distinct(regexp_split_to_array(text, '\\r\\n|\\r|\\n'))) AS line FROM once), "
    f"kept AS (SELECT *, count(*) OVER (PARTITION BY line, user_id) AS by_author FROM lines WHERE {_u16len('line')} > 3) "
    "SELECT line, count(*) AS n_posts, count(DISTINCT user_id) AS n_authors, max(by_author) AS max_author_posts, "
    "first(post_id ORDER BY created_at, post_id) AS first_post_id, first(user_id ORDER BY created_at, post_id) AS first_user_id, "
    "min(created_at) AS first_created_at, max(created_at) AS last_created_at FROM kept GROUP BY line HAVING count(*) > 1"
)
