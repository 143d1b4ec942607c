"""Reference SQL (DuckDB dialect) for the analyser and row jobs.

Each constant states, over the input tables registered as views under their
own names, what the Spark job of the same name computes.  The tests run both
and compare; the SQL is a check, not an execution path.
"""

from __future__ import annotations

# Length in UTF-16 code units: code points plus one per code point above U+FFFF.
_U16LEN = "(length({x}) + length(regexp_replace({x}, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g')))"

# Sum of UTF-16 code unit values; a code point above U+FFFF adds its two surrogates.
_CHARSUM = (
    "(CASE WHEN {x} = '' THEN 0 ELSE list_sum(list_transform(string_split({x}, ''), lambda c: "
    "CASE WHEN unicode(c) > 65535 THEN 55296 + 56320 + ((unicode(c) - 65536) >> 10) + ((unicode(c) - 65536) & 1023) "
    "ELSE unicode(c) END)) END)"
)


def _u16len(x: str) -> str:
    return _U16LEN.format(x=x)


def _charsum(x: str) -> str:
    return _CHARSUM.format(x=x)


_KEPT = f"SELECT file_name, line_no, arrived_at AS ts, value FROM dump_lines WHERE {_u16len('value')} > 3"

_FEATURES = (
    f"SELECT ts, value, {_u16len('value')} AS text_length, {_charsum('value')} AS char_sum, "
    f"{_charsum('value')} / {_u16len('value')} AS char_mean FROM ({_KEPT})"
)


def _sliding_counts(source: str, key: str, size: int, slide: int) -> str:
    """Counts per (window start in slide units, key) of ``source(ts, key)``."""
    copies = size // slide
    return (
        f"SELECT p - k AS w, {key} AS key, sum(n) AS n FROM ("
        f"SELECT epoch_us(ts) // {slide * 1_000_000} AS p, {key}, count(*) AS n FROM ({source}) GROUP BY ALL"
        f"), range({copies}) t(k) GROUP BY ALL"
    )


def _top10(counts: str, slide: int, size: int, key_name: str, total_name: str) -> str:
    return (
        f"SELECT to_timestamp(w * {slide}) AS window_start, to_timestamp(w * {slide} + {size}) AS window_end, "
        f"CAST(rank AS INTEGER) AS rank, key AS {key_name}, CAST(n AS BIGINT) AS n, "
        f"CAST({total_name} AS BIGINT) AS {total_name} FROM ("
        f"SELECT w, key, n, row_number() OVER (PARTITION BY w ORDER BY n DESC, key ASC) AS rank, "
        f"count(*) OVER (PARTITION BY w) AS {total_name} FROM ({counts})) WHERE rank <= 10"
    )


def _tumbling(source: str, seconds: int, aggs: str) -> str:
    return (
        f"SELECT to_timestamp(b * {seconds}) AS window_start, to_timestamp(b * {seconds} + {seconds}) AS window_end, {aggs} "
        f"FROM (SELECT *, epoch_us(ts) // {seconds * 1_000_000} AS b FROM ({source})) GROUP BY b"
    )


POPULAR_LINES_SQL = _top10(_sliding_counts(_KEPT, "value", 10, 5), 5, 10, "key", "distinct_keys")

WINDOW_KEY_COUNTS_SQL = (
    "SELECT to_timestamp(w * 5) AS window_start, to_timestamp(w * 5 + 10) AS window_end, key, CAST(n AS BIGINT) AS n "
    f"FROM ({_sliding_counts(_KEPT, 'value', 10, 5)})"
)

WINDOW_DISTINCT_KEYS_SQL = (
    "SELECT to_timestamp(w * 5) AS window_start, to_timestamp(w * 5 + 10) AS window_end, "
    "CAST(sum(n) AS BIGINT) AS n_lines, count(*) AS distinct_keys "
    f"FROM ({_sliding_counts(_KEPT, 'value', 10, 5)}) GROUP BY w"
)

AVG_CHAR_MEAN_SQL = _tumbling(
    _FEATURES, 10, "count(*) AS n, sum(char_mean) AS sum_char_mean, sum(char_mean) / count(*) AS avg_char_mean"
)

MAX_CHAR_SUM_SQL = _tumbling(_FEATURES, 10, "count(*) AS n, CAST(max(char_sum) AS BIGINT) AS max_char_sum")

TOTAL_LENGTH_SQL = _tumbling(_FEATURES, 10, "count(*) AS n, CAST(sum(text_length) AS BIGINT) AS total_length")

RMS_DEVIATION_SQL = _tumbling(
    _FEATURES,
    10,
    "count(*) AS n, sum(pow(char_mean - 1892.162961, 2)) AS sum_sq_dev, "
    "sqrt(sum(pow(char_mean - 1892.162961, 2)) / count(*)) AS rms_deviation",
)

CHAR_MEAN_STDDEV_SQL = _tumbling(
    _FEATURES, 10, "count(*) AS n, avg(char_mean) AS mean_char_mean, stddev_pop(char_mean) AS stddev_char_mean"
)

BATCH_MEAN_SQL = _tumbling(_FEATURES, 5, "count(*) AS n, avg(char_mean) AS mean_char_mean")

BATCH_MEDIAN_SQL = _tumbling(
    _FEATURES,
    5,
    "count(*) AS n, min(char_mean) AS min_char_mean, quantile_cont(char_mean, 0.5) AS median_char_mean, "
    "max(char_mean) AS max_char_mean",
)

_TAGS = (
    "SELECT arrived_at AS ts, unnest(list_filter(string_split(value, ' '), lambda t: starts_with(t, '#'))) AS tag "
    "FROM dump_lines"
)

TRENDING_HASHTAGS_60S_SQL = _top10(_sliding_counts(_TAGS, "tag", 60, 5), 5, 60, "tag", "distinct_tags")

TRENDING_HASHTAGS_10S_SQL = _top10(_sliding_counts(_TAGS, "tag", 10, 5), 5, 10, "tag", "distinct_tags")

HASHTAG_TOTALS_SQL = (
    "SELECT tag, count(*) AS n, count(DISTINCT (file_name, line_no)) AS n_lines FROM ("
    "SELECT file_name, line_no, unnest(list_filter(string_split(value, ' '), lambda t: starts_with(t, '#'))) AS tag "
    "FROM dump_lines) GROUP BY tag"
)

_WORDS = (
    "SELECT ts, word FROM (SELECT arrived_at AS ts, unnest(list_filter(string_split(value, ' '), lambda t: t <> '')) AS word "
    f"FROM dump_lines) WHERE {_u16len('word')} > 3"
)

POPULAR_WORDS_SQL = _top10(_sliding_counts(_WORDS, "word", 10, 5), 5, 10, "word", "distinct_words")

FILTER_MIN_LENGTH_SQL = f"SELECT file_name, line_no, value FROM dump_lines WHERE {_u16len('value')} > 3"

SAMPLE_ONE_IN_SQL = (
    "SELECT file_name, line_no, value FROM dump_lines "
    "WHERE CAST(('0x' || substr(md5('42:' || file_name || ':' || CAST(line_no AS VARCHAR)), 1, 8)) AS UBIGINT) % 4 = 0"
)

TEXT_FEATURES_SQL = (
    f"SELECT file_name, line_no, CAST({_u16len('value')} AS BIGINT) AS text_length, "
    f"CAST({_charsum('value')} AS BIGINT) AS char_sum, "
    f"CASE WHEN value = '' THEN NULL ELSE {_charsum('value')} / {_u16len('value')} END AS char_mean, "
    f"CASE WHEN value = '' THEN NULL ELSE pow({_charsum('value')} / {_u16len('value')} - 1892.162961, 2) END "
    "AS squared_deviation FROM dump_lines"
)

SPLIT_WORDS_SQL = (
    "SELECT file_name, line_no, CAST(generate_subscripts(toks, 1) AS INTEGER) AS pos, unnest(toks) AS token FROM ("
    "SELECT file_name, line_no, list_filter(string_split(value, ' '), lambda t: t <> '') AS toks FROM dump_lines)"
)

EXTRACT_HASHTAGS_SQL = (
    "SELECT file_name, line_no, CAST(generate_subscripts(tags, 1) AS INTEGER) AS pos, unnest(tags) AS tag FROM ("
    "SELECT file_name, line_no, list_filter(string_split(value, ' '), lambda t: starts_with(t, '#')) AS tags FROM dump_lines)"
)

_SAMPLED_KEPT = (
    f"{_KEPT} AND CAST(('0x' || substr(md5('42:' || file_name || ':' || CAST(line_no AS VARCHAR)), 1, 8)) AS UBIGINT) % 4 = 0"
)

SAMPLED_POPULAR_LINES_SQL = _top10(_sliding_counts(_SAMPLED_KEPT, "value", 10, 5), 5, 10, "key", "distinct_keys")

RANK_BY_COUNT_SQL = (
    "SELECT to_timestamp(w * 5) AS window_start, to_timestamp(w * 5 + 10) AS window_end, "
    "CAST(row_number() OVER (PARTITION BY w ORDER BY n DESC, key ASC) AS INTEGER) AS rank, key, CAST(n AS BIGINT) AS n "
    f"FROM ({_sliding_counts(_KEPT, 'value', 10, 5)})"
)

POPULAR_LINES_REPORT_SQL = (
    f"WITH top AS ({POPULAR_LINES_SQL}) "
    "SELECT window_start, 0 AS line_no, 'Popular words in the last 10 seconds (' || distinct_keys || ' total)' AS line "
    "FROM top WHERE rank = 1 "
    "UNION ALL SELECT window_start, rank AS line_no, '(' || n || ',' || key || ')' AS line FROM top"
)

HASHTAG_REPORT_60S_SQL = (
    f"WITH top AS ({TRENDING_HASHTAGS_60S_SQL}) "
    "SELECT window_start, 0 AS line_no, 'Popular topics in last 60 seconds (' || distinct_tags || ' total):' AS line "
    "FROM top WHERE rank = 1 "
    "UNION ALL SELECT window_start, rank AS line_no, tag || ' (' || n || ' tweets)' AS line FROM top"
)

LATE_LINES_SQL = (
    f"WITH kept AS (SELECT file_name, arrived_at, file_time FROM dump_lines WHERE {_u16len('value')} > 3), "
    "files AS (SELECT file_name, arrived_at, max(file_time) AS newest, count(*) AS n_kept FROM kept GROUP BY ALL), "
    "marked AS (SELECT file_name, arrived_at, n_kept, max(newest) OVER (ORDER BY arrived_at, file_name "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 10 SECOND AS watermark FROM files) "
    "SELECT m.file_name, m.arrived_at, m.watermark, m.n_kept, "
    "CAST(count(k.file_time) FILTER (WHERE to_timestamp((epoch_us(k.file_time) // 10000000 + 1) * 10) <= m.watermark) AS BIGINT) AS n_late "
    "FROM marked m JOIN kept k USING (file_name) GROUP BY m.file_name, m.arrived_at, m.watermark, m.n_kept"
)

RISING_HASHTAGS_SQL = (
    f"WITH counts AS ({_sliding_counts(_TAGS, 'tag', 60, 5)}), "
    "grown AS (SELECT c.w, c.key, c.n, coalesce(p.n, 0) AS previous_n FROM counts c "
    "LEFT JOIN counts p ON p.key = c.key AND p.w = c.w - 12), "
    "ranked AS (SELECT *, row_number() OVER (PARTITION BY w ORDER BY n - previous_n DESC, key) AS rank FROM grown WHERE n > previous_n) "
    "SELECT to_timestamp(w * 5) AS window_start, to_timestamp(w * 5 + 60) AS window_end, CAST(rank AS INTEGER) AS rank, key AS tag, "
    "CAST(n AS BIGINT) AS n, CAST(previous_n AS BIGINT) AS previous_n, CAST(n - previous_n AS BIGINT) AS increase "
    "FROM ranked WHERE rank <= 10"
)

COMPACTED_DUMP_SQL = (
    "WITH files AS (SELECT file_name, list(DISTINCT (line_no, value) ORDER BY (line_no, value)) AS lines FROM dump_lines GROUP BY file_name), "
    "copies AS (SELECT c.file_name FROM files c JOIN files o ON c.file_name LIKE '% (1).txt' "
    "AND o.file_name = left(c.file_name, length(c.file_name) - 8) || '.txt' AND o.lines = c.lines) "
    "SELECT date_trunc('hour', arrived_at) AS hour, file_name, line_no, arrived_at, file_time, value "
    "FROM dump_lines WHERE file_name NOT IN (SELECT file_name FROM copies)"
)

_LINE_TAGS = (
    "SELECT id, unnest(tags) AS tag FROM (SELECT row_number() OVER () AS id, "
    "list_distinct(list_filter(string_split(value, ' '), lambda t: starts_with(t, '#'))) AS tags FROM dump_lines)"
)

RELATED_HASHTAGS_SQL = (
    f"WITH line_tags AS MATERIALIZED ({_LINE_TAGS}), totals AS (SELECT tag, count(*) AS total FROM line_tags GROUP BY tag), "
    "pairs AS (SELECT a.tag, b.tag AS related_tag, count(*) AS n_both FROM line_tags a JOIN line_tags b "
    "ON a.id = b.id AND a.tag <> b.tag GROUP BY ALL), "
    "alike AS (SELECT p.*, n_both / (a.total + b.total - n_both) AS similarity FROM pairs p "
    "JOIN totals a ON a.tag = p.tag JOIN totals b ON b.tag = p.related_tag) "
    "SELECT tag, CAST(row_number() OVER (PARTITION BY tag ORDER BY similarity DESC, related_tag) AS INTEGER) AS rank, "
    "related_tag, n_both, similarity FROM alike QUALIFY rank <= 10"
)

HASHTAG_HISTORY_SQL = (
    "SELECT to_timestamp(epoch_us(file_time) // 60000000 * 60) AS minute_start, tag, count(*) AS n, max(arrived_at) AS last_arrived_at "
    "FROM (SELECT file_time, arrived_at, unnest(list_filter(string_split(value, ' '), lambda t: starts_with(t, '#'))) AS tag "
    "FROM dump_lines) GROUP BY ALL"
)
