"""Operators on small made-up rows, odd cases included."""

from __future__ import annotations

import datetime as dt
import json
import tracemalloc

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postline import schemas
from postline.functions.posts import post_json
from postline.functions.text import hashtags, line_pieces, utf16_stats, utf16_stats_arrow, words
from postline.operators.prepare import drop_geotagged, filter_min_length, rebalance, sample_one_in, sample_one_in_random
from postline.operators.windows import exact_median_stats, running_total

UTC = dt.timezone.utc


def _texts(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, value string")


def _utf16(s: str) -> tuple[int, int]:
    raw = s.encode("utf-16-be")
    units = [int.from_bytes(raw[i : i + 2], "big") for i in range(0, len(raw), 2)]
    return len(units), sum(units)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(max_size=30), min_size=1, max_size=40))
def test_utf16_measures_equal_python_encoding(spark, values):
    df = _texts(spark, values).select("id", utf16_stats("value").alias("s"), utf16_stats("value", vectorized=True).alias("v"))
    for row in df.collect():
        expected = _utf16(values[row.id])
        assert (row.s.text_length, row.s.char_sum) == expected
        assert (row.v.text_length, row.v.char_sum) == expected


def test_plain_text_is_measured_in_little_memory():
    """Bytes are added up as they are; only characters outside ASCII are decoded."""
    lines = pa.array(["plain words " * 100 + "é"] * 1000)
    tracemalloc.start()
    measured = utf16_stats_arrow(lines)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert set(measured.field("text_length").to_pylist()) == {1201}
    assert peak < 30 * lines.nbytes


def test_emoji_counts_two_units(spark):
    row = _texts(spark, ["😀😀"]).select(utf16_stats("value").alias("s")).first()
    assert (row.s.text_length, row.s.char_sum) == (4, 224378)


def test_min_length_keeps_spaces_and_wide_characters(spark):
    kept = filter_min_length(_texts(spark, ["abc", "    ", "😀😀", "abcd", "", None, "\t\t\t"]), "value")
    assert sorted(r.value for r in kept.collect()) == sorted(["    ", "😀😀", "abcd"])


def test_hashtags_as_written(spark):
    row = _texts(spark, ["#a #A #a, x#b # #a"]).select(hashtags("value").alias("t")).first()
    assert row.t == ["#a", "#A", "#a,", "#", "#a"]


def test_words_split_on_spaces_only(spark):
    row = _texts(spark, ["  a  b\tc "]).select(words("value").alias("w")).first()
    assert row.w == ["a", "b\tc"]


def test_line_pieces_keep_empty_lines(spark):
    rows = _texts(spark, ["a\r\nb\rc\n", ""]).select("id", line_pieces("value").alias("p")).orderBy("id").collect()
    assert rows[0].p == ["a", "b", "c", ""]
    assert rows[1].p == [""]


def test_sampling_denominator_checked(spark):
    df = _texts(spark, ["x"])
    with pytest.raises(ValueError):
        sample_one_in(df, 0)
    with pytest.raises(ValueError):
        sample_one_in_random(df, 0)
    assert sample_one_in(df, 1).count() == 1


def test_random_sample_size_within_binomial_bounds(spark):
    m, n = 20000, 4
    df = spark.range(m).withColumnRenamed("id", "line_no")
    size = sample_one_in_random(df, n).count()
    assert abs(size - m / n) <= 5 * (m * (n - 1)) ** 0.5 / n


def test_rebalance_gives_requested_partitions(spark):
    df = rebalance(spark.range(1000), 8)
    assert df.rdd.getNumPartitions() == 8
    assert df.count() == 1000


def _posts(spark, rows):
    return spark.createDataFrame(rows, schemas.POSTS)


def _ts(seconds: float) -> dt.datetime:
    return dt.datetime(2026, 3, 14, 9, 0, 0, tzinfo=UTC) + dt.timedelta(seconds=seconds)


def _read_ts(seconds: float) -> dt.datetime:
    """An instant as collected from a UTC session (no zone attached)."""
    return _ts(seconds).replace(tzinfo=None)


def test_geotag_marker_anywhere(spark):
    place_box = {"id": "p", "fullName": None, "countryCode": None, "boundingBoxCoordinates": []}
    place_none = {"id": "p", "fullName": "Town", "countryCode": "PT", "boundingBoxCoordinates": None}
    posts = _posts(
        spark,
        [
            (1, _ts(0), _ts(1), 7, "en", "plain", place_box),
            (2, _ts(0), _ts(1), 7, "en", "plain", place_none),
            (3, _ts(0), _ts(1), 7, "en", "says boundingBoxCoordinates", None),
            (4, _ts(0), _ts(1), 7, None, None, None),
        ],
    )
    kept = sorted(r.post_id for r in drop_geotagged(posts).collect())
    assert kept == [2, 4]
    for row in posts.select("post_id", post_json().alias("j")).collect():
        assert ("boundingBoxCoordinates" in row.j) == (row.post_id in (1, 3))


def test_json_round_trips(spark):
    place = {"id": "p", "fullName": "Täwn", "countryCode": None, "boundingBoxCoordinates": [[{"latitude": 1.5, "longitude": -2.0}]]}
    posts = _posts(spark, [(1, _ts(0.123456), _ts(1), 7, "de", 'line "one"\r\nline\ttwo\\', place), (2, _ts(0), _ts(1), 8, None, "", None)])
    js = posts.select(post_json().alias("j"))
    parsed = js.select(F.from_json("j", schemas.POSTS, {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}).alias("p")).select("p.*")
    assert sorted(parsed.collect()) == sorted(posts.collect())
    second = json.loads(js.collect()[1].j) if json.loads(js.collect()[1].j)["post_id"] == 2 else json.loads(js.collect()[0].j)
    assert "lang" not in second and "place" not in second and second["text"] == ""


def test_exact_median_even_and_odd(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("a", 2.0), ("b", 4.0), ("b", 1.0), ("b", 4.0), ("b", 10.0)], "g string, v double")
    got = {r.g: (r.n, r.min_value, r.median_value, r.max_value) for r in exact_median_stats(df, "g", "v").collect()}
    assert got == {"a": (3, 1.0, 2.0, 3.0), "b": (4, 1.0, 4.0, 10.0)}


def test_running_total_crosses_day_blocks(spark):
    rows = [(_ts(86400 * d + s), n) for d in range(3) for s, n in ((0, 2), (10, 3))]
    df = spark.createDataFrame(rows, "window_start timestamp, n long")
    got = [r.running for r in running_total(df).orderBy("window_start").collect()]
    assert got == [2, 5, 7, 10, 12, 15]


def _feed(spark, payloads):
    rows = [(i + 1, _ts(i), p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, schemas.RAW_FEED)


def test_merge_is_idempotent(spark, scratch):
    from postline.plans.collector import merge_posts_into

    posts = _posts(spark, [(1, _ts(0), _ts(1), 7, "en", "x", None), (1, _ts(0), _ts(5), 7, "en", "x", None), (2, _ts(0), _ts(2), 8, None, None, None)])
    once = sorted(merge_posts_into(spark, f"{scratch}/t", posts).collect())
    twice = sorted(merge_posts_into(spark, f"{scratch}/t", posts).collect())
    assert once == twice
    assert [(r.post_id, r.first_received_at, r.last_received_at) for r in once] == [(1, _read_ts(1), _read_ts(5)), (2, _read_ts(2), _read_ts(2))]
