"""Collector table jobs against their reference SQL on the small tables."""

from __future__ import annotations

import pytest

from postline.plans import collector, collector_sql, origins
from tests.compare import assert_same_rows, duck

CASES = [
    (collector.post_text_job, collector_sql.POST_TEXT_SQL),
    (collector.split_lines_job, collector_sql.SPLIT_LINES_SQL),
    (collector.batch_volume_job, collector_sql.BATCH_VOLUME_SQL),
    (collector.running_volume_job, collector_sql.RUNNING_VOLUME_SQL),
    (collector.collect_quota_job, collector_sql.COLLECT_QUOTA_SQL),
    (collector.drop_geotagged_job, collector_sql.DROP_GEOTAGGED_SQL),
    (collector.track_keywords_job, collector_sql.TRACK_KEYWORDS_SQL),
    (collector.popular_post_lines_job, collector_sql.POPULAR_POST_LINES_SQL),
    (origins.trace_repeated_lines, collector_sql.REPEATED_LINES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, small_dir, job, sql):
    actual = job(spark, small_dir).toPandas()
    expected = duck(sql, small_dir)
    assert_same_rows(actual, expected)


def test_tracked_phrase_volume(spark, small_dir):
    actual = collector.tracked_phrase_volume_job(spark, small_dir).toPandas()
    expected = duck(collector_sql.TRACKED_PHRASE_VOLUME_SQL, small_dir)
    for df in (actual, expected):
        df["terms"] = df["terms"].map(lambda t: "|".join(t))
    assert_same_rows(actual, expected)


def test_merge_posts(spark, small_dir):
    actual = collector.merge_posts_job(spark, small_dir).drop("place").toPandas()
    expected = duck(collector_sql.MERGE_POSTS_SQL, small_dir).drop(columns=["place"])
    assert_same_rows(actual, expected)
