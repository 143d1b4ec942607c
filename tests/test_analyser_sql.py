"""Analyser and row jobs against their reference SQL on the small tables."""

from __future__ import annotations

import pytest

from postline.plans import analyser, analyser_sql, compaction, origins, rows
from tests.compare import assert_same_rows, duck

CASES = [
    (analyser.analyse_popular_lines, analyser_sql.POPULAR_LINES_SQL),
    (analyser.window_key_counts, analyser_sql.WINDOW_KEY_COUNTS_SQL),
    (analyser.window_distinct_keys, analyser_sql.WINDOW_DISTINCT_KEYS_SQL),
    (analyser.analyse_avg_char_mean, analyser_sql.AVG_CHAR_MEAN_SQL),
    (analyser.analyse_max_char_sum, analyser_sql.MAX_CHAR_SUM_SQL),
    (analyser.analyse_total_length, analyser_sql.TOTAL_LENGTH_SQL),
    (analyser.analyse_rms_deviation, analyser_sql.RMS_DEVIATION_SQL),
    (analyser.window_char_mean_stddev, analyser_sql.CHAR_MEAN_STDDEV_SQL),
    (analyser.analyse_batch_mean, analyser_sql.BATCH_MEAN_SQL),
    (analyser.analyse_batch_median, analyser_sql.BATCH_MEDIAN_SQL),
    (analyser.trending_hashtags_60s, analyser_sql.TRENDING_HASHTAGS_60S_SQL),
    (analyser.trending_hashtags_10s, analyser_sql.TRENDING_HASHTAGS_10S_SQL),
    (analyser.hashtag_totals, analyser_sql.HASHTAG_TOTALS_SQL),
    (analyser.popular_words, analyser_sql.POPULAR_WORDS_SQL),
    (rows.filter_min_length_job, analyser_sql.FILTER_MIN_LENGTH_SQL),
    (rows.sample_one_in_job, analyser_sql.SAMPLE_ONE_IN_SQL),
    (rows.text_features_job, analyser_sql.TEXT_FEATURES_SQL),
    (rows.split_words_job, analyser_sql.SPLIT_WORDS_SQL),
    (rows.extract_hashtags_job, analyser_sql.EXTRACT_HASHTAGS_SQL),
    (analyser.analyse_sampled_popular_lines, analyser_sql.SAMPLED_POPULAR_LINES_SQL),
    (analyser.analyse_dispatch, analyser_sql.POPULAR_LINES_SQL),
    (analyser.rank_lines_by_count, analyser_sql.RANK_BY_COUNT_SQL),
    (analyser.popular_lines_report_job, analyser_sql.POPULAR_LINES_REPORT_SQL),
    (analyser.hashtag_report_60s, analyser_sql.HASHTAG_REPORT_60S_SQL),
    (analyser.late_lines, analyser_sql.LATE_LINES_SQL),
    (compaction.compact_dump, analyser_sql.COMPACTED_DUMP_SQL),
    (origins.related_hashtags, analyser_sql.RELATED_HASHTAGS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, small_dir, job, sql):
    actual = job(spark, small_dir).toPandas()
    expected = duck(sql, small_dir)
    assert_same_rows(actual, expected)
