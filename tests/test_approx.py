"""Approximate summaries checked against exact brute-force answers on the
small tables."""

from __future__ import annotations

import math

import pytest

from postline.operators.windows import sliding_key_counts
from postline.plans import analyser


@pytest.mark.parametrize("key", ["key", "tag"])
def test_heaviest_keys_within_bounds(spark, small_dir, key):
    if key == "key":
        exact = analyser.window_key_counts(spark, small_dir).toPandas()
        approx = analyser.approx_popular_lines(spark, small_dir).toPandas()
    else:
        tags = analyser.tag_occurrences(analyser.dump_lines(spark, small_dir))
        exact = sliding_key_counts(tags, "ts", "tag", 60, 5, key_name="tag").toPandas()
        approx = analyser.approx_top_hashtags_60s(spark, small_dir).toPandas()
    for start, group in exact.groupby("window_start"):
        total = group["n"].sum()
        truth = dict(zip(group[key], group["n"]))
        got = approx[approx["window_start"] == start]
        assert len(got) <= 10
        for found, est in zip(got[key], got["n_estimate"]):
            assert abs(est - truth[found]) <= 0.01 * total
        counts = sorted(truth.values(), reverse=True)
        c10 = counts[9] if len(counts) >= 10 else 0
        must = {k for k, n in truth.items() if n > c10 + 0.02 * total}
        assert must <= set(got[key])


def test_approx_distinct_within_five_percent(spark, small_dir):
    exact = analyser.window_distinct_keys(spark, small_dir).toPandas().set_index("window_start")
    approx = analyser.approx_distinct_lines(spark, small_dir).toPandas().set_index("window_start")
    assert set(exact.index) == set(approx.index)
    for start, row in approx.iterrows():
        truth = exact.loc[start, "distinct_keys"]
        assert row["n_lines"] == exact.loc[start, "n_lines"]
        assert abs(row["distinct_estimate"] - truth) <= 0.05 * truth
        assert row["distinct_estimate"] <= row["n_lines"]


def test_approx_median_within_rank_bounds(spark, small_dir):
    values = analyser.sort_batch_values(spark, small_dir).toPandas()
    approx = analyser.approx_batch_median(spark, small_dir).toPandas()
    for _, row in approx.iterrows():
        v = sorted(values[values["window_start"] == row["window_start"]]["char_mean"])
        n = len(v)
        assert row["n"] == n
        lo = v[max(1, math.floor(0.49 * n)) - 1]
        hi = v[min(n, math.ceil(0.51 * n) + 1) - 1]
        assert lo - 1e-9 <= row["approx_median"] <= hi + 1e-9
