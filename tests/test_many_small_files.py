"""Streams over a folder of many small files share them out over few batches."""

from __future__ import annotations

import glob
from datetime import datetime, timedelta, timezone
from functools import partial

import pytest

from postline import schemas
from postline.streaming import analyser, history

START = datetime(2026, 3, 14, 9, tzinfo=timezone.utc)

RUNS = {
    "batch median": analyser.run_batch_median,
    "analyse": partial(analyser.run_analyse, operation="median"),
    "history": history.run_hashtag_history,
    "trends": analyser.run_hashtag_trends,
    "late popular lines": analyser.run_late_popular_lines,
    "late total length": analyser.run_late_total_length,
    "late statistics": analyser.run_late_window_stats,
    "rising hashtags": analyser.run_rising_hashtags,
    "popular lines": analyser.run_popular_lines,
    "report": analyser.run_popular_lines_report,
    "trends of 10 s": partial(analyser.run_hashtag_trends, size=10),
    "statistics": analyser.run_window_stats,
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up dump files of one line each."""
    found = str(tmp_path_factory.mktemp("dump"))
    at = [START + timedelta(seconds=i) for i in range(130)]
    rows = [{"file_name": f"f{i}", "line_no": 1, "arrived_at": t, "file_time": t, "value": "#a line"} for i, t in enumerate(at)]
    spark.sparkContext.parallelize(rows, 130).toDF(schemas.DUMP_LINES).write.mode("append").parquet(found)
    assert len(glob.glob(f"{found}/*.parquet")) == 130
    return found


@pytest.mark.parametrize("name", RUNS)
def test_small_files_share_a_batch(spark, scratch, folder, name):
    RUNS[name](spark, folder, f"{scratch}/sink", f"{scratch}/checkpoint")
    assert len(glob.glob(f"{scratch}/checkpoint/commits/[0-9]*")) <= 2  # the files, and what closes windows after them
