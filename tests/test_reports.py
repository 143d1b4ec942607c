"""The statistics report carries the same numbers as the per-operation jobs."""

from __future__ import annotations

import re

import pytest

from postline.plans import analyser

NUMBER = re.compile(r"-?\d+(?:\.\d+)?(?:E-?\d+)?")


def _numbers(line: str) -> list[float]:
    return [float(x) for x in NUMBER.findall(line)]


def _by_window(df, *cols):
    return {r["window_start"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_stats_report_matches_operations(spark, small_dir):
    report = analyser.stats_report_job(spark, small_dir).toPandas()
    blocks = {
        (op, ws): [line for _, line in sorted(zip(g["line_no"], g["line"]))]
        for (op, ws), g in report.groupby(["operation", "window_start"])
    }

    expected = {
        "average": _by_window(analyser.analyse_avg_char_mean(spark, small_dir), "avg_char_mean", "sum_char_mean", "n"),
        "max": _by_window(analyser.analyse_max_char_sum(spark, small_dir), "max_char_sum"),
        "sum": _by_window(analyser.analyse_total_length(spark, small_dir), "total_length"),
        "stdev": _by_window(analyser.analyse_rms_deviation(spark, small_dir), "rms_deviation", "sum_sq_dev", "n"),
        "mean2": _by_window(analyser.analyse_batch_mean(spark, small_dir), "mean_char_mean"),
        "median": _by_window(
            analyser.analyse_batch_median(spark, small_dir), "n", "min_char_mean", "median_char_mean", "max_char_mean"
        ),
    }
    for op, windows in expected.items():
        got = {ws.to_pydatetime(): lines for (o, ws), lines in blocks.items() if o == op}
        assert set(got) == set(windows), op
        for ws, values in windows.items():
            lines = got[ws]
            if op in ("average", "stdev"):
                assert lines[0] == "Result array size: 1"
                assert _numbers(lines[1])[0] == pytest.approx(values[0], abs=1e-6)
                pair = _numbers(lines[2])
                assert pair[0] == pytest.approx(values[1], rel=1e-12) and pair[1] == values[2]
            elif op in ("max", "sum"):
                assert lines[0] == "Result array size: 1"
                assert _numbers(lines[1]) == [values[0]] and lines[2] == str(values[0])
            elif op == "mean2":
                assert len(lines) == 1 and _numbers(lines[0])[-1] == pytest.approx(values[0], rel=1e-12)
            else:
                assert lines[0] == f"Result array size: {values[0]}"
                assert _numbers(lines[1]) == pytest.approx(list(values[1:]), abs=1e-6)


def test_a_busy_hour_is_not_shuffled_to_one_task(spark, small_dir):
    from pyspark.sql import functions as F

    from postline.plans.compaction import dealt_to_files
    from postline.sources.tables import read_table

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables too large to broadcast
    try:
        dealt = dealt_to_files(read_table(spark, small_dir, "dump_lines").withColumn("hour", F.hour("arrived_at")))
        plan = dealt._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
