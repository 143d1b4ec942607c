"""Windows by arrival need no state store: sums per pane wait for the batches that complete them."""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from postline import schemas
from postline.operators.windows import counted_median_stats
from postline.plans.analyser import count_late, kept_per_file, watermarks_met
from postline.streaming import analyser
from postline.streaming.runner import Completed, run_in_order

START = datetime(2026, 3, 14, 9, tzinfo=timezone.utc)


def _land(spark, folder: str, name: str, seconds: list[int]) -> None:
    """A made-up dump file with a line for each of ``seconds``."""
    at = [START + timedelta(seconds=s) for s in seconds]
    rows = [(name, i, t, t, f"#tag line {i % 2}") for i, t in enumerate(at)]
    spark.createDataFrame(rows, schemas.DUMP_LINES).coalesce(1).write.mode("append").parquet(folder)


RUNS = {
    "popular lines": (analyser.run_popular_lines, {-5: 2, 0: 5, 5: 3}),
    "statistics": (analyser.run_window_stats, {0: 5}),
    "median": (analyser.run_batch_median, {0: 2, 5: 3}),
}


@pytest.mark.parametrize("name", RUNS)
def test_a_window_filled_by_two_runs_is_written_once_and_whole(spark, scratch, name):
    run, expected = RUNS[name]
    folder = f"{scratch}/landing"
    for file, seconds in (("a", [1, 2, 6]), ("b", [7, 8, 40])):
        _land(spark, folder, file, seconds)
        found = run(spark, folder, f"{scratch}/sink", f"{scratch}/checkpoint").result
    counts = found.groupBy("window_start").agg(F.sum("n").alias("n")).collect()
    assert {int((r.window_start.astimezone(timezone.utc) - START).total_seconds()): r.n for r in counts} == expected
    assert not os.path.exists(f"{scratch}/checkpoint/state")


def test_counts_are_made_once_and_in_few_partitions(spark, scratch):
    """Also in a run that goes on from waiting counts."""
    seen, partitions = spark.sparkContext.accumulator(0), []

    @F.udf("string")
    def look(value):
        seen.add(1)
        return value

    def count(lines):
        return lines.groupBy(F.date_trunc("minute", "arrived_at").alias("bucket")).agg(F.max(look("value")).alias("value"))

    def complete(done: Completed, number: int) -> int:
        partitions.append(done.rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        done.rows.count()
        return 0

    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    try:
        for file, seconds in (("a", [1, 2, 70]), ("b", [80, 90, 130])):
            _land(spark, f"{scratch}/landing", file, seconds)
            lines = analyser.dump_stream(spark, f"{scratch}/landing")
            run_in_order(spark, lines, "arrived_at", 60, count, complete, f"{scratch}/work", f"{scratch}/checkpoint", counted=True)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert seen.value == 6
    assert set(partitions) == {str(2 * spark.sparkContext.defaultParallelism)} and len(partitions) == 2


def test_late_lines_follow_from_counts_per_file(spark):
    at = lambda second: START + timedelta(seconds=second)
    # Made-up files as (name, arrival, times of its lines); the second one's first three lines come after their windows closed.
    files = [("a", 0, [0, 30]), ("b", 1, [1, 9, 12, 31]), ("c", 2, [60])]
    rows = [(name, i, at(arrived), at(s), "a line") for name, arrived, seconds in files for i, s in enumerate(seconds)]
    counts = kept_per_file(spark.createDataFrame(rows, schemas.DUMP_LINES))
    found = count_late(counts, watermarks_met(counts)).orderBy("file_name").collect()
    assert [(r.file_name, r.n_kept, r.n_late) for r in found] == [("a", 2, 0), ("b", 4, 3), ("c", 1, 0)]
    assert [r.watermark and r.watermark.astimezone(timezone.utc) for r in found] == [None, at(20), at(21)]


def test_medians_of_counted_values(spark):
    rows = spark.range(5000).select((F.col("id") % 50).alias("g"), (F.floor(F.col("id") / 50) / 7).alias("v"), F.lit(3).alias("n"))
    got = counted_median_stats(rows.repartition(5), "g", "v").collect()
    assert len(got) == 50
    assert {(r.n, r.min_value, round(r.median_value, 9), r.max_value) for r in got} == {(300, 0.0, round(49.5 / 7, 9), 99 / 7)}
