"""Feed parsing, archives, keyword matching and merges on small made-up rows."""

from __future__ import annotations

import datetime as dt
import glob
import os
import statistics

import pytest
from pyspark.sql import functions as F

from postline.functions.posts import POST_COLUMNS
from postline.operators.windows import counted_median_stats
from postline.plans import analyser, collector
from postline.sinks import tables
from postline.sinks.batches import read_batches, write_batch
from postline.sinks.tables import merge_by_key, read_latest
from postline.sources.tables import read_table

NOW = dt.datetime(2026, 3, 14, 9, tzinfo=dt.timezone.utc)
STATUS = '{"id": %d, "createdAt": "2026-03-14T09:00:01.000Z", "text": "made up", "user": {"id": 1}}'


def feed_rows(spark, payloads):
    rows = [(i, NOW, p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "feed_offset long, received_at timestamp, payload string")


def fail_once(monkeypatch, module, name):
    """Make a step fail at its first call, after it has done its work."""
    real, calls = getattr(module, name), []

    def step(*args, **kwargs):
        calls.append(1)
        result = real(*args, **kwargs)
        if len(calls) == 1:
            raise OSError("made up: the job is cut short here")
        return result

    monkeypatch.setattr(module, name, step)


@pytest.mark.parametrize("cut", ["write_text_dump", "read_dump"])
def test_a_dump_cut_short_and_repeated_holds_each_text_once(spark, scratch, monkeypatch, cut):
    texts = spark.createDataFrame([("one\ntwo",), (None,), ("",), ("three",)], "text string").repartition(3)
    fail_once(monkeypatch, collector, cut)
    with pytest.raises(OSError):
        collector.dump(spark, texts, f"{scratch}/dump", "monday")
    for batch in ("monday", "monday", "tuesday"):
        lines = [r.value for r in collector.dump(spark, texts, f"{scratch}/dump", batch).collect()]
    assert sorted(lines) == sorted(["one", "two", "", "three"] * 2)


def test_half_a_batch_is_never_read(spark, scratch):
    """A job that dies while it writes leaves a hidden folder, which readers pass over and the next attempt doesn't need."""
    rows = spark.createDataFrame([(1,), (2,)], "x long")
    broken = rows.select(F.when(F.col("x") == 2, F.raise_error(F.lit("made up"))).otherwise(F.col("x")).cast("long").alias("x"))
    with pytest.raises(Exception, match="made up"):
        write_batch(broken.repartition(2), f"{scratch}/folder", 0)
    assert read_batches(spark, f"{scratch}/folder", "x long").count() == 0
    assert write_batch(rows, f"{scratch}/folder", 0) and not write_batch(rows, f"{scratch}/folder", 0)
    assert read_batches(spark, f"{scratch}/folder", "x long").count() == 2
    assert read_batches(spark, f"{scratch}/folder", "x long", batch=7).count() == 0


def test_an_archive_repeated_under_its_name_adds_nothing(spark, small_dir, scratch):
    posts = read_table(spark, small_dir, "posts").select(*POST_COLUMNS)
    once = collector.archive(spark, posts, f"{scratch}/archive", "posts").count()
    assert once == posts.count() == collector.archive(spark, posts, f"{scratch}/archive", "posts").count()


def test_median_from_counts_equals_the_median_of_all_values(spark):
    rows = [(g, float(v % 7), 1 + v % 4) for g, size in ((1, 1), (2, 2), (3, 25), (4, 40)) for v in range(size)]
    counts = spark.createDataFrame(rows, "g int, v double, n long").groupBy("g", "v").agg(F.sum("n").alias("n"))
    found = {r.g: r for r in counted_median_stats(counts, "g", "v").collect()}
    for group in (1, 2, 3, 4):
        values = [v for g, v, n in rows if g == group for _ in range(n)]
        got = found[group]
        assert (got.n, got.min_value, got.max_value) == (len(values), min(values), max(values))
        assert got.median_value == statistics.median(values)
        assert got.mean_value == pytest.approx(statistics.fmean(values))


def test_interrupted_merge_runs_again(spark, scratch, monkeypatch):
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "key long, value string")
    once = lambda df: df.dropDuplicates(["key"])
    merge_by_key(spark, f"{scratch}/table", rows, once, "key")
    more = spark.createDataFrame([(3, "c")], "key long, value string")
    with monkeypatch.context() as patch:
        fail_once(patch, tables, "write_batch")  # the rows are written, the manifest isn't
        with pytest.raises(OSError):
            merge_by_key(spark, f"{scratch}/table", more, once, "key")
    assert read_latest(spark, f"{scratch}/table").count() == 2
    for _ in range(2):
        assert merge_by_key(spark, f"{scratch}/table", more, once, "key").count() == 3
    assert read_latest(spark, f"{scratch}/elsewhere") is None


def test_merge_rewrites_only_touched_parts(spark, scratch):
    columns = "key long, value array<struct<x: int>>"
    table = lambda keys: spark.createDataFrame([(k, [(k,)]) for k in keys], columns)
    once = lambda df: df.dropDuplicates(["key"])
    merge_by_key(spark, f"{scratch}/table", table(range(500)), once, "key", parts=8)
    assert len(glob.glob(f"{scratch}/table/rows/batch=1/part_no=*")) == 8
    gone = spark.createDataFrame([(7,)], "key long")
    found = merge_by_key(spark, f"{scratch}/table", table([1000]), once, "key", removed=gone)
    assert {r.key for r in found.collect()} == set(range(500)) - {7} | {1000}
    assert len(glob.glob(f"{scratch}/table/rows/batch=2/part_no=*")) <= 2
    empty = merge_by_key(spark, f"{scratch}/empty", table([]), once, "key")
    assert empty.count() == 0 and read_latest(spark, f"{scratch}/empty").dtypes == table([]).dtypes


def test_building_an_analysis_runs_no_job(spark, small_dir):
    lines = analyser.dump_lines(spark, small_dir)
    spark.sparkContext.setJobGroup("building", "")
    for operation in analyser.OPERATIONS:
        analyser.analyse(lines, operation, 2, 8)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("building")
