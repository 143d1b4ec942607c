"""The lasting hashtag history on small made-up dump files."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from postline import schemas
from postline.sinks.tables import merge_by_key, read_latest
from postline.streaming import history

START = datetime(2026, 3, 14, 9, tzinfo=timezone.utc)


def _land(spark, folder, name, arrived, written, values):
    at = lambda seconds: START + timedelta(seconds=seconds)
    rows = [{"file_name": name, "line_no": i + 1, "arrived_at": at(arrived), "file_time": at(written), "value": v} for i, v in enumerate(values)]
    spark.createDataFrame(rows, schemas.DUMP_LINES).coalesce(1).write.mode("append").parquet(folder)


def _rows(table):
    return sorted((r.minute_start.minute, r.tag, r.n, r.last_arrived_at.second) for r in table.collect())


def test_late_files_correct_minutes_after_a_restart(spark, scratch):
    run = lambda: history.run_hashtag_history(spark, f"{scratch}/dump", f"{scratch}/history", f"{scratch}/checkpoint")
    _land(spark, f"{scratch}/dump", "a", 1, 0, ["#x #x y", "# #X", ""])
    _land(spark, f"{scratch}/dump", "b", 62, 61, ["#x"])
    first = [(0, "#", 1, 1), (0, "#X", 1, 1), (0, "#x", 2, 1), (1, "#x", 1, 2)]
    assert _rows(run()) == first
    assert _rows(run()) == first
    _land(spark, f"{scratch}/dump", "late", 3605, 30, ["#x", None, "no tag"])
    assert _rows(run()) == [(0, "#", 1, 1), (0, "#X", 1, 1), (0, "#x", 3, 5), (1, "#x", 1, 2)]


def test_a_replayed_batch_counts_once(spark, scratch):
    columns = "hour timestamp, minute_start timestamp, tag string, n long, last_arrived_at timestamp, batch long"
    batch = lambda number, n: spark.createDataFrame([(START, START, "#x", n, START, number)], columns)
    for number, n in ((0, 5), (1, 2), (1, 2), (2, 4)):
        merge_by_key(spark, f"{scratch}/table", batch(number, n), history.add_up, "hour")
    assert [r.n for r in read_latest(spark, f"{scratch}/table").collect()] == [11]
