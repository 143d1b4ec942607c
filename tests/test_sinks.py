"""Dumps, archives and the JSON form checked against the input tables."""

from __future__ import annotations

import collections
import os
import re

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from postline import schemas
from postline.functions.posts import JSON_TIMESTAMP_FORMAT
from postline.plans import collector
from postline.sources.tables import read_table


def _local(path: str) -> str:
    return path[len("file:") :] if path.startswith("file:") else path


def test_json_round_trips_every_post(spark, small_dir):
    js = collector.posts_to_json_job(spark, small_dir)
    back = js.select(F.from_json("json", schemas.POSTS, {"timestampFormat": JSON_TIMESTAMP_FORMAT}).alias("p")).select("p.*")
    posts = read_table(spark, small_dir, "posts").select(*schemas.POSTS.fieldNames())
    assert back.exceptAll(posts).count() == 0
    assert posts.exceptAll(back).count() == 0


def test_text_dump_reads_back_as_lines(spark, small_dir):
    texts = [r["text"] for r in pq.read_table(os.path.join(small_dir, "posts.parquet")).to_pylist() if r["text"] is not None]
    expected = collections.Counter(piece for t in texts for piece in re.split(r"\r\n|\r|\n", t + "\n")[:-1])
    got = collections.Counter(r.value for r in collector.write_text_dump_job(spark, small_dir).collect())
    assert got == expected
