"""The sampling errors against pandas."""

from __future__ import annotations

import hashlib
import os

import pandas as pd
import pytest

from postline.plans import analyser


def test_errors_of_sums_and_lists(spark, small_dir):
    found = {(r.operation, r.denominator): r for r in analyser.sampling_error(spark, small_dir).collect()}
    lines = pd.read_parquet(os.path.join(small_dir, "dump_lines.parquet"))
    lines["size"] = [len(v.encode("utf-16-le")) // 2 for v in lines.value]
    lines = lines[lines["size"] > 3]
    digest = [hashlib.md5(f"42:{f}:{n}".encode()).hexdigest()[:8] for f, n in zip(lines.file_name, lines.line_no)]
    second = lines.arrived_at.astype("datetime64[s, UTC]").astype("int64")
    assert len(found) == 6 * 4
    for n in (2, 4, 8, 16):
        sampled = pd.Series([int(d, 16) % n == 0 for d in digest], index=lines.index)
        full = lines.groupby(second // 10)["size"].sum()
        part = lines[sampled].groupby(second // 10)["size"].sum() * n
        errors = ((part - full).abs() / full).dropna()
        row = found["sum", n]
        assert (row.windows, row.missed) == (len(full), len(full) - len(errors))
        assert row.mean_error == pytest.approx(errors.mean()) and row.max_error == pytest.approx(errors.max())

        def tops(rows):
            both = pd.concat([rows.assign(w=second // 5), rows.assign(w=second // 5 - 1)])
            counts = both.groupby(["w", "value"]).size().reset_index(name="n")
            counts["code"] = counts.value.map(str.encode)
            counts = counts.sort_values(["w", "n", "code"], ascending=[True, False, True])
            return counts.groupby("w").value.apply(lambda v: set(v[:10]))

        full, part = tops(lines), tops(lines[sampled])
        errors = [len(full[w] - part[w]) / len(full[w]) for w in part.index]
        row = found["count", n]
        assert (row.windows, row.missed) == (len(full), len(full) - len(part)) and row.mean_error == pytest.approx(sum(errors) / len(errors))


def test_lines_are_summed_up_once_for_all_samples(spark, small_dir):
    """More denominators make no more scans."""
    lines = analyser.dump_lines(spark, small_dir)
    scans = [analyser.sampling_errors(lines, d)._jdf.queryExecution().optimizedPlan().toString().count("parquet") for d in ((2,), (2, 4, 8, 16))]
    assert scans[0] == scans[1]
