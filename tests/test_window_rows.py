"""Hourly rows of windows are handled a few at a time, where they stand."""

import os
import re
from datetime import datetime as dt

import pyarrow as pa

from tests.test_plans import physical
from wardline import jobs
from wardline.functions.window_rows import densify, fill_gaps, per_request
from wardline.operators.history import layout_tasks


def test_requests_may_go_on_in_the_next_batch():
    rows = [(e, dt(2025, 3, 1), k, h, v) for e, k, h, v in [(1, 0, -30, 4.0), (1, 1, -29, 4.0), (1, 0, 0, 6.0), (2, 0, -1, None), (2, 0, 0, 7.0), (3, 0, -2, 8.0)]]
    batch = pa.record_batch([pa.array(c) for c in zip(*rows)], names=["encounter_id", "ref_ts", "hour_offset", "rel_hour", "x"])

    def filled(size):
        grid = per_request(iter([batch.slice(i, size) for i in range(0, 6, size)]), lambda b: densify(b, ["x"], 24, False))
        return pa.Table.from_batches(per_request(grid, lambda b: fill_gaps(b, {"x": ("ffill", 1.0)}, True))).to_pylist()

    assert filled(1) == filled(4) == filled(6)
    counts = [sum((r["encounter_id"], r["hour_offset"]) == w for r in filled(1)) for w in [(1, 0), (1, 1), (2, 0), (3, 0)]]
    assert counts == [31, 30, 24, 24]


def test_histories_are_spread_by_what_is_laid_out(spark, data_root):
    """A long history asked for 3,000 times is small while it is stored, but not once it is laid out."""
    requests = spark.range(3000).selectExpr("id AS encounter_id", "timestamp '2025-03-01' AS in_ts", "timestamp '2025-03-01' + interval 1000 hours AS ref_ts")
    assert layout_tasks(requests) == 30
    w = jobs._Windows(spark, os.path.join(data_root, "sf0.001"), full_grid=True)
    assert "REPARTITION_BY_NUM" in physical(w.build.anchored)
