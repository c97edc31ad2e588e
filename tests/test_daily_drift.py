"""Daily figures of two models over made-up scores."""

import math
import re
import statistics
from datetime import date, datetime

import pytest

from tests.test_plans import physical
from wardline.operators.analytics import daily_drift


def test_failed_windows_count_but_do_not_move_the_figures(spark):
    one, two = datetime(2025, 3, 1, 5), datetime(2025, 3, 2)
    rows = [(one, 0.1, 0.5), (one, 0.3, None), (one, math.nan, 0.5), (two, None, 0.2)]
    scores = spark.createDataFrame(rows, "calc_time timestamp, score double, sys_hepatic double")
    found = {(r.label, r.day): r for r in daily_drift(scores, {"global": "score", "hepatic": "sys_hepatic"}).collect()}
    assert len(found) == 4
    first = found["global", date(2025, 3, 1)]
    assert (first.n_windows, first.n_failed, first.min_p, first.max_p) == (3, 1, 0.1, 0.3)
    assert [first.failed_share, first.mean_p, first.sd_p, first.p10, first.median_p, first.p90] == pytest.approx([1 / 3, 0.2, 0.1, 0.12, 0.2, 0.28])
    assert found["hepatic", date(2025, 3, 1)].sd_p == 0
    failed = found["global", date(2025, 3, 2)]
    assert (failed.n_failed, failed.failed_share, failed.mean_p, failed.median_p) == (1, 1.0, None, None)


def test_windows_are_counted_per_probability_before_they_meet(spark):
    values = [0.1] * 3 + [0.4] * 5 + [0.9]
    scores = spark.createDataFrame([(datetime(2025, 3, 1), x) for x in values], "calc_time timestamp, score double")
    found = daily_drift(scores, {"global": "score"})
    assert re.search(r"Exchange hashpartitioning\(label#\d+, day#\d+, p", physical(found))
    row = found.first()
    assert [row.mean_p, row.sd_p, row.p10, row.median_p, row.p90] == pytest.approx([sum(values) / 9, statistics.pstdev(values), 0.1, 0.4, 0.5])
