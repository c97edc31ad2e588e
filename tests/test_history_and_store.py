"""Hourly stay history against plain arithmetic, where inputs come from, and the lasting score store.

All readings and scores are made up for the tests.
"""

import os
from datetime import datetime as dt
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardline import jobs
from wardline.functions.gap_fill import DEFAULT, FILLED, MEASURED, Earlier, FillRules, fill
from wardline.operators import analytics, history
from wardline.operators.extract import TimestampPlan
from wardline.spec import FeatureSpec, SpecEntry

IN = dt(2025, 3, 1, 10, 20)
N = np.nan


def test_origin_of_filled_values():
    methods = ("interpolate_ffill_bfill", "interpolate_limit", "ffill", "ffill_zero", "ffill_bfill", "fillna_zero", "fillna_zero")
    rules = FillRules(methods, (9.0,) * 7, (False,) * 6 + (True,))
    column = np.array([N, 5, N, N, 11])
    earlier = Earlier(np.full((1, 7), -np.inf), np.full((1, 7), N), np.zeros((1, 7), bool))
    earlier.hour[0, 2], earlier.value[0, 2], earlier.measured[0, 2] = -40, 3.0, True
    values, origin = fill(np.repeat(column[None, :, None], 7, axis=2), np.ones((1, 5), bool), earlier, rules)
    assert values[0].T.tolist() == [[5, 5, 7, 9, 11], [5, 5, 7, 9, 11], [3, 5, 5, 5, 11], [0, 5, 5, 5, 11], [5, 5, 5, 5, 11], [0, 5, 0, 0, 11], [0, 5, 0, 0, 11]]
    m, f, d = MEASURED, FILLED, DEFAULT
    assert origin[0].T.tolist() == [[f, m, f, f, m]] * 3 + [[d, m, f, f, m], [f, m, f, f, m], [d, m, d, d, m], [d, m, d, d, m]]


def one_value_spec():
    return FeatureSpec("t", [SpecEntry(1, "X", ("x",), "assessments", "standard", codes=("a",), imputation_method="interpolate_ffill_bfill", default_value=1.0)])


def windows_of(spark, readings, requests, offsets=(0,)):
    plan = TimestampPlan()
    plan.post.append(("x", F.col("v")))
    stamps = spark.createDataFrame([(1, ts, v) for ts, v in readings], "encounter_id long, chart_ts timestamp, v double").withColumn("clock_hour", F.date_trunc("hour", "chart_ts"))
    asked = spark.createDataFrame([(1, t, IN) for t in requests], "encounter_id long, ref_ts timestamp, in_ts timestamp")
    nobody = spark.createDataFrame([], "encounter_id long, first_in_ts timestamp, age double")
    rest = (stamps, plan, asked, nobody, one_value_spec())
    rows = history.window_matrices(history.stay_hours(*rest), history.request_hours(*rest), asked, one_value_spec(), offsets)
    return {(r.ref_ts, r.hour_offset): r for r in rows.collect()}


def plain_window(readings, t, offset):
    """The last 24 hours as one reads them in the rules: hourly medians, straight lines between them, the nearest value outside."""
    hours: dict[int, list[float]] = {}
    for ts, v in readings:
        if ts <= t:
            hours.setdefault((ts - IN) // timedelta(hours=1), []).append(v)
    if not hours or min(hours) > max(hours) - offset:
        return None
    anchor = max(hours) - offset
    known = sorted(h for h in hours if h <= anchor)
    return np.interp(range(anchor - 23, anchor + 1), known, [np.median(hours[h]) for h in known]).tolist()


def test_windows_equal_plain_arithmetic(spark):
    rng = np.random.default_rng(4)
    minutes = sorted({int(m) for m in rng.integers(-200, 6000, 90) if not 1500 < m < 3600})  # more than a day without readings
    readings = [(IN + timedelta(minutes=m), float(rng.integers(0, 100))) for m in minutes]
    requests = [IN + timedelta(minutes=int(m)) for m in [*rng.integers(-150, 6100, 40), 0, 40, 100, 3500]]
    got = windows_of(spark, readings, requests, (0, 3, 5))
    for t in requests:
        for k in (0, 3, 5):
            want, row = plain_window(readings, t, k), got.get((t, k))
            assert (row is None) == (want is None)
            if row:
                assert row.x == pytest.approx(want)
                assert row.n_observed == sum(ts <= t for ts, _ in readings) and row.last_observed_ts == max(ts for ts, _ in readings if ts <= t)


def test_later_readings_change_nothing(spark):
    t = dt(2025, 3, 2, 8, 40)
    early = [(dt(2025, 3, 2, 8, 25), 4.0), (dt(2025, 3, 1, 12), 2.0)]
    late = [(dt(2025, 3, 2, 8, 50), 90.0), (dt(2025, 3, 2, 9), 80.0)]
    other = dt(2025, 3, 3)
    assert windows_of(spark, early, [t, other])[t, 0] == windows_of(spark, early + late, [t, other])[t, 0]


def test_provenance_adds_up_to_the_backfill(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    start, end = jobs.charted_period(jobs._tables(spark, folder))
    rows = jobs.input_provenance(spark, folder).collect()
    windows = {(r.unit_id, r.day): r["count"] for r in jobs.score_backfill(spark, folder, start, end).groupBy("unit_id", F.to_date("calc_time").alias("day")).count().collect()}
    assert len(rows) == 19 * len(windows) and {(r.unit_id, r.day) for r in rows} == set(windows)
    for r in rows:
        assert r.n_cells == 24 * windows[r.unit_id, r.day] == r.n_measured + r.n_filled + r.n_default
        assert min(r.n_measured, r.n_filled, r.n_default) >= 0


# ---------------------------------------------------------------- score store

ENTRY = "store string, ref_ts timestamp, request_id long, resets boolean, calc_time timestamp, bed_label string, encounter_id long, score double"


def scores(rows):
    return sorted((r.bed_label, r.calc_time.day, r.encounter_id, r.score) for r in rows.collect())


def test_sweeps_of_two_runs_stay_in_the_registry(spark, data_root, tmp_path):
    folder, store = os.path.join(data_root, "sf0.001"), str(tmp_path / "scores")
    t = jobs.reference_time(jobs._tables(spark, folder))
    found = []
    for at in (t - timedelta(hours=3), t):
        found += [(r.bed_label, r.calc_time, r.score) for r in jobs.ward_sweep(spark, folder, t=at, store=store).collect()]
    kept = jobs.score_store(spark, folder, store).registry().collect()
    assert sorted((r.bed_label, r.calc_time, r.score) for r in kept) == sorted(found) and found


def test_a_repeated_part_of_a_backfill_leaves_the_other_hours_alone(spark, data_root, tmp_path):
    data = os.path.join(data_root, "sf0.001")
    t = jobs.reference_time(jobs._tables(spark, data)).replace(minute=0, second=0, microsecond=0)
    whole = jobs.score_backfill(spark, data, t - timedelta(hours=12), t, folder=str(tmp_path))
    before = sorted(whole.collect(), key=str)
    part = jobs.score_backfill(spark, data, t - timedelta(hours=6), t - timedelta(hours=3), folder=str(tmp_path)).collect()
    after = spark.read.parquet(str(tmp_path / "backfill")).select(whole.columns).collect()
    assert sorted(after, key=str) == before and 0 < len(part) < len(before)


def test_an_empty_unit_has_the_same_figures_alone_and_with_others(spark):
    registry = spark.createDataFrame([("A", dt(2025, 3, 2), 1, 0.9), ("B", dt(2025, 3, 2), 2, 0.5), ("C", dt(2025, 3, 2), None, 0.1)], "bed_label string, calc_time timestamp, encounter_id long, score double")
    census = spark.createDataFrame([(10, 1)], "unit_id int, encounter_id long")
    units = spark.createDataFrame([(10,), (11,), (12,)], "unit_id int")

    def figures(census, units):
        latest = analytics.unit_latest(registry, census)
        bands, stats = analytics.ward_band_counts(census, latest, units), analytics.cohort_score_stats(census, latest, units)
        return {tuple(r) for r in bands.join(stats.select("unit_id", "n"), "unit_id").collect()}

    assert figures(census, units) == {(10, 1, 1, 0, 0, 1), (11, 0, 1, 1, 1, 3), (12, 0, 1, 1, 1, 3)}
    assert figures(census.where("unit_id = 11"), units.where("unit_id = 11")) == {(11, 0, 1, 1, 1, 3)}
