"""Score registry rules, ward analytics and the training metrics."""

import math
import os
from dataclasses import replace
from datetime import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F
from wardline.functions.columns import parse_calc_time, round_half_up, severity_band
from wardline.functions.lstm import pack_from_row
from wardline.operators import analytics, cohort, registry
from wardline.sources.tables import SCHEMAS, SUBSCORE_COLUMNS
from wardline.spec import FeatureSpec, SpecEntry


def log(spark, rows):
    """rows: (write_seq, calc_time, bed_label, encounter_id, score)."""
    full = [r + (None,) * len(SUBSCORE_COLUMNS) for r in rows]
    return spark.createDataFrame(full, SCHEMAS["score_log"])


def test_calc_time_parsing(spark):
    df = spark.createDataFrame([("2025-03-01 10:00:00",), ("2025-03-01T10:00:00",), ("",), ("NaT",), ("2025-02-30 10:00:00",),
                                (None,), ("2025-3-1 10:00:00",)], "s string")
    got = [r.t for r in df.select(parse_calc_time(F.col("s")).alias("t")).collect()]
    assert got == [dt(2025, 3, 1, 10), dt(2025, 3, 1, 10), None, None, None, None, None]


def test_last_write_wins_and_merge_is_idempotent(spark):
    rows = registry.parsed(log(spark, [(1, "2025-03-01 10:00:00", "A", 1, 0.2), (2, "2025-03-01 10:00:00", "A", 1, 0.5),
                                       (3, "2025-03-01T10:00:00", "a", 1, 0.7), (4, "bad", "A", 1, 0.9)]))
    once = registry.upsert_scores(rows)
    got = {(r.bed_label, r.calc_time): r.score for r in once.collect()}
    assert got == {("A", dt(2025, 3, 1, 10)): 0.5, ("a", dt(2025, 3, 1, 10)): 0.7}
    twice = registry.upsert_scores(once.unionByName(rows.where(F.col("write_seq") <= 2).select(*once.columns)))
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_latest_write_wins_even_when_its_score_is_missing(spark):
    reg = registry.registry_ingest(log(spark, [(1, "2025-03-01 10:00:00", "A", 1, 0.2), (2, "2025-03-01 10:00:00", "A", 1, float("nan"))]),
                                   dt(2025, 3, 2))
    assert [r.score for r in reg.collect()] == [None]


def test_retention_keeps_the_cutoff(spark):
    now = dt(2025, 3, 31, 12)
    rows = registry.parsed(log(spark, [(1, "2025-03-01 12:00:00", "A", 1, 0.2), (2, "2025-03-01 11:59:59", "A", 1, 0.2)]))
    assert [r.write_seq for r in registry.expire_scores(rows, now).collect()] == [1]


def test_rounding_half_up(spark):
    df = spark.createDataFrame([(0.03125,), (0.00015,), (0.12344999,), (None,), (float("nan"),)], "x double")
    got = [r.y for r in df.select(round_half_up(F.col("x"), 4).alias("y")).collect()]
    # 0.00015 is stored just below the tie, so half-up on the stored double gives 0.0001
    assert got == [0.0313, 0.0001, 0.1234, None, None]


def test_severity_bands(spark):
    df = spark.createDataFrame([(0.3999,), (0.40,), (0.70,), (None,), (float("nan"),)], "s double")
    assert [r.b for r in df.select(severity_band(F.col("s")).alias("b")).collect()] == ["stable", "watch", "critical", "N/A", "N/A"]


def test_score_delta_sign(spark):
    pts = spark.createDataFrame([("A", dt(2025, 3, 1, 10), 0.40), ("A", dt(2025, 3, 1, 11), 0.55)],
                                "bed_label string, calc_time timestamp, score double")
    new = [r.delta for r in analytics.score_delta(pts).orderBy("calc_time").collect()]
    old = [r.delta for r in analytics.score_delta(pts, legacy_sign=True).orderBy("calc_time").collect()]
    assert new[0] is None and new[1] == pytest.approx(0.15) and old[1] == pytest.approx(-0.15)


def test_recent_points_keep_six(spark):
    reg = spark.createDataFrame([("A", dt(2025, 3, 1, h), 1, 0.1 * h) for h in range(9)],
                                "bed_label string, calc_time timestamp, encounter_id long, score double")
    got = analytics.recent_points(reg).collect()
    assert sorted(r.rank for r in got) == [1, 2, 3, 4, 5, 6] and min(r.calc_time for r in got) == dt(2025, 3, 1, 3)


def test_active_scores_keep_everything_once_when_no_unit_has_patients(spark):
    reg = spark.createDataFrame([(dt(2025, 3, 1), "A", 1, 0.5), (dt(2025, 3, 1), "B", 2, 0.6), (dt(2025, 3, 1), "C", None, 0.1)],
                                "calc_time timestamp, bed_label string, encounter_id long, score double")
    census = spark.createDataFrame([(3, 1)], "unit_id int, encounter_id long")
    units = spark.createDataFrame([(3,), (4,)], "unit_id int")
    # Unit 4 is empty, but unit 3 is not: only its patient counts.
    assert [(r.unit_id, r.bed_label) for r in analytics.active_scores(reg, census, units).collect()] == [(3, "A")]
    everything = analytics.active_scores(reg, census.limit(0), units).collect()
    assert sorted(r.bed_label for r in everything) == ["A", "B", "C"]


def test_bed_inventory_falls_back_once(spark):
    stays = spark.createDataFrame([(3, 7, "A", 1), (4, 1, None, 2)], "unit_id int, bed_id long, bed_label string, stay_id long")
    log = spark.createDataFrame([("A",), ("Z",), ("Z",), (None,)], "bed_label string")
    listed = cohort.bed_inventory(stays, log).collect()
    assert [(r.bed_label, r.source) for r in listed] == [("A", "census")]
    fallback = cohort.bed_inventory(stays.where("unit_id = 4"), log).collect()
    assert sorted((r.bed_label, r.source) for r in fallback) == [("A", "history"), ("Z", "history")]


def test_bed_histories_keep_blanks_microseconds_and_other_beds(spark, tmp_path):
    schema = "write_seq long, calc_time timestamp, bed_label string"
    at = dt(2025, 3, 1, 4).replace(microsecond=123456)
    path = str(tmp_path / "histories")
    registry.write_bed_histories(spark.createDataFrame([(1, at, "  ab/ch_7 "), (2, at, "B")], schema), path)
    registry.write_bed_histories(spark.createDataFrame([(3, at, "B")], schema), path)
    got = registry.read_bed_histories(spark, path, schema + ", file_name string").collect()
    assert sorted((r.write_seq, r.calc_time, r.bed_label) for r in got) == [(1, at, "  ab/ch_7 "), (3, at, "B")]


def test_board_keeps_vacant_and_unscored_beds(spark):
    beds = spark.createDataFrame([(3, "A"), (3, "B"), (3, "C")], "unit_id int, bed_label string")
    census = spark.createDataFrame([(3, "A", 1, dt(2025, 3, 1), 10), (3, "C", 5, dt(2025, 3, 1), 11)],
                                   "unit_id int, bed_label string, encounter_id long, in_ts timestamp, stay_id long")
    reg = spark.createDataFrame([(dt(2025, 3, 1, 5), "A", 1, 0.8), (dt(2025, 3, 1, 6), "A", 1, None), (dt(2025, 3, 1, 7), "A", 9, 0.1)],
                                "calc_time timestamp, bed_label string, encounter_id long, score double")
    got = {r.bed_label: (r.occupied, r.encounter_id, r.score, r.band) for r in analytics.bed_board(beds, census, reg).collect()}
    assert got == {"A": (True, 1, None, "N/A"), "B": (False, None, None, "N/A"), "C": (True, 5, None, "N/A")}


# ---------------------------------------------------------------- training metrics
