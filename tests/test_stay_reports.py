"""Stay summaries, score contributions and spec comparisons.  All readings are made up for the tests."""

import os
from datetime import datetime as dt

import numpy as np
import pytest

from tests.test_windows_and_scoring import random_pack
from wardline import jobs
from wardline.functions.lstm import forward
from wardline.operators import analytics, scoring
from wardline.spec import FeatureSpec, SpecEntry

OBS = ("source string, row_id long, encounter_id long, chart_ts timestamp, attribute_id long, intervention_id long, "
       "prop_name string, value_number double, value_string string")


def at(hour, minute=0, day=2):
    return dt(2025, 3, day, hour, minute)


def test_stay_summary_turns_chartings_into_hours(spark):
    codes = spark.createDataFrame([(1, 1, "Unit.VentMode", ""), (2, 2, "Dose", "Nora.Dose"), (3, 3, "Dialysis.flow", "")], "intervention_id long, attribute_id long, prop_name string, label string")
    spec = FeatureSpec("t", [
        SpecEntry(1, "NAD", ("nad_dose_poids",), "medications", "standard", codes=("Nora.Dose",)),
        SpecEntry(2, "D", ("abs_dialyse", "dialyse_hdi", "dialyse_cvvhf"), "assessments", "dialyse", codes=("Dialysis.flow",)),
    ])

    def vent(ts, mode):
        return ("assessments", 1, 7, ts, 1, 1, None, None, mode)

    def dose(ts, value):
        return ("medications", 2, 7, ts, 2, 2, "Dose", value, None)

    rows = [
        vent(at(8), "VC"), vent(at(8), "VC"), vent(at(9, 30), "VS-AI"), vent(at(9, 30), "VC"),  # any qualifying row at a time counts
        vent(at(10), "VS"), vent(at(11), "VC"),  # the last one holds for four hours
        vent(at(7), "VC"), vent(at(20), "VC"),  # before the stay, and at its end
        dose(at(8), 0.1), dose(at(9), 0.0), dose(at(9), None), dose(at(18), 0.2),  # until the end of the stay
        ("assessments", 3, 7, at(9), 3, 3, None, 5.0, None), ("assessments", 3, 7, at(10), 3, 3, None, 5.0, None), ("assessments", 3, 7, at(11), 3, 3, None, 0.0, None),
    ]
    stays = spark.createDataFrame(
        [(1, 7, 10, 5, at(7, 30), at(20)), (2, 7, 10, 1, at(7, 30), None), (3, 8, 10, 5, at(12), None), (4, 9, 10, 5, at(23), None)],
        "stay_id long, encounter_id long, unit_id int, bed_id long, in_ts timestamp, out_ts timestamp")
    scores = spark.createDataFrame([(7, at(9), 0.4), (7, at(10), float("nan")), (7, at(20), 0.9), (7, at(11), 0.6)], "encounter_id long, calc_time timestamp, score double")
    got = {r.stay_id: tuple(r)[3:] for r in analytics.stay_summary(stays, spark.createDataFrame(rows, OBS), codes, spec, scores, at(22)).collect()}
    assert got == {1: (12.5, 2.0 + 4.0, 1.0 + 2.0, 1, 0.6), 3: (10.0, 0.0, 0.0, 0, None)}


def test_changed_logits_match_the_network(spark):
    pack = random_pack()
    x = np.random.default_rng(1).normal(size=(24, 4))
    mats = spark.createDataFrame([(1, at(3), x.ravel().tolist()), (2, at(3), [float("nan")] * 96)], "encounter_id long, ref_ts timestamp, x array<double>")
    rows = scoring.changed_logits(mats, ["c0", "other", "c1", "c2"], pack, {"c0": 1.0, "c1": 2.0, "c2": 3.0}).collect()
    assert [(r.encounter_id, r.column_name) for r in rows] == [(1, "c0"), (1, "c1"), (1, "c2")]
    own = x[:, [0, 2, 3]]
    for i, r in enumerate(rows):
        changed = own.copy()
        changed[:, i] = i + 1.0
        assert (r.value, r.logit, r.changed_logit) == pytest.approx((own[-1, i], forward(pack, own[None])[0], forward(pack, changed[None])[0]))


def test_contributions_explain_the_sweep(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.01")
    score = {r.encounter_id: r.score for r in jobs.ward_sweep(spark, folder, store=str(tmp_path)).collect()}
    rows = jobs.score_contributions(spark, folder).collect()
    assert len(rows) == 20 * len(score) and all(r.score == score[r.encounter_id] for r in rows)
    assert all(r.contribution == pytest.approx(r.score - r.score_without, abs=1e-9) for r in rows)


def test_a_spec_has_no_impact_against_itself(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    start, end = jobs.charted_period(jobs._tables(spark, folder))
    n = jobs.score_backfill(spark, folder, start, end).count()
    rows = jobs.spec_impact(spark, folder, new="shipped").collect()
    assert {label: sum(r.n for r in rows if r.label == label) for label in {r.label for r in rows}} == dict.fromkeys({"global", *scoring.SYSTEM_LABELS}, n)
    assert all(r.band_before == r.band_after and r.max_abs_change in (0.0, None) for r in rows)
