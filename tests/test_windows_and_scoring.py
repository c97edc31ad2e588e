"""Hourly aggregation, gap filling, the recurrent kernel and calibration."""

import math
import os
from datetime import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardline import jobs
from wardline.functions.lstm import ModelPack, forward
from wardline.operators import resample, scoring
from wardline.spec import FeatureSpec, SpecEntry

METHODS = ["interpolate_ffill_bfill", "interpolate_limit", "ffill", "ffill_zero", "ffill_bfill", "fillna_zero"]


def spec_for(method, default=9.0):
    return FeatureSpec("t", [SpecEntry(1, "X", ("x",), "assessments", "standard", codes=("a",),
                                       imputation_method=method, default_value=default)])


def grid(spark, values):
    rows = [(1, dt(2025, 3, 2), 0, h - len(values) + 1, None if v is None else float(v)) for h, v in enumerate(values)]
    return spark.createDataFrame(rows, "encounter_id long, ref_ts timestamp, hour_offset int, rel_hour int, x double")


N = None


def test_hourly_median_of_medians_and_zero_sums(spark):
    sp = FeatureSpec("t", [
        SpecEntry(1, "X", ("x",), "assessments", "standard", codes=("a",), agg_method="median"),
        SpecEntry(2, "S", ("s",), "medications", "standard", codes=("b",), agg_method="sum"),
        SpecEntry(3, "F", ("f",), "assessments", "standard", codes=("c",), agg_method="first"),
    ])
    adm = dt(2025, 3, 1, 10)
    vals = [(dt(2025, 3, 1, 10), 2.0, None), (dt(2025, 3, 1, 10, 30), 10.0, None), (dt(2025, 3, 1, 10, 40), None, 7.0),
            (dt(2025, 3, 1, 10, 20), None, 5.0)]
    df = spark.createDataFrame([(1, adm, ts, True, x, f) for ts, x, f in vals],
                               "encounter_id long, in_ts timestamp, chart_ts timestamp, observed boolean, x double, f double")
    row = resample.zero_sums(resample.hourly_buckets(df, sp, ["encounter_id", "in_ts"]), sp).collect()[0]
    assert (row.x, row.s, row.f) == (6.0, 0.0, 5.0)


def test_anchor_drops_hours_after_the_offset_anchor(spark):
    df = spark.createDataFrame([(1, dt(2025, 3, 2), h, 0, None, None, None) for h in (3, 5, 9)],
                               "encounter_id long, ref_ts timestamp, hour long, _n_obs long, _last_obs timestamp, _last_ts timestamp, x double")
    out = resample.anchor_hours(df, offsets=(0, 4, 7))
    got = sorted((r.hour_offset, r.rel_hour) for r in out.collect())
    # offset 7 moves the anchor to hour 2: no hour is at or before it, so that window does not exist
    assert got == [(0, -6), (0, -4), (0, 0), (4, -2), (4, 0)]


# ---------------------------------------------------------------- recurrent kernel

def _ref_sigmoid(x):
    return 1.0 / (1.0 + math.exp(-x))


def _ref_direction(seq, w_ih, w_hh, b_ih, b_hh, reverse):
    hidden = w_hh.shape[1]
    h, c = [0.0] * hidden, [0.0] * hidden
    outs = [None] * len(seq)
    order = range(len(seq) - 1, -1, -1) if reverse else range(len(seq))
    for t in order:
        g = [sum(w_ih[r][k] * seq[t][k] for k in range(len(seq[t]))) + b_ih[r] + b_hh[r]
             + sum(w_hh[r][k] * h[k] for k in range(hidden)) for r in range(4 * hidden)]
        new_c, new_h = [], []
        for j in range(hidden):
            i, f, gg, o = _ref_sigmoid(g[j]), _ref_sigmoid(g[hidden + j]), math.tanh(g[2 * hidden + j]), _ref_sigmoid(g[3 * hidden + j])
            cj = f * c[j] + i * gg
            new_c.append(cj)
            new_h.append(o * math.tanh(cj))
        h, c = new_h, new_c
        outs[t] = h
    return outs


def _ref_forward(pack, seq):
    w = pack.weights
    inp = seq
    fwd = rev = None
    for layer in range(pack.num_layers):
        fwd = _ref_direction(inp, w[f"lstm.weight_ih_l{layer}"], w[f"lstm.weight_hh_l{layer}"], w[f"lstm.bias_ih_l{layer}"], w[f"lstm.bias_hh_l{layer}"], False)
        if pack.bidirectional:
            rev = _ref_direction(inp, w[f"lstm.weight_ih_l{layer}_reverse"], w[f"lstm.weight_hh_l{layer}_reverse"],
                                 w[f"lstm.bias_ih_l{layer}_reverse"], w[f"lstm.bias_hh_l{layer}_reverse"], True)
            inp = [a + b for a, b in zip(fwd, rev)]
        else:
            inp = fwd
    v = list(fwd[-1]) + (list(rev[0]) if pack.bidirectional else [])
    if pack.layer_norm:
        mu = sum(v) / len(v)
        var = sum((x - mu) ** 2 for x in v) / len(v)
        v = [(x - mu) / math.sqrt(var + 1e-5) * g + b for x, g, b in zip(v, w["norm.weight"], w["norm.bias"])]
    for i in range(len(pack.fc_units)):
        W, b = w[f"fc.{i}.weight"], w[f"fc.{i}.bias"]
        v = [max(0.0, sum(W[r][k] * v[k] for k in range(len(v))) + b[r]) for r in range(len(b))]
    W, b = w["out.weight"], w["out.bias"]
    z = [sum(W[r][k] * v[k] for k in range(len(v))) + b[r] for r in range(len(b))]
    return z[1] if len(z) > 1 else z[0]


def random_pack(seed=0, f=3, hidden=4, layers=2, bidir=True, norm=True, fc=(5,), outputs=1):
    rng = np.random.default_rng(seed)
    w = {}
    d = 2 if bidir else 1
    for layer in range(layers):
        n_in = f if layer == 0 else hidden * d
        for sfx in ([""] + (["_reverse"] if bidir else [])):
            w[f"lstm.weight_ih_l{layer}{sfx}"] = rng.normal(size=(4 * hidden, n_in))
            w[f"lstm.weight_hh_l{layer}{sfx}"] = rng.normal(size=(4 * hidden, hidden))
            w[f"lstm.bias_ih_l{layer}{sfx}"] = rng.normal(size=4 * hidden)
            w[f"lstm.bias_hh_l{layer}{sfx}"] = rng.normal(size=4 * hidden)
    width = hidden * d
    if norm:
        w["norm.weight"], w["norm.bias"] = rng.normal(size=width), rng.normal(size=width)
    for i, units in enumerate(fc):
        w[f"fc.{i}.weight"], w[f"fc.{i}.bias"] = rng.normal(size=(units, width)), rng.normal(size=units)
        width = units
    w["out.weight"], w["out.bias"] = rng.normal(size=(outputs, width)), rng.normal(size=outputs)
    return ModelPack("m", [f"c{i}" for i in range(f)], np.zeros(f), np.ones(f), 1.0, hidden, layers, bidir, norm, list(fc), w)


@pytest.mark.parametrize("kwargs", [dict(), dict(bidir=False, layers=1, norm=False, fc=()), dict(outputs=2, fc=())])
def test_kernel_matches_step_by_step_reference(kwargs):
    pack = random_pack(**kwargs)
    x = np.random.default_rng(5).normal(size=(3, 24, 3))
    got = forward(pack, x)
    want = [_ref_forward(pack, x[n].tolist()) for n in range(3)]
    assert got == pytest.approx(want, rel=1e-9, abs=1e-9)


def test_calibration_rules(spark):
    packs = [ModelPack("a", [], np.zeros(0), np.zeros(0), 2.0, 1, 1, False, False, []),
             ModelPack("b", [], np.zeros(0), np.zeros(0), -1.0, 1, 1, False, False, []),
             ModelPack("c", [], np.zeros(0), np.zeros(0), None, 1, 1, False, False, [])]
    logits = spark.createDataFrame(
        [(1, dt(2025, 3, 1), 0, "a", 2.0, None), (1, dt(2025, 3, 1), 0, "b", 2.0, None), (1, dt(2025, 3, 1), 0, "c", float("inf"), None),
         (1, dt(2025, 3, 1), 0, "c", None, "non-finite input")],
        scoring.LOGIT_SCHEMA)
    got = {(r.label, r.error): (r.temperature_used, r.p) for r in scoring.calibrate(logits, packs).collect()}
    assert got[("a", None)] == pytest.approx((2.0, 1 / (1 + math.exp(-1.0))))
    assert got[("b", None)] == pytest.approx((1.0, 1 / (1 + math.exp(-2.0))))
    assert got[("c", "non-finite logit")] == (1.0, 1.0)
    assert got[("c", "non-finite input")] == (1.0, None)


def test_window_scoring_matches_kernel_and_reports_missing_features(spark):
    pack = random_pack(bidir=False, layers=1, norm=False, fc=())
    pack.center = np.array([1.0, 2.0, 3.0])
    pack.scale = np.array([2.0, 2.0, 2.0])
    other = random_pack(seed=3, f=1, bidir=False, layers=1, norm=False, fc=())
    other.label, other.features = "global", ["absent"]
    cols = ["c0", "c1", "c2"]
    rng = np.random.default_rng(9)
    vals = rng.normal(size=(24, 3))
    rows = [(7, dt(2025, 3, 1), 0, h - 23, *map(float, vals[h])) for h in range(24)]
    win = spark.createDataFrame(rows, "encounter_id long, ref_ts timestamp, hour_offset int, rel_hour int, c0 double, c1 double, c2 double")
    out = {r.label: r for r in scoring.window_logits(win, cols, [pack, other]).collect()}
    want = forward(pack, ((vals - pack.center) / pack.scale)[None])[0]
    assert out["m"].logit == pytest.approx(want) and out["m"].error is None
    assert out["global"].logit is None and out["global"].error == "missing feature"
    scores = scoring.score_windows(win, cols, [pack, other]).collect()[0]
    assert scores.score is None and scores.n_failed == 1


def test_large_models_are_scored_in_groups():
    packs = [random_pack(i) for i in range(3)]
    size = packs[0].n_values()
    assert [len(g) for g in scoring.model_groups(packs, 2 * size)] == [2, 1]
    assert [len(g) for g in scoring.model_groups(packs, 1)] == [1, 1, 1]
    assert scoring.model_groups([]) == [[]]


def test_backfill_covers_all_hours_of_the_stays(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    stays = spark.read.parquet(os.path.join(folder, "bed_stays.parquet")).where("bed_label IS NOT NULL AND bed_id <> 1")
    until = stays.agg(F.greatest(F.max("in_ts"), F.max("out_ts"))).first()[0]
    hours = F.explode(F.sequence(F.date_trunc("hour", "in_ts"), F.coalesce("out_ts", F.lit(until)), F.expr("INTERVAL 1 HOUR")))
    occupied = stays.withColumn("calc_time", hours).where("calc_time >= in_ts AND (out_ts IS NULL OR calc_time < out_ts)")
    want = {(r.encounter_id, r.calc_time) for r in occupied.select("encounter_id", "calc_time").collect()}
    got = [(r.encounter_id, r.calc_time) for r in jobs.score_backfill(spark, folder).select("encounter_id", "calc_time").collect()]
    assert len(got) == len(want) and set(got) == want
