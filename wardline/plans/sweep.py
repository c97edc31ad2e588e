"""Scoring plans: ward sweeps, bed trajectories, past points and backfills.

All of them are one plan over a requests table (encounter, ref_ts, stay),
so a sweep of every unit, a trajectory and a month of hourly backfill share
the same operators and the same two shuffles.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions.columns import nan_to_null, round_half_up, severity_band, sigmoid
from wardline.functions.lstm import GLOBAL_LABEL, SYSTEM_LABELS, ModelPack
from wardline.operators import cohort, scoring
from wardline.operators.extract import dialysis_columns
from wardline.operators.resample import FACT_COLUMNS, WINDOW_KEYS
from wardline.plans.windows import build_windows
from wardline.session import materialize
from wardline.sources.score_store import HISTORY, REGISTRY
from wardline.sources.tables import Tables
from wardline.spec import FeatureSpec

SWEEP_COLUMNS = ["calc_time", "bed_label", "encounter_id"] + scoring.SCORE_COLUMNS


def unique_requests(requests: DataFrame) -> DataFrame:
    """One stay per (encounter, ref_ts): the latest admission."""
    w = Window.partitionBy("encounter_id", "ref_ts").orderBy(F.col("in_ts").desc(), F.col("stay_id").desc())
    return requests.withColumn("_rk", F.row_number().over(w)).where(F.col("_rk") == 1).drop("_rk")


def score_requests_plan(
    tables: Tables, requests: DataFrame, spec: FeatureSpec, models: list[ModelPack], offsets=(0,),
    obs: DataFrame | None = None,
) -> DataFrame:
    """Scores of every request window, joined back to the request's stay.

    Output: request columns, hour_offset, score, sys_*, n_failed,
    n_observed, last_observed_ts, last_feature_ts.
    """
    req = materialize(unique_requests(requests), "requests")
    build = build_windows(tables, req, spec, offsets, obs=obs)
    scored = scoring.score_matrices(build.matrices, spec.columns, models, carry=FACT_COLUMNS)
    return req.join(scored, ["encounter_id", "ref_ts"])


def ward_sweep(tables: Tables, sweeps: DataFrame, spec: FeatureSpec, models: list[ModelPack]) -> DataFrame:
    """Score every census stay of each (unit_id, ref_ts) sweep; calc_time is the sweep time."""
    census = cohort.census_asof(tables.bed_stays, sweeps)
    scored = score_requests_plan(tables, census, spec, models)
    out = scored.withColumn("calc_time", F.col("ref_ts"))
    out = scoring.round_scores(out)
    return out.select("unit_id", *SWEEP_COLUMNS, "n_observed", "last_observed_ts", "n_failed")


def sweep_audit(census: DataFrame, sweep_rows: DataFrame) -> DataFrame:
    """Per (unit, ref_ts): occupied beds, scored beds (score not NULL or NaN) and failures."""
    s = sweep_rows.select("unit_id", F.col("calc_time").alias("ref_ts"), "encounter_id", "score")
    j = census.select("unit_id", "ref_ts", "encounter_id").join(s, ["unit_id", "ref_ts", "encounter_id"], "left")
    ok = F.nanvl(F.col("score"), F.lit(None).cast("double")).isNotNull()
    return j.groupBy("unit_id", "ref_ts").agg(
        F.count(F.lit(1)).alias("n_beds"), F.count_if(ok).alias("n_scored")
    ).withColumn("n_failed", F.col("n_beds") - F.col("n_scored"))


def trajectories(tables: Tables, requests: DataFrame, spec: FeatureSpec, models: list[ModelPack], offsets=range(6)) -> DataFrame:
    """Windows at offsets 0..5 of the occupant of each searched bed, one row per request and offset.

    calc_time is the latest feature timestamp minus k hours; a window takes
    its whole last hour, so it may see readings up to an hour past calc_time.
    """
    found = cohort.resolve_bed(tables.bed_stays, requests)
    occupant = found.select("encounter_id", F.col("at_ts").alias("ref_ts"), "in_ts", "stay_id")
    scored = score_requests_plan(tables, occupant, spec, models, offsets=tuple(offsets)).drop("in_ts", "stay_id")
    asked = found.select("request_id", "encounter_id", F.col("at_ts").alias("ref_ts"), "bed_label")
    out = asked.join(scored, ["encounter_id", "ref_ts"])
    out = out.withColumn("calc_time", F.col("last_feature_ts") - F.make_dt_interval(hours=F.col("hour_offset")))
    return scoring.round_scores(out).select("request_id", *SWEEP_COLUMNS, "hour_offset")


def bed_trajectory(
    tables: Tables, unit: int, bed_query: str, t: datetime, spec: FeatureSpec, models: list[ModelPack], offsets=range(6)
) -> DataFrame:
    """The trajectory of one searched bed at t."""
    req = tables.spark.createDataFrame([(0, unit, bed_query, t, 0)], "request_id long, unit_id int, bed_query string, ref_ts timestamp, hour_offset int")
    return trajectories(tables, req, spec, models, offsets).drop("request_id")


def serve_requests(tables: Tables, requests: DataFrame, spec: FeatureSpec, models: list[ModelPack]) -> list[DataFrame]:
    """What every request from the ward screen writes to the score store, as entries for ``ScoreStore.append``.

    All requests are scored in one plan.  Which of their writes lasts follows
    from their order (ref_ts, then request_id), not from the order in which Spark runs them.
    """
    times = requests.select("request_id", "ref_ts", (F.col("ref_ts") - F.make_dt_interval(hours=F.col("hour_offset"))).alias("at_ts"), "unit_id", "mode")
    stay = ["request_id", "mode", "encounter_id", "at_ts", "in_ts", "stay_id", "bed_label"]
    swept = times.where("mode = 'sweep'").drop("ref_ts").withColumnRenamed("at_ts", "ref_ts")
    census = cohort.census_asof(tables.bed_stays, swept).join(swept, ["unit_id", "ref_ts"]).withColumnRenamed("ref_ts", "at_ts").select(stay)
    latest = Window.partitionBy("request_id", "encounter_id").orderBy(F.desc("in_ts"), F.desc("stay_id"))
    census = census.withColumn("_rk", F.row_number().over(latest)).where("_rk = 1").drop("_rk")
    pointed = cohort.resolve_bed(tables.bed_stays, requests.where("mode = 'point'")).withColumn("mode", F.lit("point")).select(stay)
    asked = materialize(census.unionByName(pointed), "asked-stays")
    scored = score_requests_plan(tables, asked.select("encounter_id", F.col("at_ts").alias("ref_ts"), "in_ts", "stay_id"), spec, models)
    scored = scoring.round_scores(scored.select("encounter_id", F.col("ref_ts").alias("at_ts"), *scoring.SCORE_COLUMNS))
    single = asked.join(scored, ["encounter_id", "at_ts"]).withColumnRenamed("at_ts", "calc_time")
    single = single.join(times.select("request_id", "ref_ts"), "request_id")
    single = single.withColumn("store", F.when(F.col("mode") == "sweep", REGISTRY).otherwise(HISTORY)).withColumn("resets", F.lit(False))

    drawn = trajectories(tables, requests.where("mode = 'trajectory'"), spec, models).join(times.select("request_id", "ref_ts"), "request_id")
    drawn = materialize(drawn, "trajectories")
    newest = drawn.where("hour_offset = 0").withColumns({"store": F.lit(REGISTRY), "resets": F.lit(False)})
    return [single, drawn.withColumns({"store": F.lit(HISTORY), "resets": F.lit(True)}), newest]


def point_scores(tables: Tables, requests: DataFrame, spec: FeatureSpec, models: list[ModelPack]) -> DataFrame:
    """Score the occupant of each searched bed at ref_ts - hour_offset, from data charted up to then.

    Requests that resolve to the same (encounter, time) share one window.
    """
    resolved = cohort.resolve_bed(tables.bed_stays, requests)
    req = resolved.select("encounter_id", F.col("at_ts").alias("ref_ts"), "in_ts", "stay_id", "bed_label", "unit_id")
    scored = score_requests_plan(tables, req, spec, models).select("encounter_id", "ref_ts", *scoring.SCORE_COLUMNS, "n_observed")
    r = resolved.select("request_id", F.col("at_ts").alias("ref_ts"), "bed_label", "encounter_id")
    out = r.join(scored, ["encounter_id", "ref_ts"]).withColumnRenamed("ref_ts", "calc_time")
    out = scoring.round_scores(out)
    return out.select("request_id", "calc_time", "bed_label", "encounter_id", *scoring.SCORE_COLUMNS, "n_observed")


def backfill(tables: Tables, start: datetime, end: datetime, spec: FeatureSpec, models: list[ModelPack], units=None) -> DataFrame:
    """Every occupied bed of every unit at every whole hour of [start, end), as each sweep saw it."""
    census = cohort.census_hourly(tables.bed_stays, start, end, units)
    scored = score_requests_plan(tables, census, spec, models)
    out = scoring.round_scores(scored.withColumn("calc_time", F.col("ref_ts")))
    return out.select("unit_id", *SWEEP_COLUMNS, "n_observed", "last_observed_ts")


def input_provenance(tables: Tables, start: datetime, end: datetime, spec: FeatureSpec, units=None) -> DataFrame:
    """Per unit, day and model input: how many window hours were measured, filled from measured hours, or defaults.

    Counts the 24 hours of every window behind ``backfill``.  The absence of
    dialysis is derived from other inputs and left out.
    """
    asked = materialize(unique_requests(cohort.census_hourly(tables.bed_stays, start, end, units)), "requests")
    counts = build_windows(tables, asked, spec).matrices.select("encounter_id", "ref_ts", "n_steps", "n_measured", "n_filled")
    entry = spec.entry_for_kind("dialyse")
    derived = dialysis_columns(entry)[0] if entry else None
    places = [(i, c) for i, c in enumerate(spec.columns) if c != derived]
    sums = [F.struct(F.lit(c).alias("column_name"), F.sum(F.get("n_measured", F.lit(i))).alias("n_measured"), F.sum(F.get("n_filled", F.lit(i))).alias("n_filled")) for i, c in places]
    days = asked.select("encounter_id", "ref_ts", "unit_id").join(counts, ["encounter_id", "ref_ts"]).groupBy("unit_id", F.to_date("ref_ts").alias("day"))
    rows = days.agg(F.sum("n_steps").alias("n_cells"), F.array(*sums).alias("inputs")).select("unit_id", "day", "n_cells", F.explode("inputs").alias("i"))
    return rows.select("unit_id", "day", "i.column_name", "n_cells", "i.n_measured", "i.n_filled", (F.col("n_cells") - F.col("i.n_measured") - F.col("i.n_filled")).alias("n_default"))


def score_contributions(tables: Tables, sweeps: DataFrame, spec: FeatureSpec, model: ModelPack) -> DataFrame:
    """How each occupant's global score would change with one model input at its normal value."""
    asked = materialize(unique_requests(cohort.census_asof(tables.bed_stays, sweeps)), "requests")
    normal = {c: e.default for c, e in spec.column_entry().items()}
    found = scoring.changed_logits(build_windows(tables, asked, spec).matrices, spec.columns, model, normal)
    temperature = F.lit(model.effective_temperature)
    score, without = (round_half_up(sigmoid(F.col(c) / temperature), 4) for c in ("logit", "changed_logit"))
    rows = asked.select("encounter_id", "ref_ts", "bed_label").join(found, ["encounter_id", "ref_ts"]).withColumns({"score": score, "score_without": without})
    return rows.select("encounter_id", "bed_label", "column_name", "value", "score", "score_without", F.round(F.col("score") - F.col("score_without"), 4).alias("contribution"))


def spec_impact(tables: Tables, start: datetime, end: datetime, before: FeatureSpec, after: FeatureSpec, models: list[ModelPack]) -> DataFrame:
    """How another spec would have changed all scores of a period: patient hours by model and severity bands."""
    column_of = {m.label: "score" if m.label == GLOBAL_LABEL else f"sys_{m.label}" for m in models if m.label in (GLOBAL_LABEL, *SYSTEM_LABELS)}

    def scores(spec: FeatureSpec, name: str) -> DataFrame:
        values = F.create_map(*[x for label, c in column_of.items() for x in (F.lit(label), F.col(c))])
        return backfill(tables, start, end, spec, models).select("encounter_id", "calc_time", F.explode(values).alias("label", name))

    both = scores(before, "old").join(scores(after, "new"), ["encounter_id", "calc_time", "label"])
    change = F.abs(nan_to_null(F.col("new")) - nan_to_null(F.col("old")))
    return both.groupBy("label", severity_band(F.col("old")).alias("band_before"), severity_band(F.col("new")).alias("band_after")).agg(
        F.count("*").alias("n"), F.avg(change).alias("mean_abs_change"), F.max(change).alias("max_abs_change")
    )
