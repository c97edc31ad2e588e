"""Jobs over a folder of Parquet tables: one function per query, each ``(spark, data_dir, ...)``.

Every job reads the tables it needs with their declared schemas, runs the
operators, performs its required writes under the shared work folder
(``spark.checkpoint.dir``), and returns the result as a DataFrame.

Default parameters come from the data itself:

* the reference time ``t`` is the latest ward-sweep request in
  ``score_requests``;
* the units are every unit with a stay;
* the hours of a period are all hours of the stays;
* sweeps over several times use every sweep request time.
"""

from __future__ import annotations

import hashlib
import os
from dataclasses import replace
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.operators import analytics, cohort, extract, history, impute, observations, registry, resample, scoring
from wardline.plans import sweep as sweeps_plan
from wardline.plans.windows import build_windows, feature_values
from wardline.session import materialize, prepare_session, run_dir, work_dir
from wardline.sources.score_csv import read_score_csv
from wardline.sources.score_store import HISTORY, REGISTRY, ScoreStore
from wardline.sources.tables import SUBSCORE_COLUMNS, Tables
from wardline.spec import FeatureSpec

OBS_COLUMNS = observations.CANONICAL_COLUMNS
REGISTRY_OUT = ["calc_time", "bed_label", "encounter_id", "score"] + SUBSCORE_COLUMNS
LOG_OUT = ["write_seq"] + REGISTRY_OUT
TRAJECTORY_OFFSETS = tuple(range(6))
TRAJECTORY_SCHEMA = (
    "calc_time timestamp, bed_label string, encounter_id bigint, score double, "
    + ", ".join(f"{c} double" for c in SUBSCORE_COLUMNS) + ", hour_offset int"
)


# ---------------------------------------------------------------- parameters

def _tables(spark: SparkSession, data_dir: str) -> Tables:
    prepare_session(spark)
    return Tables(spark, data_dir)


def reference_time(tables: Tables) -> datetime:
    """The latest ward-sweep request time (the default 't' of a job)."""
    row = tables.score_requests.where(F.col("mode") == "sweep").agg(F.max("ref_ts").alias("t")).collect()[0]
    if row["t"] is None:
        row = tables.bed_stays.agg(F.max("in_ts").alias("t")).collect()[0]
    return row["t"]


def stay_hours(tables: Tables) -> tuple[datetime, datetime]:
    """The whole hours [start, end) from the first admission to the last admission, discharge or 't'."""
    t = reference_time(tables)
    row = tables.bed_stays.agg(F.min("in_ts").alias("first"), F.greatest(F.max("in_ts"), F.max("out_ts"), F.lit(t)).alias("last")).first()
    start, last = (x.replace(minute=0, second=0, microsecond=0) for x in (row["first"] or t, row["last"]))
    return start, last + timedelta(hours=1)


def unit_table(tables: Tables, units=None) -> DataFrame:
    u = tables.bed_stays.select("unit_id").distinct()
    if units is not None:
        u = u.where(F.col("unit_id").isin(list(units) if not isinstance(units, int) else [units]))
    return u


def sweep_table(tables: Tables, t: datetime | None = None, units=None) -> DataFrame:
    """(unit_id, ref_ts) for every unit at ``t``.

    The time comes in as a one-row table rather than a literal column, so the
    optimizer keeps ref_ts as a column and partitioning on it stays usable.
    """
    t = t or reference_time(tables)
    times = tables.spark.createDataFrame([(t,)], "ref_ts timestamp")
    return _units_times(tables, times, units)


def sweep_request_times(tables: Tables, units=None) -> DataFrame:
    """The requested sweeps: (unit_id, ref_ts), each once."""
    asked = tables.score_requests.where(F.col("mode") == "sweep").select("unit_id", "ref_ts").distinct()
    return asked if units is None else asked.where(F.col("unit_id").isin(list(units) if not isinstance(units, int) else [units]))


def _units_times(tables: Tables, times: DataFrame, units=None) -> DataFrame:
    # every unit at one time
    u = unit_table(tables, units).withColumn("_k", F.lit(1))
    return u.join(times.withColumn("_k", F.lit(1)), "_k").drop("_k")


def _spec(tables: Tables, name: str = "shipped") -> FeatureSpec:
    return FeatureSpec.from_table(tables.feature_spec, name)


def _models(tables: Tables):
    return scoring.load_models(tables.score_models)


def _obs(tables: Tables) -> DataFrame:
    return observations.canonical_observations(tables.assessments, tables.lab_results, tables.medications)


def _census(tables: Tables, t: datetime, units=None) -> DataFrame:
    return cohort.census_asof(tables.bed_stays, sweep_table(tables, t, units))


# ---------------------------------------------------------------- sources and cohort

def load_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """One canonical long table of all observations; copies removed; drop counts written."""
    tb = _tables(spark, data_dir)
    report = observations.duplicate_report(tb.assessments, tb.lab_results, tb.medications)
    report.write.mode("overwrite").parquet(os.path.join(run_dir(spark, "load_observations"), "duplicates"))
    return observations.load_observations(tb.assessments, tb.lab_results, tb.medications).select(*OBS_COLUMNS)


def decode_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    tb = _tables(spark, data_dir)
    obs = observations.load_observations(tb.assessments, tb.lab_results, tb.medications)
    d = observations.decode(obs, tb.code_dictionary)
    return d.select("source", "row_id", "encounter_id", "chart_ts", "prop_name", "row_prop", "label", "value_number", "value_string")


def route_observations(spark: SparkSession, data_dir: str, spec_name: str = "shipped") -> DataFrame:
    tb = _tables(spark, data_dir)
    obs = observations.load_observations(tb.assessments, tb.lab_results, tb.medications)
    r = observations.route(observations.decode(obs, tb.code_dictionary), _spec(tb, spec_name))
    return r.select("source", "row_id", "feature", "tier", "encounter_id", "chart_ts", "code", "value_number", "value_string")


def census_open(spark: SparkSession, data_dir: str, now: datetime | None = None, units=None) -> DataFrame:
    tb = _tables(spark, data_dir)
    now = now or reference_time(tb)
    return cohort.census_open(tb.bed_stays, now, units).select("stay_id", "encounter_id", "bed_id", "bed_label", "in_ts")


def census_asof(spark: SparkSession, data_dir: str, units=None) -> DataFrame:
    """The census of every unit at every requested sweep time."""
    tb = _tables(spark, data_dir)
    c = cohort.census_asof(tb.bed_stays, sweep_request_times(tb, units))
    return c.select("ref_ts", "stay_id", "encounter_id", "bed_id", "bed_label", "in_ts")


def resolve_bed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The occupant named by every trajectory and point request."""
    tb = _tables(spark, data_dir)
    req = tb.score_requests.where(F.col("mode").isin("trajectory", "point"))
    return cohort.resolve_bed(tb.bed_stays, req).select("request_id", "ref_ts", "stay_id", "encounter_id", "bed_label", "in_ts")


def bed_inventory(spark: SparkSession, data_dir: str, units=None) -> DataFrame:
    tb = _tables(spark, data_dir)
    return cohort.bed_inventory(tb.bed_stays, tb.score_log, units).select("bed_label", "source")


def cutoff_asof(spark: SparkSession, data_dir: str, t: datetime | None = None, units=None) -> DataFrame:
    tb = _tables(spark, data_dir)
    t = t or reference_time(tb)
    census = _census(tb, t, units)
    present = census.select("encounter_id").distinct()
    # Resent copies are equal, so rows can be dropped before copies are removed.
    sources = [s.where(F.col("chart_ts") <= F.lit(t)).join(present, "encounter_id", "left_semi").select(s.columns) for s in (tb.assessments, tb.lab_results, tb.medications)]
    cut = observations.cutoff_asof(observations.load_observations(*sources), census)
    return cut.select("source", "row_id", "encounter_id", "chart_ts", "attribute_id", "intervention_id", "value_number", "value_string")


def filter_by_intervention(spark: SparkSession, data_dir: str, drug_labels=None, props=None) -> DataFrame:
    tb = _tables(spark, data_dir)
    if drug_labels is None or props is None:
        entry = _spec(tb, "extended").entry_for_kind("drip_medication")
        drug_labels = drug_labels if drug_labels is not None else list(entry.codes)
        props = props if props is not None else list(entry.search_props)
    out = observations.filter_by_intervention(tb.medications, tb.code_dictionary, drug_labels, props).dropDuplicates(["med_id"])
    return out.select("med_id", "encounter_id", "chart_ts", "intervention_id", "prop_name", "value_number")


def attach_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    tb = _tables(spark, data_dir)
    return cohort.attach_demographics(tb.bed_stays, tb.encounters)


def extract_static(spark: SparkSession, data_dir: str, column: str = "age") -> DataFrame:
    tb = _tables(spark, data_dir)
    return cohort.extract_static(tb.bed_stays, column)


def natural_bed_order(spark: SparkSession, data_dir: str, units=None) -> DataFrame:
    tb = _tables(spark, data_dir)
    return cohort.natural_bed_order(tb.bed_stays, units).select("bed_label", "census_key", "board_key", "census_rank", "board_rank")


# ---------------------------------------------------------------- extraction at one time t

class _Extraction:
    """Observations of the patients present at t, in the scoring context."""

    def __init__(self, spark: SparkSession, data_dir: str, t=None, units=None, spec_name: str = "shipped"):
        self.tb = _tables(spark, data_dir)
        self.t = t or reference_time(self.tb)
        self.spec = _spec(self.tb, spec_name)
        self.census = _census(self.tb, self.t, units)
        self.requests = sweeps_plan.unique_requests(self.census)
        obs = _obs(self.tb).where(F.col("chart_ts") <= F.lit(self.t))
        self.rows = observations.relevant_rows(obs, self.requests)
        self.ctx = observations.in_context(obs, self.requests)

    def routed(self) -> DataFrame:
        return observations.route(observations.decode(self.ctx, self.tb.code_dictionary), self.spec)

    def entry(self, kind: str, spec_name: str | None = None):
        spec = self.spec if spec_name is None else _spec(self.tb, spec_name)
        return spec.entry_for_kind(kind)


def _only(spec: FeatureSpec, *entries) -> FeatureSpec:
    return FeatureSpec(name=spec.name, entries=[e for e in entries if e is not None])


def _wide(x: "_Extraction", spec: FeatureSpec) -> DataFrame:
    return extract.per_timestamp(x.rows, x.tb.code_dictionary, spec, x.requests)


def extract_numeric(spark: SparkSession, data_dir: str, t=None, units=None, spec_name: str = "shipped") -> DataFrame:
    x = _Extraction(spark, data_dir, t, units, spec_name)
    spec = _only(x.spec, *x.spec.entries_of("standard"))
    return extract.to_long(_wide(x, spec), spec.columns).select("encounter_id", "column_name", "ts", "value")


def prefer_source(spark: SparkSession, data_dir: str, t=None, units=None, spec_name: str = "shipped") -> DataFrame:
    x = _Extraction(spark, data_dir, t, units, spec_name)
    tiered = [e.feature for e in x.spec.entries_of("standard") if {"INV", "NON_INV"} & set(e.code_tiers)]
    r = x.routed().where(F.col("feature").isin(tiered))
    kept = extract.standard_rows(r)
    return kept.select("source", "row_id", "encounter_id", "column_name", "chart_ts", "tier", F.col("value_number").alias("value"))


def _flag_table(x: "_Extraction", entry, int_cols: bool = True) -> DataFrame:
    wide = _wide(x, _only(x.spec, entry))
    cast = "int" if int_cols else "double"
    return wide.select("encounter_id", F.col("chart_ts").alias("ts"), *[F.col(c).cast(cast).alias(c) for c in entry.out_columns])


def extract_text_flag(spark: SparkSession, data_dir: str, t=None, units=None, spec_name: str = "shipped") -> DataFrame:
    x = _Extraction(spark, data_dir, t, units, spec_name)
    return _flag_table(x, x.entry("regex_match"))


def extract_one_hot(spark: SparkSession, data_dir: str, t=None, units=None, spec_name: str = "shipped") -> DataFrame:
    x = _Extraction(spark, data_dir, t, units, spec_name)
    return _flag_table(x, x.entry("categorical_mapping"))


def extract_with_fallback(spark: SparkSession, data_dir: str, t=None, units=None) -> DataFrame:
    x = _Extraction(spark, data_dir, t, units, "shipped")
    e = x.entry("fio2_corrected", "extended")
    return _flag_table(x, e, int_cols=False).withColumnRenamed(e.out_columns[0], "fio2")


def extract_exclusive_modes(spark: SparkSession, data_dir: str, t=None, units=None, spec_name: str = "shipped") -> DataFrame:
    x = _Extraction(spark, data_dir, t, units, spec_name)
    return _flag_table(x, x.entry("dialyse"))


def extract_infusion(spark: SparkSession, data_dir: str, t=None, units=None) -> DataFrame:
    x = _Extraction(spark, data_dir, t, units, "shipped")
    e = x.entry("drip_medication", "extended")
    return _flag_table(x, e, int_cols=False).withColumnRenamed(e.out_columns[0], "dose")


def extract_all(spark: SparkSession, data_dir: str, t=None, units=None, spec_name: str = "shipped") -> DataFrame:
    tb = _tables(spark, data_dir)
    t = t or reference_time(tb)
    req = sweeps_plan.unique_requests(_census(tb, t, units))
    vals = feature_values(tb, req, _spec(tb, spec_name))
    return vals.select("encounter_id", "column_name", "ts", "value")


def align_features(spark: SparkSession, data_dir: str, t=None, units=None, spec_name: str = "shipped") -> DataFrame:
    """All feature series of each present patient on one time axis, with bed, admission and age."""
    tb = _tables(spark, data_dir)
    t = t or reference_time(tb)
    spec = _spec(tb, spec_name)
    req = sweeps_plan.unique_requests(_census(tb, t, units))
    vals = feature_values(tb, req, spec)
    static = resample.static_columns(spec)
    wide = vals.groupBy("encounter_id", "ts").agg(
        *[F.max(F.when(F.col("column_name") == c, F.col("value"))).alias(c) for c in spec.columns if c not in static]
    )
    demo = cohort.attach_demographics(tb.bed_stays, tb.encounters).select("encounter_id", "age")
    j = wide.join(req.select("encounter_id", "bed_label", "in_ts"), "encounter_id").join(demo, "encounter_id", "left")
    delta = (F.unix_micros("ts") - F.unix_micros("in_ts")) / F.lit(3.6e9)
    cols = [F.col(c) for c in spec.columns]
    return j.select("encounter_id", "ts", "bed_label", "in_ts", delta.alias("delta_hour"), *cols)


def hours_since_admission(spark: SparkSession, data_dir: str, t=None, units=None, spec_name: str = "shipped") -> DataFrame:
    tb = _tables(spark, data_dir)
    t = t or reference_time(tb)
    req = sweeps_plan.unique_requests(_census(tb, t, units))
    vals = resample.hours_since_admission(feature_values(tb, req, _spec(tb, spec_name)))
    return vals.select("encounter_id", "ts", "hour").distinct()


def anchor_hours(spark: SparkSession, data_dir: str, t=None, units=None, offsets=TRAJECTORY_OFFSETS, spec_name: str = "shipped") -> DataFrame:
    tb = _tables(spark, data_dir)
    t = t or reference_time(tb)
    req = sweeps_plan.unique_requests(_census(tb, t, units))
    hours = resample.hours_since_admission(feature_values(tb, req, _spec(tb, spec_name))).select("encounter_id", "ref_ts", "ts", "hour").distinct()
    w = F.max("hour").over(Window.partitionBy("encounter_id", "ref_ts"))
    h = hours.withColumn("_m", w).withColumn("hour_offset", F.explode(F.array(*[F.lit(int(k)) for k in offsets])))
    h = h.withColumn("rel_hour", F.col("hour") - (F.col("_m") - F.col("hour_offset")))
    return h.where(F.col("rel_hour") <= 0).select("encounter_id", "hour_offset", "ts", "rel_hour")


# ---------------------------------------------------------------- windows (every unit, every sweep time)

class _Windows:
    def __init__(self, spark, data_dir, offsets=(0,), full_grid=False, spec_name="shipped", t=None, units=None):
        self.tb = _tables(spark, data_dir)
        self.spec = _spec(self.tb, spec_name)
        sweeps = sweep_table(self.tb, t, units) if t is not None else sweep_request_times(self.tb, units)
        self.requests = sweeps_plan.unique_requests(cohort.census_asof(self.tb.bed_stays, sweeps))
        self.build = build_windows(self.tb, self.requests, self.spec, offsets, full_grid=full_grid)


def _window_cols(spec: FeatureSpec) -> list[str]:
    return ["encounter_id", "ref_ts", "hour_offset", "rel_hour"] + spec.columns


def aggregate_hourly(spark: SparkSession, data_dir: str, offsets=TRAJECTORY_OFFSETS, spec_name: str = "shipped") -> DataFrame:
    w = _Windows(spark, data_dir, offsets, spec_name=spec_name)
    return w.build.anchored.select(*_window_cols(w.spec))


def densify_grid(spark: SparkSession, data_dir: str, offsets=TRAJECTORY_OFFSETS, spec_name: str = "shipped") -> DataFrame:
    w = _Windows(spark, data_dir, offsets, full_grid=True, spec_name=spec_name)
    return w.build.grid.select(*_window_cols(w.spec))


def _imputed_full(spark, data_dir, offsets, spec_name):
    w = _Windows(spark, data_dir, offsets, full_grid=True, spec_name=spec_name)
    return w, impute.impute(w.build.grid, w.spec, fill_defaults=True, grouped=True)


def trailing_window(spark: SparkSession, data_dir: str, offsets=TRAJECTORY_OFFSETS, spec_name: str = "shipped") -> DataFrame:
    w, imp = _imputed_full(spark, data_dir, offsets, spec_name)
    return resample.trailing_window(imp).select(*_window_cols(w.spec))


def derive_absence_flag(spark: SparkSession, data_dir: str, offsets=TRAJECTORY_OFFSETS, spec_name: str = "shipped") -> DataFrame:
    w, imp = _imputed_full(spark, data_dir, offsets, spec_name)
    dial = w.spec.entry_for_kind("dialyse")
    absent, hdi, cv = extract.dialysis_columns(dial)
    return resample.derive_absence_flag(resample.trailing_window(imp), absent, hdi, cv).select(*_window_cols(w.spec))


def impute_by_spec(spark: SparkSession, data_dir: str, offsets=(0,), spec_name: str = "shipped") -> DataFrame:
    w, imp = _imputed_full(spark, data_dir, offsets, spec_name)
    return imp.select(*_window_cols(w.spec))


def _impute_method(spark, data_dir, method, offsets=(0,), spec_name="shipped"):
    w = _Windows(spark, data_dir, offsets, full_grid=True, spec_name=spec_name)
    return impute.impute_long(w.build.grid, w.spec, method, grouped=True)


def impute_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    return _impute_method(spark, data_dir, "interpolate_ffill_bfill")


def impute_linear_limited(spark: SparkSession, data_dir: str) -> DataFrame:
    return _impute_method(spark, data_dir, "interpolate_limit")


def impute_ffill(spark: SparkSession, data_dir: str) -> DataFrame:
    return _impute_method(spark, data_dir, "ffill")


def impute_ffill_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    return _impute_method(spark, data_dir, "ffill_zero")


def impute_ffill_bfill(spark: SparkSession, data_dir: str) -> DataFrame:
    return _impute_method(spark, data_dir, "ffill_bfill")


def impute_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    return _impute_method(spark, data_dir, "fillna_zero")


def feature_window_build(spark: SparkSession, data_dir: str, offsets=(0,), spec_name: str = "shipped") -> DataFrame:
    """Windows of every unit at every requested sweep time, written partitioned by ref_ts date."""
    w = _Windows(spark, data_dir, offsets, spec_name=spec_name)
    path = os.path.join(run_dir(spark, "feature_windows"), "windows")
    (w.build.windows.withColumn("ref_date", F.to_date("ref_ts"))
     .write.mode("overwrite").partitionBy("ref_date").parquet(path))
    return spark.read.parquet(path).select(*_window_cols(w.spec))


def feature_snapshot(spark: SparkSession, data_dir: str, spec_name: str = "shipped") -> DataFrame:
    w = _Windows(spark, data_dir, (0,), spec_name=spec_name)
    return resample.feature_snapshot(w.build.windows, w.spec)


def split_by_group(spark: SparkSession, data_dir: str, spec_name: str = "shipped") -> DataFrame:
    """Window values fanned out to the organ systems of each column's spec entry."""
    w = _Windows(spark, data_dir, (0,), spec_name=spec_name)
    items = [F.struct(F.lit(g).alias("grp"), F.lit(c).alias("column_name"), F.lit(e.position).alias("position"),
                      F.col(c).cast("double").alias("value"))
             for e in w.spec.active for c in e.out_columns for g in e.groups]
    return w.build.windows.select("encounter_id", "ref_ts", "hour_offset", "rel_hour", F.explode(F.array(*items)).alias("_g")).select(
        "encounter_id", "ref_ts", "hour_offset", "rel_hour", "_g.grp", "_g.column_name", "_g.position", "_g.value"
    )


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _Windows(spark, data_dir)
    return scoring.scale_features(w.build.windows, w.spec.columns, _models(w.tb))


def assemble_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _Windows(spark, data_dir)
    return scoring.assemble_sequences(scoring.scale_features(w.build.windows, w.spec.columns, _models(w.tb)))


def sequence_logits(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _Windows(spark, data_dir)
    models = _models(w.tb)
    seqs = scoring.assemble_sequences(scoring.scale_features(w.build.windows, w.spec.columns, models))
    return scoring.sequence_logits(seqs, models)


def calibrated_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _Windows(spark, data_dir)
    models = _models(w.tb)
    cal = scoring.calibrate(scoring.window_logits(w.build.windows, w.spec.columns, models), models)
    return cal.select("encounter_id", "ref_ts", "hour_offset", "label", "temperature_used", "p", "error")


def score_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _Windows(spark, data_dir)
    return scoring.score_windows(w.build.windows, w.spec.columns, _models(w.tb))


# ---------------------------------------------------------------- scoring jobs

def score_store(spark: SparkSession, data_dir: str, store: str | None = None) -> ScoreStore:
    """The lasting score store of a data folder: ``store``, or one under the shared work folder that all runs find again."""
    name = hashlib.sha256(os.path.normpath(data_dir).encode()).hexdigest()[:16]
    return ScoreStore(spark, store or os.path.join(work_dir(spark), "score-store", name))


def current_registry(spark: SparkSession, data_dir: str, now=None, store: str | None = None) -> DataFrame:
    """The registry as of the log of past runs and all scores stored since; a stored score replaces a logged one."""
    tb = _tables(spark, data_dir)
    stored = score_store(spark, data_dir, store).registry()
    logged = _registry(tb, now or reference_time(tb)).select(stored.columns)
    return logged.join(stored, ["bed_label", "calc_time"], "left_anti").select(stored.columns).unionByName(stored)


def serve_requests(spark: SparkSession, data_dir: str, store: str | None = None, spec_name: str = "shipped") -> DataFrame:
    """Serve all score requests in their order and return the registry and bed histories that they leave.

    Without ``store``, both start empty in a new folder.
    """
    tb = _tables(spark, data_dir)
    kept = ScoreStore(spark, store or run_dir(spark, "served-scores"))
    kept.append(*sweeps_plan.serve_requests(tb, tb.score_requests, _spec(tb, spec_name), _models(tb)))
    kept.publish_histories()
    parts = [rows.select(F.lit(name).alias("store"), "bed_label", "calc_time", "encounter_id", "score", *SUBSCORE_COLUMNS)
             for name, rows in (("registry", kept.registry()), ("history", kept.histories()))]
    return parts[0].unionByName(parts[1])


def ward_sweep(spark: SparkSession, data_dir: str, t=None, units=None, spec_name: str = "shipped", store: str | None = None) -> DataFrame:
    """Score every occupied bed of every unit at t; add the scores to the lasting registry; write an audit."""
    tb = _tables(spark, data_dir)
    t = t or reference_time(tb)
    spec = _spec(tb, spec_name)
    spec.validate_sources()
    sweeps = sweep_table(tb, t, units)
    out_dir = run_dir(spark, "ward_sweep")
    rows = sweeps_plan.ward_sweep(tb, sweeps, spec, _models(tb))
    rows.write.mode("overwrite").parquet(os.path.join(out_dir, "scores"))
    result = spark.read.parquet(os.path.join(out_dir, "scores"))
    score_store(spark, data_dir, store).append(result.withColumns({"store": F.lit(REGISTRY), "resets": F.lit(False), "ref_ts": F.col("calc_time")}))
    census = cohort.census_asof(tb.bed_stays, sweeps)
    sweeps_plan.sweep_audit(census, result).write.mode("overwrite").parquet(os.path.join(out_dir, "audit"))
    return result.select(*REGISTRY_OUT, "n_observed", "last_observed_ts")


def sweep_audit(spark: SparkSession, data_dir: str, spec_name: str = "shipped") -> DataFrame:
    """Scored and failed beds of every requested sweep (unit, time)."""
    tb = _tables(spark, data_dir)
    sweeps = tb.score_requests.where(F.col("mode") == "sweep").select("unit_id", "ref_ts").distinct()
    rows = sweeps_plan.ward_sweep(tb, sweeps, _spec(tb, spec_name), _models(tb))
    census = cohort.census_asof(tb.bed_stays, sweeps)
    return sweeps_plan.sweep_audit(census, rows)


def _latest_bed_request(tb: Tables):
    """(unit, bed query, time) of the latest trajectory request naming an occupied bed.

    When no trajectory request resolves, the latest resolvable point request
    (at its own time) is used instead.
    """
    for mode in ("trajectory", "point"):
        req = tb.score_requests.where(F.col("mode") == mode)
        resolved = cohort.resolve_bed(tb.bed_stays, req).select("request_id", "unit_id", "at_ts")
        found = (resolved.join(req.select("request_id", "bed_query"), "request_id")
                 .orderBy(F.col("request_id").desc()).limit(1).collect())
        if found:
            r = found[0]
            return r["unit_id"], r["bed_query"], r["at_ts"]
    return None


def bed_trajectory(
    spark: SparkSession, data_dir: str, unit=None, bed_query=None, t=None, spec_name: str = "shipped", store: str | None = None
) -> DataFrame:
    """Six windows of one bed's occupant; they replace the bed's lasting history, the newest also enters the registry.

    Without arguments, the latest trajectory request that names an occupied bed.
    """
    tb = _tables(spark, data_dir)
    if unit is None or bed_query is None or t is None:
        found = _latest_bed_request(tb)
        if found is None:
            return spark.createDataFrame([], TRAJECTORY_SCHEMA)
        unit, bed_query, t = found
    rows = sweeps_plan.bed_trajectory(tb, unit, bed_query, t, _spec(tb, spec_name), _models(tb))
    out_dir = run_dir(spark, "bed_trajectory")
    rows.write.mode("overwrite").parquet(os.path.join(out_dir, "scores"))
    result = spark.read.parquet(os.path.join(out_dir, "scores"))
    entries = result.withColumn("ref_ts", F.lit(t))
    kept = score_store(spark, data_dir, store)
    kept.append(
        entries.withColumns({"store": F.lit(HISTORY), "resets": F.lit(True)}),
        entries.where("hour_offset = 0").withColumns({"store": F.lit(REGISTRY), "resets": F.lit(False)}),
    )
    kept.publish_histories()
    return result


def point_in_time_score(spark: SparkSession, data_dir: str, spec_name: str = "shipped", store: str | None = None) -> DataFrame:
    """Score every point request and put the point into its bed's lasting history (registry unchanged)."""
    tb = _tables(spark, data_dir)
    req = tb.score_requests.where(F.col("mode") == "point")
    rows = sweeps_plan.point_scores(tb, req, _spec(tb, spec_name), _models(tb))
    out_dir = run_dir(spark, "point_in_time")
    rows.write.mode("overwrite").parquet(os.path.join(out_dir, "scores"))
    result = spark.read.parquet(os.path.join(out_dir, "scores"))
    kept = score_store(spark, data_dir, store)
    kept.append(result.join(req.select("request_id", "ref_ts"), "request_id").withColumns({"store": F.lit(HISTORY), "resets": F.lit(False)}))
    kept.publish_histories()
    return result


def score_backfill(spark: SparkSession, data_dir: str, start=None, end=None, spec_name: str = "shipped", folder: str | None = None) -> DataFrame:
    """Every unit at every whole hour of [start, end); by default all hours of the stays.

    The rows last in ``folder`` (by default one that all runs over the same
    data find again), by date and hour.  A run replaces its own hours and leaves all others alone.
    """
    tb = _tables(spark, data_dir)
    if start is None or end is None:
        first, last = stay_hours(tb)
        start, end = start or first, end or last
    rows = sweeps_plan.backfill(tb, start, end, _spec(tb, spec_name), _models(tb))
    path = os.path.join(folder or score_store(spark, data_dir).folder, "backfill")
    parts = ["calc_date", "calc_hour"]
    (rows.withColumns({"calc_date": F.to_date("calc_time"), "calc_hour": F.hour("calc_time")}).repartition(*parts)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(path))
    stored = spark.read.parquet(path).where(F.col("calc_date").between(F.to_date(F.lit(start)), F.to_date(F.lit(end))))
    return stored.where((F.col("calc_time") >= F.lit(start)) & (F.col("calc_time") < F.lit(end))).select(
        "unit_id", "calc_time", "bed_label", "encounter_id", "score", *SUBSCORE_COLUMNS, "n_observed", "last_observed_ts"
    )


def charted_period(tables: Tables) -> tuple[datetime, datetime]:
    """From the first admission to the last charted assessment."""
    start = tables.bed_stays.agg(F.min("in_ts")).first()[0]
    return start, tables.assessments.agg(F.max("chart_ts")).first()[0] or start


def model_drift(spark: SparkSession, data_dir: str, start=None, end=None, spec_name: str = "shipped") -> DataFrame:
    """Follow every fitted model's probabilities from day to day over the backfilled hours."""
    tb = _tables(spark, data_dir)
    if start is None or end is None:
        first, last = charted_period(tb)
        start, end = start or first, end or last
    fitted = {m.label for m in _models(tb)}
    columns = dict(zip(("global", *(c.removeprefix("sys_") for c in SUBSCORE_COLUMNS)), ("score", *SUBSCORE_COLUMNS), strict=True))
    return analytics.daily_drift(score_backfill(spark, data_dir, start, end, spec_name), {label: c for label, c in columns.items() if label in fitted})


def input_provenance(spark: SparkSession, data_dir: str, start=None, end=None, spec_name: str = "shipped") -> DataFrame:
    """What share of the models' inputs was measured, filled or a default, per unit, day and input."""
    tb = _tables(spark, data_dir)
    if start is None or end is None:
        first, last = charted_period(tb)
        start, end = start or first, end or last
    return sweeps_plan.input_provenance(tb, start, end, _spec(tb, spec_name))


def score_contributions(spark: SparkSession, data_dir: str, t=None, units=None, spec_name: str = "shipped") -> DataFrame:
    """What each input adds to the current global score of every occupant."""
    tb = _tables(spark, data_dir)
    model = [m for m in _models(tb) if m.label == "global"]
    if not model:
        raise ValueError("no fitted model labelled 'global'")
    return sweeps_plan.score_contributions(tb, sweep_table(tb, t, units), _spec(tb, spec_name), model[0])


def spec_impact(spark: SparkSession, data_dir: str, start=None, end=None, current: str = "shipped", new: str = "extended") -> DataFrame:
    """How a changed feature spec would have changed past scores and severity bands."""
    tb = _tables(spark, data_dir)
    if start is None or end is None:
        first, last = charted_period(tb)
        start, end = start or first, end or last
    return sweeps_plan.spec_impact(tb, start, end, _spec(tb, current), _spec(tb, new), _models(tb))


def stay_summary(spark: SparkSession, data_dir: str, t=None, spec_name: str = "shipped") -> DataFrame:
    """One line per stay for activity reports, until t (by default the last charted assessment)."""
    tb = _tables(spark, data_dir)
    scores = registry.upsert_scores(registry.parsed(tb.score_log).select("write_seq", "calc_time", "bed_label", "encounter_id", "score"))
    return analytics.stay_summary(tb.bed_stays, _obs(tb), tb.code_dictionary, _spec(tb, spec_name), scores, t or charted_period(tb)[1])


# ---------------------------------------------------------------- registry

def score_record(spark: SparkSession, data_dir: str) -> DataFrame:
    tb = _tables(spark, data_dir)
    return registry.score_record(tb.score_log).select(*LOG_OUT)


def upsert_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    tb = _tables(spark, data_dir)
    p = registry.parsed(tb.score_log).select(*LOG_OUT)
    return registry.upsert_scores(p).select(*LOG_OUT)


def expire_scores(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    tb = _tables(spark, data_dir)
    now = now or reference_time(tb)
    return registry.expire_scores(registry.parsed(tb.score_log), now).select(*LOG_OUT)


def _registry(tb: Tables, now: datetime) -> DataFrame:
    return registry.registry_ingest(tb.score_log, now)


def score_registry_ingest(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    """Rebuild the registry from the log; write it partitioned by date and the unparsable count."""
    tb = _tables(spark, data_dir)
    now = now or reference_time(tb)
    out_dir = run_dir(spark, "registry")
    registry.write_registry(_registry(tb, now), os.path.join(out_dir, "registry"))
    registry.unparsable_count(tb.score_log).write.mode("overwrite").parquet(os.path.join(out_dir, "unparsable"))
    return spark.read.parquet(os.path.join(out_dir, "registry")).select(*REGISTRY_OUT)


def write_bed_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one file per bed from the log and read the files back with positions."""
    tb = _tables(spark, data_dir)
    rows = registry.history_rows(tb.score_log).select(*LOG_OUT)
    path = os.path.join(run_dir(spark, "bed_history"), "histories")
    registry.write_bed_histories(rows, path)
    schema = ("write_seq bigint, calc_time timestamp, bed_label string, encounter_id bigint, score double, "
              + ", ".join(f"{c} double" for c in SUBSCORE_COLUMNS) + ", file_name string")
    back = registry.read_bed_histories(spark, path, schema)
    return back.select("file_name", F.col("pos").cast("int").alias("pos"), *LOG_OUT)


def patch_bed_history(spark: SparkSession, data_dir: str, w: int | None = None) -> DataFrame:
    """Apply the log rows after write_seq W as patches to the merged history up to W.

    By default W leaves the newest tenth of the writes as patches.
    """
    tb = _tables(spark, data_dir)
    p = registry.parsed(tb.score_log).where(F.col("calc_time").isNotNull()).select(*LOG_OUT)
    if w is None:
        w = int((tb.score_log.agg(F.max("write_seq")).collect()[0][0] or 0) * 0.9)
    hist = registry.upsert_scores(p.where(F.col("write_seq") <= w))
    patches = p.where(F.col("write_seq") > w)
    return registry.patch_histories(hist.select(*LOG_OUT), patches).select(*LOG_OUT)


def severity_band(spark: SparkSession, data_dir: str, watch: float = 0.40, critical: float = 0.70) -> DataFrame:
    from wardline.functions.columns import severity_band as band
    tb = _tables(spark, data_dir)
    return tb.score_log.select("write_seq", "score", band(F.col("score"), watch, critical).alias("band"))


def local_time(spark: SparkSession, data_dir: str, zone: str = "Europe/Paris") -> DataFrame:
    tb = _tables(spark, data_dir)
    return analytics.local_time(tb.score_log, zone)


def weighted_subscores(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    tb = _tables(spark, data_dir)
    return analytics.weighted_subscores(_registry(tb, now or reference_time(tb)))


def recent_points(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    tb = _tables(spark, data_dir)
    return analytics.recent_points(_registry(tb, now or reference_time(tb)))


def score_delta(spark: SparkSession, data_dir: str, now=None, legacy_sign: bool = False) -> DataFrame:
    tb = _tables(spark, data_dir)
    return analytics.score_delta(analytics.recent_points(_registry(tb, now or reference_time(tb))), legacy_sign)


# ---------------------------------------------------------------- ward indicators

class _Ward:
    def __init__(self, spark, data_dir, t=None, units=None, until_t=False):
        self.tb = _tables(spark, data_dir)
        self.t = t or reference_time(self.tb)
        self.units = unit_table(self.tb, units)
        self.census = cohort.census_asof(self.tb.bed_stays, self.units.withColumn("ref_ts", F.lit(self.t).cast("timestamp")))
        reg = _registry(self.tb, self.t)
        self.registry = reg.where(F.col("calc_time") <= F.lit(self.t)) if until_t else reg

    def active(self):
        return analytics.active_scores(self.registry, self.census, self.units)

    def latest(self):
        return analytics.latest_score(self.active())

    def counts(self, spec_name="shipped"):
        return analytics.indicator_counts(self.tb.assessments, self.tb.medications, self.tb.code_dictionary,
                                          self.census, self.units, _spec(self.tb, spec_name), self.t)


def active_scores(spark: SparkSession, data_dir: str, t=None, units=None) -> DataFrame:
    return _Ward(spark, data_dir, t, units).active().select(*REGISTRY_OUT)


def latest_score(spark: SparkSession, data_dir: str, t=None, units=None) -> DataFrame:
    return _Ward(spark, data_dir, t, units).latest().select("bed_label", "calc_time", "encounter_id", "score")


def ward_band_counts(spark: SparkSession, data_dir: str, t=None, units=None) -> DataFrame:
    w = _Ward(spark, data_dir, t, units)
    return analytics.ward_band_counts(w.census, analytics.unit_latest(w.registry, w.census), w.units)


def cohort_score_stats(spark: SparkSession, data_dir: str, t=None, units=None) -> DataFrame:
    w = _Ward(spark, data_dir, t, units)
    return analytics.cohort_score_stats(w.census, analytics.unit_latest(w.registry, w.census), w.units)


def _count(spark, data_dir, name, t=None, units=None):
    w = _Ward(spark, data_dir, t, units)
    return w.counts().select("unit_id", F.col(f"n_{name}").alias("n"))


def count_ventilated(spark: SparkSession, data_dir: str, t=None, units=None) -> DataFrame:
    return _count(spark, data_dir, "ventilated", t, units)


def count_on_vasopressor(spark: SparkSession, data_dir: str, t=None, units=None) -> DataFrame:
    return _count(spark, data_dir, "vasopressor", t, units)


def count_dialysed(spark: SparkSession, data_dir: str, t=None, units=None) -> DataFrame:
    return _count(spark, data_dir, "dialysed", t, units)


def count_febrile(spark: SparkSession, data_dir: str, t=None, units=None) -> DataFrame:
    return _count(spark, data_dir, "febrile", t, units)


def cohort_prevalence(spark: SparkSession, data_dir: str, t=None, units=None) -> DataFrame:
    w = _Ward(spark, data_dir, t, units)
    return analytics.cohort_prevalence(w.counts(), w.census)


def bed_board(spark: SparkSession, data_dir: str, t=None, units=None) -> DataFrame:
    w = _Ward(spark, data_dir, t, units)
    beds = cohort.bed_inventory(w.tb.bed_stays, w.tb.score_log, units)
    return analytics.bed_board(beds, w.census, w.registry).select("bed_label", "occupied", "encounter_id", "calc_time", "score", "band")


def ward_dashboard(spark: SparkSession, data_dir: str, t=None, units=None) -> DataFrame:
    """One row of ward indicators per unit; also writes the bed board and per-bed trends."""
    w = _Ward(spark, data_dir, t, units, until_t=True)
    latest = analytics.unit_latest(w.registry, w.census)
    summary = analytics.ward_summary(
        w.census, analytics.ward_band_counts(w.census, latest, w.units), analytics.cohort_score_stats(w.census, latest, w.units), w.counts()
    )
    out_dir = run_dir(spark, "ward_dashboard")
    beds = cohort.bed_inventory(w.tb.bed_stays, w.tb.score_log, units)
    analytics.bed_board(beds, w.census, w.registry).write.mode("overwrite").parquet(os.path.join(out_dir, "bed_board"))
    trend = analytics.score_delta(analytics.recent_points(w.registry))
    trend.write.mode("overwrite").parquet(os.path.join(out_dir, "recent_points"))
    analytics.weighted_subscores(w.registry).write.mode("overwrite").parquet(os.path.join(out_dir, "organ_profile"))
    summary.write.mode("overwrite").parquet(os.path.join(out_dir, "summary"))
    return spark.read.parquet(os.path.join(out_dir, "summary"))


def scan_score_csv(spark: SparkSession, path: str) -> DataFrame:
    """Typed rows of a ';' score file; the count of skipped lines is written beside the run."""
    rows, skipped = read_score_csv(spark, path)
    skipped.write.mode("overwrite").parquet(os.path.join(run_dir(spark, "scan_score_csv"), "skipped"))
    return rows


# ---------------------------------------------------------------- training examples and metrics

class _Examples:
    """Labelled windows: each outcome of label L gives the offset-0 window of its encounter at anchor_ts."""

    def __init__(self, spark: SparkSession, data_dir: str, label: str = "global", spec_name: str = "shipped"):
        from wardline.plans.windows import encounter_requests

        self.spark = spark
        self.tb = _tables(spark, data_dir)
        self.label = label
        self.spec = _spec(self.tb, spec_name)
        self.outcomes = self.tb.outcomes.where(F.col("label") == label)
        req = sweeps_plan.unique_requests(encounter_requests(self.tb, self.outcomes, "anchor_ts"))
        self.build = build_windows(self.tb, req, self.spec, (0,))
        self.windows = self.build.windows
        self._dir = run_dir(spark, f"examples-{label}")

    def model(self):
        found = [m for m in _models(self.tb) if m.label == self.label]
        if not found:
            raise ValueError(f"no fitted model labelled {self.label!r}")
        return found[0]

    def scored(self) -> DataFrame:
        """outcome_id, label, y, z (logit), p (calibrated), error; written once and read back."""
        m = self.model()
        logits = scoring.calibrate(scoring.window_logits(self.windows, self.spec.columns, [m]), [m])
        o = self.outcomes.select("outcome_id", "encounter_id", F.col("anchor_ts").alias("ref_ts"), "label", "y")
        j = o.join(logits.drop("label"), ["encounter_id", "ref_ts"], "left")
        out = j.select("outcome_id", "label", "y", F.col("logit").alias("z"), "p", "error")
        path = os.path.join(self._dir, "scored")
        out.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def split(self, ratio: float = 0.2, seed: int = 42) -> DataFrame:
        from wardline.operators.training import stratified_split as split

        return split(self.outcomes.select("outcome_id", "label", "y"), ratio, seed)


def stratified_split(spark: SparkSession, data_dir: str, label: str = "global", ratio: float = 0.2, seed: int = 42) -> DataFrame:
    from wardline.operators.training import stratified_split as split

    tb = _tables(spark, data_dir)
    o = tb.outcomes.where(F.col("label") == label).select("outcome_id", "y")
    return split(o, ratio, seed).select("outcome_id", "y", "split")


def class_weight(spark: SparkSession, data_dir: str, label: str = "global", ratio: float = 0.2, seed: int = 42) -> DataFrame:
    from wardline.operators.training import class_weight as cw
    from wardline.operators.training import stratified_split as split

    tb = _tables(spark, data_dir)
    o = tb.outcomes.where(F.col("label") == label).select("outcome_id", "label", "y")
    return cw(split(o, ratio, seed))


def weighted_log_loss(spark: SparkSession, data_dir: str, label: str = "global", pos_weight: float | None = None) -> DataFrame:
    from wardline.operators.training import class_weight as cw
    from wardline.operators.training import weighted_log_loss as wll

    ex = _Examples(spark, data_dir, label)
    scored = ex.scored()
    if pos_weight is None:
        w = cw(ex.split()).select("label", F.coalesce(F.col("pos_weight"), F.lit(1.0)).alias("_w"))
        scored = scored.join(F.broadcast(w), "label", "left").withColumn("_w", F.coalesce(F.col("_w"), F.lit(1.0)))
    else:
        scored = scored.withColumn("_w", F.lit(float(pos_weight)))
    return wll(scored, F.col("_w"))


def roc_auc(spark: SparkSession, data_dir: str, label: str = "global") -> DataFrame:
    from wardline.operators.training import roc_auc as auc

    return auc(_Examples(spark, data_dir, label).scored())


def brier_score(spark: SparkSession, data_dir: str, label: str = "global") -> DataFrame:
    from wardline.operators.training import brier_score as brier

    return brier(_Examples(spark, data_dir, label).scored())


def fit_temperature(spark: SparkSession, data_dir: str, label: str = "global") -> DataFrame:
    from wardline.operators.training import fit_temperature as fit

    ex = _Examples(spark, data_dir, label)
    val = ex.split().where(F.col("split") == "val").select("outcome_id")
    scored = ex.scored().join(val, "outcome_id", "left_semi")
    res = fit(scored)
    return spark.createDataFrame([(label, float(res.temperature), float(res.loss))], "label string, temperature double, loss double")


def validate_dataset(spark: SparkSession, data_dir: str, label: str = "global") -> DataFrame:
    """Shape, feature count, binary labels, both classes and finite values of the labelled windows."""
    ex = _Examples(spark, data_dir, label)
    return _validation(ex)


def _validation(ex: "_Examples") -> DataFrame:
    from wardline.operators.training import validate_windows

    return validate_windows(ex.windows, ex.outcomes.withColumnRenamed("anchor_ts", "ref_ts"), ex.spec.columns)


def evaluate_model(spark: SparkSession, data_dir: str, label: str = "global", detail: bool = True) -> DataFrame:
    """Probability range, non-finite counts, AUC and Brier score of one model on its labelled windows."""
    from wardline.operators.training import brier_score as brier
    from wardline.operators.training import roc_auc as auc

    ex = _Examples(spark, data_dir, label)
    failed = _validation(ex).where(~F.col("passed")).collect()
    if failed:
        raise ValueError(f"examples fail validation: {[r['check'] for r in failed]}")
    scored = ex.scored()
    if detail:
        scored.select("outcome_id", "y", "z", "p").write.mode("overwrite").parquet(os.path.join(ex._dir, "detail"))
    p = F.col("p")
    finite = p.isNotNull() & ~F.isnan(p) & (F.abs(p) != F.lit(float("inf")))
    base = scored.groupBy("label").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(p.isNull() | F.isnan(p)).alias("n_nan"),
        F.count_if(p.isNotNull() & (F.abs(p) == F.lit(float("inf")))).alias("n_inf"),
        F.min(F.when(finite, p)).alias("min_p"), F.max(F.when(finite, p)).alias("max_p"), F.avg(F.when(finite, p)).alias("mean_p"),
    )
    return base.join(auc(scored).select("label", "auc"), "label").join(brier(scored).select("label", "brier"), "label")


def threshold_report(spark: SparkSession, data_dir: str, spec_name: str = "shipped") -> DataFrame:
    """Alarms caught and raised falsely at every threshold, for each fitted model with outcomes, to choose severity bands."""
    from wardline.operators.training import threshold_report as report
    from wardline.plans.windows import encounter_requests

    tb = _tables(spark, data_dir)
    spec = _spec(tb, spec_name)
    models = [m for m in _models(tb) if not tb.outcomes.where(F.col("label") == m.label).isEmpty()]
    outcomes = tb.outcomes.where(F.col("label").isin([m.label for m in models]))
    asked = sweeps_plan.unique_requests(encounter_requests(tb, outcomes, "anchor_ts"))
    windows = build_windows(tb, asked, spec, (0,)).windows
    chances = scoring.calibrate(scoring.window_logits(windows, spec.columns, models), models).select("encounter_id", F.col("ref_ts").alias("anchor_ts"), "label", "p")
    return report(outcomes.join(chances, ["encounter_id", "anchor_ts", "label"]))


def recalibrate_temperature(spark: SparkSession, data_dir: str, label: str = "global") -> DataFrame:
    """Refit one model's temperature on its labelled windows and write the updated model row."""
    from wardline.operators.training import fit_temperature as fit
    from wardline.operators.training import mean_loss_at

    ex = _Examples(spark, data_dir, label)
    m = ex.model()
    scored = ex.scored()
    res = fit(scored)
    before = mean_loss_at(scored, m.effective_temperature)
    after = mean_loss_at(scored, res.temperature)
    if before is not None and after is not None and after > before:
        after, new_t = before, m.effective_temperature
    else:
        new_t = res.temperature
    row = ex.tb.score_models.where(F.col("label") == label).withColumn("temperature", F.lit(float(new_t)))
    row.write.mode("overwrite").parquet(os.path.join(ex._dir, "model"))
    return spark.createDataFrame(
        [(label, m.temperature, float(new_t), before, after)],
        "label string, old_temperature double, temperature double, loss_before double, loss_after double",
    )


def train_sequence_model(spark: SparkSession, data_dir: str, label: str = "global", spec_name: str = "shipped",
                         seed: int = 42, max_epochs: int = 100) -> DataFrame:
    """Train, calibrate and publish a recurrent model for one label from its labelled windows."""
    from wardline.plans import training as tr

    ex = _Examples(spark, data_dir, label, spec_name)
    ex.windows = history.matrix_rows(materialize(ex.build.matrices, "windows"), ex.spec.columns)
    bad = _validation(ex).where(~F.col("passed")).collect()
    if bad:
        raise ValueError(f"examples fail validation: {[r['check'] for r in bad]}")
    cfg = tr.TrainConfig(seed=seed, max_epochs=max_epochs)
    split = ex.split(cfg.val_ratio, seed)
    keys = split.join(ex.outcomes.select("outcome_id", "encounter_id", F.col("anchor_ts").alias("ref_ts")), "outcome_id")
    res = tr.train(ex.windows, keys, ex.spec.columns, cfg, ex._dir, label)
    row = tr.model_row(spark, res).drop("n_train", "n_val")
    row.write.mode("overwrite").parquet(os.path.join(ex._dir, "model"))
    return spark.read.parquet(os.path.join(ex._dir, "model"))


def train_model_pack(spark: SparkSession, data_dir: str, spec_name: str = "shipped", seed: int = 42, **settings) -> DataFrame:
    """Train the standard network for every label with outcomes and publish the models as one table.

    ``settings`` replace those of ``PACK_CONFIG``, such as ``hidden_size``.  Histories and splits are written beside the models.
    """
    from wardline.plans import training as tr
    from wardline.plans.windows import encounter_requests

    tb = _tables(spark, data_dir)
    spec = _spec(tb, spec_name)
    asked = materialize(sweeps_plan.unique_requests(encounter_requests(tb, tb.outcomes, "anchor_ts")), "requests")
    windows = history.matrix_rows(materialize(build_windows(tb, asked, spec).matrices, "windows"), spec.columns)
    folder = run_dir(spark, "model_pack")
    rows = tr.train_pack(windows, tb.outcomes.withColumnRenamed("anchor_ts", "ref_ts"), spec, replace(tr.PACK_CONFIG, seed=seed, **settings), folder)
    models = reduce(DataFrame.unionByName, rows) if rows else spark.createDataFrame([], tr.MODEL_SCHEMA)
    models.write.mode("overwrite").parquet(os.path.join(folder, "models"))
    return spark.read.parquet(os.path.join(folder, "models"))


def fine_tune_model(spark: SparkSession, data_dir: str, label: str = "global", spec_name: str = "shipped",
                    last_k_layers: int = 1, train_head: bool = True, reinit_output: bool = False) -> DataFrame:
    """Adapt a fitted model to the labelled windows by retraining its last recurrent layers (and head); publish it."""
    from wardline.plans import training as tr

    ex = _Examples(spark, data_dir, label, spec_name)
    pack = ex.model()
    cfg = tr.FineTuneConfig(last_k_layers=last_k_layers, train_head=train_head, reinit_output=reinit_output)
    split = ex.split(cfg.val_ratio, cfg.seed)
    keys = split.join(ex.outcomes.select("outcome_id", "encounter_id", F.col("anchor_ts").alias("ref_ts")), "outcome_id")
    weights, t, val_auc = tr.fine_tune(ex.windows, keys, ex.spec.columns, pack, cfg, ex._dir)
    wschema = "array<struct<name:string,shape:array<int>,values:array<double>>>"
    packed = [(k, [int(s) for s in v.shape], [float(x) for x in v.ravel()]) for k, v in weights.items()]
    wdf = spark.createDataFrame([(label, packed)], f"label string, w {wschema}")
    row = (ex.tb.score_models.where(F.col("label") == label).drop("weights")
           .withColumn("temperature", F.lit(float(t))).withColumn("val_auc", F.lit(float(val_auc)))
           .join(wdf, "label").withColumnRenamed("w", "weights"))
    row.write.mode("overwrite").parquet(os.path.join(ex._dir, "model"))
    return spark.read.parquet(os.path.join(ex._dir, "model"))


# ---------------------------------------------------------------- operational views

def unit_occupancy_hourly(spark: SparkSession, data_dir: str, start=None, end=None, units=None) -> DataFrame:
    """Occupied beds, admissions and discharges per unit and hour; by default all hours of the stays."""
    tb = _tables(spark, data_dir)
    if start is None or end is None:
        first, last = stay_hours(tb)
        # One hour more: each hour counts the discharges of the hour before.
        start, end = start or first, end or last + timedelta(hours=1)
    return analytics.unit_occupancy_hourly(tb.bed_stays, start, end, units)


def score_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay between charting and entry per source and chart hour: how late rows reach a sweep."""
    tb = _tables(spark, data_dir)
    return analytics.entry_latency(tb.assessments, tb.lab_results)
