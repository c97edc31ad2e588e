"""Ward indicators: latest scores, severity bands, bedside prevalence, bed board, trends.

Everything is keyed by unit (and reference time), so one run serves every
unit of the hospital at once.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions.columns import hours_between, like_any, nan_to_null, parse_calc_time, round_half_up, severity_band
from wardline.operators.observations import canonical_observations, decode, is_listed
from wardline.sources.tables import SUBSCORE_COLUMNS, SUBSCORE_SYSTEMS
from wardline.spec import FeatureSpec

INDICATOR_HOURS = 4
FEVER_THRESHOLD = 38.3
# Ventilator-mode property fragments and the modes that do not count as invasive ventilation.
VENT_MODE_FRAGMENTS = ["VentMode", "Mode_ventilatoire"]
NON_INVASIVE_MODES = ["Veille", "VS"]
RECENT_POINTS = 6
INDICATORS = ["ventilated", "vasopressor", "dialysed", "febrile"]


def active_scores(registry: DataFrame, census: DataFrame, units: DataFrame) -> DataFrame:
    """Registry rows of the current patients; when no unit in scope has any, all rows, each once.

    ``units`` lists the unit ids in scope; the output carries unit_id (the
    smallest in scope for rows kept without a census).
    """
    enc = census.select("unit_id", "encounter_id").distinct()
    matched = registry.where(F.col("encounter_id").isNotNull()).join(enc, "encounter_id")
    if not census.isEmpty():
        return matched
    first = units.agg(F.min("unit_id")).first()[0]
    return registry.withColumn("unit_id", F.lit(first).cast(units.schema["unit_id"].dataType))


def latest_score(active: DataFrame) -> DataFrame:
    """Per unit and bed, the latest row with a score (NULL and NaN scores skipped)."""
    scored = active.where(nan_to_null(F.col("score")).isNotNull())
    last = F.max_by(F.struct("calc_time", "encounter_id", "score"), F.col("calc_time"))
    return scored.groupBy("unit_id", "bed_label").agg(last.alias("_l")).select(
        "unit_id", "bed_label", "_l.calc_time", "_l.encounter_id", "_l.score"
    )


def unit_latest(registry: DataFrame, census: DataFrame) -> DataFrame:
    """Latest scores per unit and bed; those of the whole registry, which stand for every empty unit, have a NULL unit_id."""
    present = registry.join(census.select("unit_id", "encounter_id").distinct(), "encounter_id")
    whole = registry.withColumn("unit_id", F.lit(None).cast(census.schema["unit_id"].dataType))
    return latest_score(present.unionByName(whole))


def _of_units(units: DataFrame, census: DataFrame, figures: DataFrame) -> DataFrame:
    """Each unit's figures by ``unit_latest`` rows: its own, or those of the whole registry when it is empty."""
    occupied = census.groupBy("unit_id").agg(F.count(F.lit(1)).alias("occupied"))
    keyed = units.select("unit_id").distinct().join(occupied, "unit_id", "left").withColumn("_of", F.when(F.col("occupied").isNotNull(), F.col("unit_id")))
    figures = figures.withColumnRenamed("unit_id", "_unit")
    return keyed.join(figures, F.col("_of").eqNullSafe(F.col("_unit")), "left")


def ward_band_counts(census: DataFrame, latest: DataFrame, units: DataFrame, watch: float = 0.40, critical: float = 0.70) -> DataFrame:
    """Beds per severity band and occupied beds of each unit; ``latest`` comes from ``unit_latest``."""
    band = severity_band(F.col("score"), watch, critical)
    counts = latest.groupBy("unit_id").agg(
        F.count_if(band == "critical").alias("n_critical"),
        F.count_if(band == "watch").alias("n_watch"),
        F.count_if(band == "stable").alias("n_stable"),
    )
    out = _of_units(units, census, counts)
    return out.select("unit_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ["occupied", "n_critical", "n_watch", "n_stable"]])


def cohort_score_stats(census: DataFrame, latest: DataFrame, units: DataFrame) -> DataFrame:
    """n, mean and population standard deviation of the latest bed scores per unit; ``latest`` comes from ``unit_latest``."""
    stats = latest.groupBy("unit_id").agg(
        F.count("score").alias("n"), F.avg("score").alias("mean_score"), F.stddev_pop("score").alias("sd_score")
    )
    return _of_units(units, census, stats).select("unit_id", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"), "mean_score", "sd_score")


def indicator_counts(
    assessments: DataFrame, medications: DataFrame, code_dictionary: DataFrame, census: DataFrame,
    units: DataFrame, spec: FeatureSpec, t: datetime | None = None,
) -> DataFrame:
    """Distinct patients per unit with a qualifying row in [ref_ts - 4 h, ref_ts], for four indicators.

    One scan of the two sources serves all four counts.  ``census`` holds
    (unit_id, ref_ts, encounter_id); when ``t`` is given the time range is also
    pushed to the Parquet scan.
    """
    empty_lab = assessments.select(
        F.col("obs_id").alias("result_id"), "encounter_id", "chart_ts", "entered_ts", "attribute_id", "intervention_id", "value_number"
    ).where(F.lit(False))
    a, m = assessments, medications
    if t is not None:
        lo = t - timedelta(hours=INDICATOR_HOURS)
        a = a.where(F.col("chart_ts").between(F.lit(lo), F.lit(t)))
        m = m.where(F.col("chart_ts").between(F.lit(lo), F.lit(t)))
    obs = canonical_observations(a, empty_lab, m)
    c = census.select("unit_id", "ref_ts", "encounter_id").distinct()
    rows = obs.join(c, "encounter_id").where(
        F.col("chart_ts").between(F.col("ref_ts") - F.expr(f"INTERVAL {INDICATOR_HOURS} HOURS"), F.col("ref_ts"))
    )
    rows = decode(rows, code_dictionary)
    flags = indicator_flags(spec)
    counts = rows.groupBy("unit_id").agg(
        *[F.count_distinct(F.when(flags[k], F.col("encounter_id"))).alias(f"n_{k}") for k in INDICATORS]
    )
    out = units.select("unit_id").distinct().join(counts, "unit_id", "left")
    return out.select("unit_id", *[F.coalesce(F.col(f"n_{k}"), F.lit(0)).cast("long").alias(f"n_{k}") for k in INDICATORS])


def _has_vent_mode() -> F.Column:
    return (F.col("source") == "assessments") & like_any(F.col("prop_name"), VENT_MODE_FRAGMENTS) & F.col("value_string").isNotNull()


def indicator_flags(spec: FeatureSpec) -> dict[str, F.Column]:
    """Row rules of the four bedside indicators, on decoded rows."""
    nad = spec.entry_for_column("nad_dose_poids")
    temp = spec.entry_for_column("temp")
    dial = spec.entry_for_kind("dialyse")
    is_a = F.col("source") == "assessments"
    vs = F.col("value_string")
    vent = _has_vent_mode()
    for mode in NON_INVASIVE_MODES:
        vent = vent & ~vs.ilike(f"%{mode}%")
    vn = F.col("value_number")
    return {
        "ventilated": vent,
        "vasopressor": (F.col("source") == "medications") & (vn > 0) & is_listed(F.col("label"), nad.codes if nad else []),
        "dialysed": is_a & is_listed(F.col("prop_name"), dial.codes if dial else []) & (vn > 0),
        "febrile": is_a & is_listed(F.col("prop_name"), temp.codes if temp else []) & (vn >= F.lit(FEVER_THRESHOLD)),
    }


def cohort_prevalence(counts: DataFrame, census: DataFrame) -> DataFrame:
    """The four indicators as percentages of occupied beds, one row per unit and indicator."""
    occ = census.groupBy("unit_id").agg(F.count(F.lit(1)).alias("occupied"))
    j = counts.join(occ, "unit_id", "left").withColumn("occupied", F.coalesce(F.col("occupied"), F.lit(0)).cast("long"))
    items = [F.struct(F.lit(k).alias("indicator"), F.col(f"n_{k}").alias("n")) for k in INDICATORS]
    out = j.select("unit_id", "occupied", F.explode(F.array(*items)).alias("_i")).select(
        "unit_id", "_i.indicator", "_i.n", "occupied"
    )
    return out.withColumn("pct", F.try_divide(F.lit(100.0) * F.col("n"), F.col("occupied")))


def weighted_subscores(registry: DataFrame) -> DataFrame:
    """Subscore x global score per row and system; systems never filled for a bed are dropped.

    The per-bed facts (latest time, which systems were ever filled) are a
    partial aggregation joined back on the bed, so a bed with a very long
    history is combined map-side instead of held whole by one window task.
    """
    facts = registry.groupBy("bed_label").agg(
        F.max("calc_time").alias("_latest"),
        *[F.max(F.col(c).isNotNull().cast("int")).alias(f"_has_{c}") for c in SUBSCORE_COLUMNS],
    )
    df = registry.join(facts, registry["bed_label"].eqNullSafe(facts["bed_label"])).drop(facts["bed_label"])
    items = [F.struct(F.lit(s).alias("system"), F.col(c).alias("sub"), F.col(f"_has_{c}").alias("has"))
             for s, c in zip(SUBSCORE_SYSTEMS, SUBSCORE_COLUMNS)]
    out = df.select("bed_label", "calc_time", "score", "_latest", F.explode(F.array(*items)).alias("_s"))
    return out.where(F.col("_s.has") == 1).select(
        "bed_label", "calc_time", F.col("_s.system").alias("system"),
        round_half_up(F.col("_s.sub") * F.col("score"), 4).alias("weighted"),
        (F.col("calc_time") == F.col("_latest")).alias("is_latest"),
    )


def recent_points(registry: DataFrame, n: int = RECENT_POINTS) -> DataFrame:
    """Each bed's ``n`` most recent points, rank 1 the newest."""
    w = Window.partitionBy("bed_label").orderBy(F.col("calc_time").desc())
    return registry.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n).select(
        "bed_label", "calc_time", "rank", "encounter_id", "score"
    )


def score_delta(points: DataFrame, legacy_sign: bool = False) -> DataFrame:
    """Score minus the next older point's score within each bed; legacy_sign reverses it."""
    w = Window.partitionBy("bed_label").orderBy("calc_time")
    delta = F.col("score") - F.lag("score").over(w)
    if legacy_sign:
        delta = -delta
    return points.select("bed_label", "calc_time", "score", delta.alias("delta"))


def local_time(log: DataFrame, zone: str = "Europe/Paris") -> DataFrame:
    """Score times shown in the ward's zone, with the offset each instant had."""
    p = log.withColumn("calc_time", parse_calc_time(F.col("calc_time"))).where(F.col("calc_time").isNotNull())
    return p.select(
        "write_seq", "calc_time",
        F.date_format(F.from_utc_timestamp(F.col("calc_time"), zone), "yyyy-MM-dd HH:mm:ss").alias("local_time"),
    )


def bed_board(beds: DataFrame, census: DataFrame, registry: DataFrame, watch: float = 0.40, critical: float = 0.70) -> DataFrame:
    """Every bed with occupancy, current patient, its latest registry row and band.

    ``beds`` holds (unit_id, bed_label).  A unit whose census is empty shows
    every bed occupied with the bed's latest registry row.
    """
    occ = census.groupBy("unit_id", "bed_label").agg(
        F.max_by("encounter_id", F.struct("in_ts", "stay_id")).alias("_enc")
    )
    has = census.select("unit_id").distinct().withColumn("_has", F.lit(True))
    b = beds.join(occ, ["unit_id", "bed_label"], "left").join(has, "unit_id", "left")
    b = b.withColumn("_has", F.coalesce(F.col("_has"), F.lit(False)))
    by_enc = registry.groupBy("bed_label", "encounter_id").agg(
        F.max_by(F.struct("calc_time", "score"), F.col("calc_time")).alias("_t1")
    ).withColumnRenamed("encounter_id", "_enc")
    by_bed = registry.groupBy("bed_label").agg(
        F.max_by(F.struct("calc_time", "score", "encounter_id"), F.col("calc_time")).alias("_t2")
    )
    j = b.join(by_enc, ["bed_label", "_enc"], "left").join(by_bed, "bed_label", "left")
    occupied = F.when(F.col("_has"), F.col("_enc").isNotNull()).otherwise(F.lit(True))
    enc = F.when(F.col("_has"), F.col("_enc")).otherwise(F.col("_t2.encounter_id"))
    calc = F.when(F.col("_has"), F.when(F.col("_enc").isNotNull(), F.col("_t1.calc_time"))).otherwise(F.col("_t2.calc_time"))
    score = F.when(F.col("_has"), F.when(F.col("_enc").isNotNull(), F.col("_t1.score"))).otherwise(F.col("_t2.score"))
    return j.select(
        "unit_id", "bed_label", occupied.alias("occupied"), enc.alias("encounter_id"), calc.alias("calc_time"),
        score.alias("score"), severity_band(score, watch, critical).alias("band"),
    )


def ward_summary(census: DataFrame, band_counts: DataFrame, stats: DataFrame, counts: DataFrame) -> DataFrame:
    """One row per unit: occupancy, band counts, score spread, bedside counts and percentages."""
    j = band_counts.join(stats.select("unit_id", "mean_score", "sd_score"), "unit_id", "left").join(counts, "unit_id", "left")
    pct = [F.try_divide(F.lit(100.0) * F.col(f"n_{k}"), F.col("occupied")).alias(f"{k}_pct") for k in INDICATORS]
    return j.select(
        "unit_id", "occupied", "n_critical", "n_watch", "n_stable", "mean_score", "sd_score",
        *[f"n_{k}" for k in INDICATORS], *pct,
    )


def unit_occupancy_hourly(stays: DataFrame, start: datetime, end: datetime, units=None) -> DataFrame:
    """Per unit and whole hour h in [start, end): beds occupied at h, admissions and discharges in [h - 1 h, h).

    Only real labelled beds count, as in the census.  Stays expand to the
    hours they cover, so the work follows the size of the output.
    """
    from wardline.operators.cohort import census_hourly

    s = stays if units is None else stays.where(F.col("unit_id").isin(list(units) if not isinstance(units, int) else [units]))
    real = s.where(F.col("bed_label").isNotNull() & (F.col("bed_id") != F.lit(1)))
    occ = census_hourly(s, start, end).groupBy("unit_id", F.col("ref_ts").alias("hour_ts")).agg(F.count(F.lit(1)).alias("occupied"))
    nxt = F.date_trunc("hour", F.col("_t")) + F.expr("INTERVAL 1 HOUR")
    ins = (real.select("unit_id", F.col("in_ts").alias("_t")).withColumn("hour_ts", nxt)
           .groupBy("unit_id", "hour_ts").agg(F.count(F.lit(1)).alias("admitted")))
    outs = (real.where(F.col("out_ts").isNotNull()).select("unit_id", F.col("out_ts").alias("_t")).withColumn("hour_ts", nxt)
            .groupBy("unit_id", "hour_ts").agg(F.count(F.lit(1)).alias("discharged")))
    hours = (s.select("unit_id").distinct()
             .withColumn("hour_ts", F.explode(F.sequence(F.lit(start), F.lit(end) - F.expr("INTERVAL 1 HOUR"), F.expr("INTERVAL 1 HOUR")))))
    out = hours.join(occ, ["unit_id", "hour_ts"], "left").join(ins, ["unit_id", "hour_ts"], "left").join(outs, ["unit_id", "hour_ts"], "left")
    return out.select("unit_id", "hour_ts", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ["occupied", "admitted", "discharged"]])


def entry_latency(assessments: DataFrame, lab_results: DataFrame) -> DataFrame:
    """How late rows are entered: per source and chart hour, count, median, 90th percentile and maximum
    delay in minutes, and the share entered more than an hour after charting.  Resent copies count once."""
    from wardline.operators.observations import canonical_observations

    obs = canonical_observations(assessments, lab_results, None).dropDuplicates(["source", "row_id"])
    delay = (F.unix_micros("entered_ts") - F.unix_micros("chart_ts")) / F.lit(60_000_000.0)
    rows = obs.where(F.col("entered_ts").isNotNull()).select("source", F.date_trunc("hour", "chart_ts").alias("chart_hour"), delay.alias("d"))
    return rows.groupBy("source", "chart_hour").agg(
        F.count(F.lit(1)).alias("n"),
        F.median("d").alias("median_delay_min"),
        F.percentile("d", 0.9).alias("p90_delay_min"),
        F.max("d").alias("max_delay_min"),
        F.avg((F.col("d") > 60).cast("double")).alias("late_share"),
    )


def stay_summary(stays: DataFrame, obs: DataFrame, code_dictionary: DataFrame, spec: FeatureSpec, scores: DataFrame, t: datetime) -> DataFrame:
    """Length, hours of ventilation and vasopressor, dialysis days and highest score of every stay in a real bed, until ``t``.

    A charted state holds until the next charting of that state, the end of the
    stay, or four hours, whichever comes first.  ``obs`` are canonical observations, ``scores`` the merged registry.
    """
    end = F.least(F.coalesce(F.col("out_ts"), F.lit(t)), F.lit(t))
    s = stays.where(F.col("bed_id") != 1).withColumn("end_ts", end).where("in_ts < end_ts").select("stay_id", "encounter_id", "unit_id", "in_ts", "end_ts")
    flags, drug = indicator_flags(spec), spec.entry_for_column("nad_dose_poids")
    dosed = (F.col("source") == "medications") & is_listed(F.col("label"), drug.codes if drug else []) & F.col("value_number").isNotNull()
    charted = {"ventilated": _has_vent_mode(), "vasopressor": dosed, "dialysed": flags["dialysed"]}
    states = F.array_compact(F.array(*[F.when(c, F.struct(F.lit(k).alias("state"), F.coalesce(flags[k], F.lit(False)).alias("on"))) for k, c in charted.items()]))
    rows = decode(obs.where(F.col("chart_ts") < F.lit(t)), code_dictionary).select("encounter_id", "chart_ts", F.explode(states).alias("s"))
    # One row per chart time before stays are joined, so that a busy patient is reduced where the rows stand.
    rows = rows.groupBy("encounter_id", "s.state", "chart_ts").agg(F.bool_or("s.on").alias("on"))
    rows = rows.join(s, "encounter_id").where("chart_ts >= in_ts AND chart_ts < end_ts")
    following = F.lead("chart_ts").over(Window.partitionBy("stay_id", "state").orderBy("chart_ts"))
    until = F.least(F.coalesce(following, "end_ts"), F.col("chart_ts") + F.make_dt_interval(hours=F.lit(INDICATOR_HOURS)), F.col("end_ts"))
    rows = rows.withColumn("hours", hours_between(F.col("chart_ts"), until)).where("on")
    found = rows.groupBy("stay_id").agg(
        *[F.sum(F.when(F.col("state") == k, F.col("hours"))).alias(f"{k}_hours") for k in ("ventilated", "vasopressor")],
        F.count_distinct(F.when(F.col("state") == "dialysed", F.to_date("chart_ts"))).alias("dialysis_days"),
    )
    peaks = scores.select("encounter_id", "calc_time", nan_to_null(F.col("score")).alias("score")).join(s, "encounter_id")
    peaks = peaks.where("calc_time >= in_ts AND calc_time < end_ts").groupBy("stay_id").agg(F.max("score").alias("peak_score"))
    out = s.join(found, "stay_id", "left").join(peaks, "stay_id", "left")
    return out.select(
        "stay_id", "encounter_id", "unit_id", hours_between(F.col("in_ts"), F.col("end_ts")).alias("los_hours"),
        *[F.coalesce(f"{k}_hours", F.lit(0.0)).alias(f"{k}_hours") for k in ("ventilated", "vasopressor")],
        F.coalesce("dialysis_days", F.lit(0)).cast("long").alias("dialysis_days"), "peak_score",
    )


def daily_drift(scores: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Spread of each model's probabilities per day of ``calc_time``, and the share of windows without one.

    ``columns`` names the column of each model's label.  Windows are counted per
    distinct probability first.  Probabilities are rounded, so these are few
    however many windows a day has, and only they meet for the exact percentiles.
    """
    each = F.explode(F.array(*(F.struct(F.lit(label).alias("label"), F.nanvl(c, F.lit(None).cast("double")).alias("p")) for label, c in columns.items())))
    rows = scores.select(F.to_date("calc_time").alias("day"), each.alias("of")).select("of.label", "day", "of.p")
    counts = rows.groupBy("label", "day", "p").agg(F.count("*").alias("n"))
    day, scored = Window.partitionBy("label", "day"), F.when(F.col("p").isNotNull(), F.col("n"))
    counts = counts.withColumn("mean", F.sum(F.col("p") * F.col("n")).over(day) / F.sum(scored).over(day))
    spread = F.sqrt(F.sum(F.pow(F.col("p") - F.col("mean"), 2) * F.col("n")) / F.sum(scored))
    days = counts.groupBy("label", "day").agg(
        F.sum("n").alias("n_windows"), F.coalesce(F.sum(F.when(F.col("p").isNull(), F.col("n"))), F.lit(0)).alias("n_failed"), F.first("mean").alias("mean_p"),
        spread.alias("sd_p"), F.min("p").alias("min_p"), F.percentile("p", [0.1, 0.5, 0.9], F.col("n")).alias("at"), F.max("p").alias("max_p"),
    )
    at = {name: F.col("at")[i].alias(name) for i, name in enumerate(("p10", "median_p", "p90"))}
    share = (F.col("n_failed") / F.col("n_windows")).alias("failed_share")
    return days.select("label", "day", "n_windows", "n_failed", share, "mean_p", "sd_p", "min_p", at["p10"], at["median_p"], at["p90"], "max_p")
