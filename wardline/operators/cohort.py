"""Who is in which bed, and when.

Stays are half-open intervals [in_ts, out_ts); a NULL out_ts means the
patient is still there.  Placeholder beds (bed_id 1) and unlabelled stays
are not part of a ward census.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions.columns import nan_to_null

PLACEHOLDER_BED_ID = 1
DEFAULT_AGE = 60.0


def _in_unit(stays: DataFrame, units) -> DataFrame:
    if units is None:
        return stays
    if isinstance(units, int):
        units = [units]
    return stays.where(F.col("unit_id").isin(list(units)))


def _real_bed(stays_alias: str | None = None) -> Column:
    p = f"{stays_alias}." if stays_alias else ""
    return F.col(f"{p}bed_label").isNotNull() & (F.col(f"{p}bed_id") != F.lit(PLACEHOLDER_BED_ID))


def _open_at(t: Column, in_col: str = "in_ts", out_col: str = "out_ts") -> Column:
    return (F.col(in_col) <= t) & (F.col(out_col).isNull() | (F.col(out_col) > t))


def census_open(stays: DataFrame, now: datetime, units=None) -> DataFrame:
    """Stays still open: no exit, admitted at or before ``now``, real labelled bed."""
    return (
        _in_unit(stays, units)
        .where(F.col("out_ts").isNull() & (F.col("in_ts") <= F.lit(now)) & _real_bed())
        .select("stay_id", "encounter_id", "bed_id", "bed_label", "in_ts", "unit_id")
    )


def _time_span(requests: DataFrame, time_col: str):
    """(earliest, latest) of a request time column, as two driver-side scalars."""
    row = requests.agg(F.min(time_col).alias("lo"), F.max(time_col).alias("hi")).first()
    return row["lo"], row["hi"]


def _stays_by_day(stays: DataFrame, lo, hi) -> DataFrame:
    """Each stay once per UTC day it covers within [lo, hi], as column ``_day``.

    Used as the equi-key of interval joins: a request at time t can only
    match stays listed on t's day, so a request meets the stays of its unit
    open that day, not the unit's whole history.  Stays still open run to
    ``hi``; stays outside the span are dropped.
    """
    if lo is None:
        return stays.where(F.lit(False)).withColumn("_day", F.current_date())
    start = F.greatest(F.to_date(F.col("in_ts")), F.to_date(F.lit(lo)))
    end = F.least(F.to_date(F.coalesce(F.col("out_ts"), F.lit(hi))), F.to_date(F.lit(hi)))
    return (
        stays.where((F.col("in_ts") <= F.lit(hi)) & (F.col("out_ts").isNull() | (F.col("out_ts") > F.lit(lo))))
        .withColumn("_day", F.explode(F.sequence(start, F.greatest(start, end), F.expr("INTERVAL 1 DAY"))))
    )


def census_asof(stays: DataFrame, sweeps: DataFrame) -> DataFrame:
    """Stays occupying a real bed of each sweep's unit at the sweep's ``ref_ts``.

    ``sweeps`` holds (unit_id, ref_ts).  It is a small request table; adaptive
    execution broadcasts it when its measured size allows, and otherwise the
    join is a shuffle on unit_id.
    """
    w = sweeps.select("unit_id", "ref_ts").dropDuplicates()
    lo, hi = _time_span(w, "ref_ts")
    s = _stays_by_day(stays.where(_real_bed()), lo, hi).alias("s")
    w = w.withColumn("_day", F.to_date(F.col("ref_ts"))).alias("w")
    return (
        s.join(w, (F.col("s.unit_id") == F.col("w.unit_id")) & (F.col("s._day") == F.col("w._day")))
        .where(_open_at(F.col("w.ref_ts"), "s.in_ts", "s.out_ts"))
        .select(
            F.col("w.ref_ts").alias("ref_ts"), "s.stay_id", "s.encounter_id", "s.bed_id", "s.bed_label",
            "s.in_ts", F.col("s.unit_id").alias("unit_id"),
        )
    )


def census_hourly(stays: DataFrame, start: datetime, end: datetime, units=None) -> DataFrame:
    """The census at every whole UTC hour t in [start, end), for every unit.

    Each stay expands to the hours it covers, so the work is linear in the
    output and no stay is compared with hours outside its own interval.
    """
    s = _in_unit(stays, units).where(_real_bed())
    lo = F.greatest(F.lit(start), F.date_trunc("hour", F.col("in_ts") + F.expr("INTERVAL 1 HOUR") - F.expr("INTERVAL 1 MICROSECOND")))
    hi_excl = F.least(F.lit(end), F.coalesce(F.col("out_ts"), F.lit(end)))
    # last whole hour strictly before hi_excl
    hi = F.date_trunc("hour", hi_excl - F.expr("INTERVAL 1 MICROSECOND"))
    s = s.withColumn("_lo", lo).withColumn("_hi", hi).where(F.col("_lo") <= F.col("_hi"))
    return (
        s.withColumn("ref_ts", F.explode(F.sequence(F.col("_lo"), F.col("_hi"), F.expr("INTERVAL 1 HOUR"))))
        .where(_open_at(F.col("ref_ts")))
        .select("ref_ts", "stay_id", "encounter_id", "bed_id", "bed_label", "in_ts", "unit_id")
    )


def resolve_bed(stays: DataFrame, requests: DataFrame) -> DataFrame:
    """Find the occupant of the bed a free-text search names at each request's time.

    ``requests`` holds (request_id, unit_id, bed_query, ref_ts, hour_offset);
    the search time is ref_ts minus hour_offset hours.  The query is trimmed
    and lower-cased and matched as a substring of the lower-cased label; the
    shortest label wins, then the label, then the stay id.
    """
    r = (
        requests.where(F.col("bed_query").isNotNull())
        .withColumn("at_ts", F.col("ref_ts") - F.make_dt_interval(hours=F.col("hour_offset")))
        .withColumn("q", F.lower(F.trim(F.col("bed_query"))))
        .select("request_id", "unit_id", "ref_ts", "at_ts", "q")
    )
    lo, hi = _time_span(r, "at_ts")
    r = r.withColumn("_day", F.to_date(F.col("at_ts"))).alias("r")
    s = _stays_by_day(stays.where(F.col("bed_id") != F.lit(PLACEHOLDER_BED_ID)), lo, hi).alias("s")
    label = F.lower(F.col("s.bed_label"))
    cand = r.join(s, (F.col("r.unit_id") == F.col("s.unit_id")) & (F.col("r._day") == F.col("s._day"))).where(
        _open_at(F.col("r.at_ts"), "s.in_ts", "s.out_ts")
        & (label.contains(F.col("r.q")) | label.contains(F.concat(F.lit("0"), F.col("r.q"))))
    )
    w = Window.partitionBy("r.request_id").orderBy(F.length("s.bed_label"), F.col("s.bed_label"), F.col("s.stay_id"))
    return (
        cand.withColumn("_rk", F.row_number().over(w))
        .where(F.col("_rk") == 1)
        .select(
            "r.request_id", "r.ref_ts", "r.at_ts", "s.stay_id", "s.encounter_id", "s.bed_label", "s.in_ts",
            F.col("s.unit_id").alias("unit_id"),
        )
    )


def open_stay_for(stays: DataFrame, requests: DataFrame, time_col: str = "ref_ts") -> DataFrame:
    """For requests (encounter_id, time) the encounter's stay open at that time, latest admission first."""
    r = requests.alias("r")
    s = stays.select("stay_id", "encounter_id", "unit_id", "bed_label", "in_ts", "out_ts").alias("s")
    j = r.join(s, F.col("r.encounter_id") == F.col("s.encounter_id")).where(
        _open_at(F.col(f"r.{time_col}"), "s.in_ts", "s.out_ts")
    )
    keys = [F.col(f"r.{c}") for c in requests.columns]
    w = Window.partitionBy(*keys).orderBy(F.col("s.in_ts").desc(), F.col("s.stay_id").desc())
    return (
        j.withColumn("_rk", F.row_number().over(w))
        .where(F.col("_rk") == 1)
        .select(*keys, "s.stay_id", "s.unit_id", "s.bed_label", "s.in_ts")
    )


def bed_inventory(stays: DataFrame, score_log: DataFrame, units=None) -> DataFrame:
    """Beds of each unit for the ward board, with the score history as fallback.

    Real labelled beds whose label does not end in 'P' (recovery places),
    compared as stored.  When no unit in scope has such a bed, the labels seen
    in the score history are listed instead, each once (source 'history').
    """
    scoped = _in_unit(stays, units)
    census = (
        scoped.where(_real_bed() & ~F.upper(F.col("bed_label")).endswith("P"))
        .select("unit_id", "bed_label")
        .distinct()
        .withColumn("source", F.lit("census"))
    )
    if not census.isEmpty():
        return census
    first = scoped.agg(F.min("unit_id")).first()[0]
    unit = F.lit(first).cast(stays.schema["unit_id"].dataType)
    return score_log.where(F.col("bed_label").isNotNull()).select(unit.alias("unit_id"), "bed_label", F.lit("history").alias("source")).distinct()


def attach_demographics(stays: DataFrame, encounters: DataFrame) -> DataFrame:
    """Every encounter with a stay, its age (60 when unknown) and its first admission time."""
    first = stays.groupBy("encounter_id").agg(F.min("in_ts").alias("first_in_ts"))
    enc = encounters.where(F.col("encounter_id").isNotNull()).groupBy("encounter_id").agg(
        F.max(nan_to_null(F.col("age"))).alias("_age")
    )
    return first.join(enc, "encounter_id", "left").select(
        "encounter_id", F.coalesce(F.col("_age"), F.lit(DEFAULT_AGE)).alias("age"), "first_in_ts"
    )


def extract_static(stays: DataFrame, column: str = "age") -> DataFrame:
    """One point per encounter at the start of its first stay, carrying a stay column."""
    first = F.min_by(F.struct(F.col("in_ts"), F.col(column).cast("double").alias("v")), F.struct("in_ts", "stay_id"))
    return (
        stays.groupBy("encounter_id")
        .agg(first.alias("_f"))
        .select("encounter_id", F.col("_f.in_ts").alias("ts"), nan_to_null(F.col("_f.v")).alias("value"))
    )


def natural_bed_order(stays: DataFrame, units=None) -> DataFrame:
    """Ranks of bed labels as people read them, per unit.

    The census list sorts by the first digit run (none last), then label; the
    board sorts by all digits joined (none is 0), then label.
    """
    labels = _in_unit(stays, units).where(F.col("bed_label").isNotNull()).select("unit_id", "bed_label").distinct()
    first_run = F.regexp_extract("bed_label", r"([0-9]+)", 1)
    all_digits = F.regexp_replace("bed_label", r"[^0-9]", "")
    labels = labels.withColumn(
        "census_key", F.when(first_run != "", F.expr("try_cast(regexp_extract(bed_label, '([0-9]+)', 1) AS BIGINT)"))
    ).withColumn(
        "board_key",
        F.when(all_digits != "", F.expr("try_cast(regexp_replace(bed_label, '[^0-9]', '') AS BIGINT)")).otherwise(F.lit(0).cast("long")),
    )
    wc = Window.partitionBy("unit_id").orderBy(F.col("census_key").asc_nulls_last(), F.col("bed_label"))
    wb = Window.partitionBy("unit_id").orderBy(F.col("board_key"), F.col("bed_label"))
    return labels.select(
        "bed_label", "census_key", "board_key",
        F.row_number().over(wc).alias("census_rank"), F.row_number().over(wb).alias("board_rank"), "unit_id",
    )
