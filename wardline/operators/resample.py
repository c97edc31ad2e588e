"""From per-timestamp values to hourly windows anchored on the last measured hour.

Hours count from the start of the current stay.  The anchor (hour 0) is the
last measured hour minus an offset, not the reference time.  Values are
bucketed once per absolute hour and only then shifted by each offset, so a
trajectory of several offsets costs one aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardline.functions.columns import hours_between_floor
from wardline.functions.window_rows import densify, per_request
from wardline.session import ship_package
from wardline.spec import FeatureSpec

REQ_KEYS = ["encounter_id", "ref_ts"]
WINDOW_KEYS = ["encounter_id", "ref_ts", "hour_offset"]
WINDOW_HOURS = 24


def hours_since_admission(values: DataFrame) -> DataFrame:
    """Whole hours from the stay's in_ts to each timestamp, negative before admission."""
    return values.withColumn("hour", hours_between_floor(F.col("ts"), F.col("in_ts")))


def static_columns(spec: FeatureSpec) -> list[str]:
    return [c for e in spec.active if e.effective_kind == "column_value" for c in e.out_columns]


def hourly_buckets(points: DataFrame, spec: FeatureSpec, keys: list[str]) -> DataFrame:
    """One row per key and whole hour since in_ts, each column combined by its agg_method.

    ``points`` are wide values per timestamp with ``in_ts`` among the keys;
    ``observed`` is false for points that are no observation (the age).  A sum without a value stays NULL here.
    """
    aggs = []
    for c, e in ((c, spec.column_entry()[c]) for c in spec.columns):
        v = F.col(c) if c in points.columns else F.lit(None).cast("double")
        method = (e.agg_method or "median").lower()
        combined = {"max": F.max, "sum": F.sum, "first": lambda x: F.min_by(x, F.when(x.isNotNull(), F.col("chart_ts")))}.get(method, F.median)(v)
        aggs.append(combined.cast("double").alias(c))
    seen = F.when(F.col("observed"), F.col("chart_ts"))
    hour = hours_between_floor(F.col("chart_ts"), F.col("in_ts"))
    return points.withColumn("hour", hour).groupBy(*keys, "hour").agg(
        *aggs, F.count(seen).alias("_n_obs"), F.max(seen).alias("_last_obs"), F.max("chart_ts").alias("_last_ts")
    )


def zero_sums(hourly: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Sums of hours that hold only other columns become 0."""
    return hourly.fillna(0.0, [c for c, e in spec.column_entry().items() if e.sums])


FACT_COLUMNS = ["n_observed", "last_observed_ts", "last_feature_ts"]


def anchor_hours(hourly: DataFrame, offsets=(0,)) -> DataFrame:
    """rel_hour = hour - (max hour - k) for each offset k; hours after the anchor are dropped.

    Also attaches per-request facts used by the scores: the number of
    distinct observed timestamps (the static point excluded), the latest of
    them, and the latest timestamp of any feature.  Rows that bring the facts
    and ``_max_hour`` of their request need no shuffle.
    """
    h = hourly
    if "_max_hour" not in h.columns:
        w = Window.partitionBy(*REQ_KEYS)
        facts = [F.sum("_n_obs").over(w).cast("int"), F.max("_last_obs").over(w), F.max("_last_ts").over(w)]
        h = h.select("*", F.max("hour").over(w).alias("_max_hour"), *[f.alias(c) for f, c in zip(facts, FACT_COLUMNS)])
    offs = F.array(*[F.lit(int(k)) for k in offsets])
    h = h.withColumn("hour_offset", F.explode(offs))
    h = h.withColumn("rel_hour", (F.col("hour") - (F.col("_max_hour") - F.col("hour_offset"))).cast("int"))
    return h.where(F.col("rel_hour") <= 0).drop("_max_hour", "_n_obs", "_last_obs", "_last_ts")


def window_facts(anchored: DataFrame) -> DataFrame:
    """One row per window with its request facts."""
    return anchored.groupBy(*WINDOW_KEYS).agg(
        F.first("in_ts").alias("in_ts"),
        F.min("rel_hour").alias("min_rel_hour"),
        F.first("n_observed").alias("n_observed"),
        F.first("last_observed_ts").alias("last_observed_ts"),
        F.first("last_feature_ts").alias("last_feature_ts"),
    )


def together(rows: DataFrame) -> DataFrame:
    """The rows with those of each request one after the other in one partition."""
    return rows.repartition(*REQ_KEYS).sortWithinPartitions(*REQ_KEYS)


def densify_grid(anchored: DataFrame, spec: FeatureSpec, compact: bool = False, grouped: bool = False) -> DataFrame:
    """Every hour from min(first hour, -23) to 0 for each window; added hours are NULL.

    With ``compact`` only the observed hours and the last 24 hours are kept.
    Imputation uses hour numbers, not row counts, so the last 24 hours come
    out the same while a long stay is not expanded hour by hour.  ``grouped``
    tells that the rows of each request already stand together; they are then
    expanded where they are.  The request facts are carried on every row.
    """
    ship_package(anchored.sparkSession)
    facts = [c for c in FACT_COLUMNS if c in anchored.columns]
    rows = anchored.select(*WINDOW_KEYS, F.col("rel_hour").cast("int").alias("rel_hour"), *spec.columns, *facts)
    rows, columns = rows if grouped else together(rows), spec.columns
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in rows.schema])
    return rows.mapInArrow(lambda it: per_request(it, lambda batch: densify(batch, columns, WINDOW_HOURS, compact)), schema)


def trailing_window(imputed: DataFrame) -> DataFrame:
    """The last 24 hours of each window, after imputation used the whole history."""
    return imputed.where(F.col("rel_hour").between(-(WINDOW_HOURS - 1), 0))


def derive_absence_flag(window: DataFrame, absent: str = "abs_dialyse", hdi: str = "dialyse_hdi", cvvhf: str = "dialyse_cvvhf") -> DataFrame:
    """No-dialysis flag = 1 when both mode columns are 0 (missing mode columns count as 0)."""
    h = F.coalesce(F.col(hdi), F.lit(0.0)) if hdi in window.columns else F.lit(0.0)
    c = F.coalesce(F.col(cvvhf), F.lit(0.0)) if cvvhf in window.columns else F.lit(0.0)
    return window.withColumn(absent, F.when((h == 0) & (c == 0), F.lit(1.0)).otherwise(F.lit(0.0)))


def feature_snapshot(windows: DataFrame, spec: FeatureSpec) -> DataFrame:
    """The hour-0 vector of each window, one row per column with its spec position."""
    at0 = windows.where(F.col("rel_hour") == 0)
    items = [F.struct(F.lit(c).alias("column_name"), F.lit(pos).alias("position"), F.lit(i).alias("_i"),
                      F.col(c).cast("double").alias("value"))
             for c, pos, i in spec.column_positions()]
    return at0.select(*WINDOW_KEYS, F.explode(F.array(*items)).alias("_x")).select(
        *WINDOW_KEYS, "_x.column_name", "_x.position", "_x.value"
    )
