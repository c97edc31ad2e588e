"""Sliding four-hour bedside indicators over arriving observation rows.

Windows are [start, start + 4 h) on chart time, starting on every whole UTC
hour.  The stream carries a watermark of ``lateness`` on chart time, so a row
charted up to that long before the newest one still lands in its windows,
and a window is emitted once, when the watermark passes its end.

Distinct patients per window are counted in two stateful steps, both keyed
by the window: first one row per (window, encounter) holding that patient's
flags, then the per-window sums.  Repeated rows change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.operators.analytics import INDICATORS, indicator_flags
from wardline.operators.lookup import lookup_hint
from wardline.operators.observations import dictionary_by_pair
from wardline.spec import FeatureSpec

WINDOW = "4 hours"
SLIDE = "1 hour"


def indicator_windows(rows: DataFrame, stays: DataFrame, code_dictionary: DataFrame, spec: FeatureSpec,
                      units=None, lateness: str = "48 hours") -> DataFrame:
    """Streaming (or batch) canonical rows -> (window_start, window_end, n_ventilated, ...)."""
    s = stays if units is None else stays.where(F.col("unit_id").isin(list(units) if not isinstance(units, int) else [units]))
    patients = s.select("encounter_id").distinct()
    d = dictionary_by_pair(code_dictionary).withColumnRenamed("dict_prop", "prop_name").withColumnRenamed("dict_label", "label")
    marked = rows.withWatermark("chart_ts", lateness)
    decoded = (
        marked.drop("prop_name")
        .join(lookup_hint(code_dictionary)(d), ["attribute_id", "intervention_id"])
        .join(lookup_hint(patients)(patients), "encounter_id", "left_semi")
    )
    flags = indicator_flags(spec)
    any_flag = F.lit(False)
    for k in INDICATORS:
        any_flag = any_flag | flags[k]
    qualifying = decoded.select(
        "encounter_id", "chart_ts", *[F.coalesce(flags[k], F.lit(False)).cast("int").alias(k) for k in INDICATORS]
    ).where(F.greatest(*[F.col(k) for k in INDICATORS]) > 0)
    per_patient = qualifying.groupBy(F.window("chart_ts", WINDOW, SLIDE).alias("window"), "encounter_id").agg(
        *[F.max(k).alias(k) for k in INDICATORS]
    )
    per_window = per_patient.groupBy("window").agg(*[F.sum(k).cast("long").alias(f"n_{k}") for k in INDICATORS])
    return per_window.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), *[f"n_{k}" for k in INDICATORS]
    )


def run_indicator_stream(rows: DataFrame, stays: DataFrame, code_dictionary: DataFrame, spec: FeatureSpec,
                         out_path: str, checkpoint: str, units=None, lateness: str = "48 hours", available_now: bool = True):
    """Start the stream into a Parquet sink (exactly once through its checkpoint)."""
    out = indicator_windows(rows, stays, code_dictionary, spec, units, lateness)
    writer = (out.writeStream.outputMode("append").format("parquet")
              .option("path", out_path).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
