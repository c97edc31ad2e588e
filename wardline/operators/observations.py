"""The canonical long observation table and its decoding and routing.

Three sources (bedside assessments, lab results, medications) become one long
table ``(source, row_id, encounter_id, chart_ts, ...)``.  Resent copies share
their row id and are dropped; NaN becomes NULL; nothing else is changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions.columns import nan_to_null
from wardline.operators.lookup import lookup_hint
from wardline.spec import FeatureSpec

CANONICAL_COLUMNS = [
    "source", "row_id", "encounter_id", "chart_ts", "entered_ts", "attribute_id", "intervention_id",
    "prop_name", "value_number", "value_string",
]


def canonical_observations(assessments: DataFrame | None, lab_results: DataFrame | None, medications: DataFrame | None) -> DataFrame:
    """Union of the sources in one layout, copies not yet removed; a source given as None is skipped."""
    null_s = F.lit(None).cast("string")
    a = lab = m = None
    if assessments is not None:
        a = assessments.select(
            F.lit("assessments").alias("source"), F.col("obs_id").alias("row_id"), "encounter_id", "chart_ts",
            "entered_ts", "attribute_id", "intervention_id", null_s.alias("prop_name"),
            nan_to_null(F.col("value_number")).alias("value_number"), "value_string",
        )
    if lab_results is not None:
        lab = lab_results.select(
            F.lit("lab_results").alias("source"), F.col("result_id").alias("row_id"), "encounter_id", "chart_ts",
            "entered_ts", "attribute_id", "intervention_id", null_s.alias("prop_name"),
            nan_to_null(F.col("value_number")).alias("value_number"), null_s.alias("value_string"),
        )
    if medications is not None:
        m = medications.select(
            F.lit("medications").alias("source"), F.col("med_id").alias("row_id"), "encounter_id", "chart_ts",
            F.lit(None).cast("timestamp").alias("entered_ts"), "attribute_id", "intervention_id", "prop_name",
            nan_to_null(F.col("value_number")).alias("value_number"), null_s.alias("value_string"),
        )
    parts = [df for df in (a, lab, m) if df is not None]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_observations(assessments: DataFrame, lab_results: DataFrame, medications: DataFrame) -> DataFrame:
    """One row per (source, row_id): resent copies removed, NaN turned into NULL."""
    return canonical_observations(assessments, lab_results, medications).dropDuplicates(["source", "row_id"])


def duplicate_report(assessments: DataFrame, lab_results: DataFrame, medications: DataFrame) -> DataFrame:
    """Rows read, distinct rows kept and copies dropped, per source."""
    obs = canonical_observations(assessments, lab_results, medications)
    return obs.groupBy("source").agg(
        F.count(F.lit(1)).alias("rows_read"), F.count_distinct("row_id").alias("rows_kept")
    ).withColumn("rows_dropped", F.col("rows_read") - F.col("rows_kept"))


def dictionary_by_pair(code_dictionary: DataFrame) -> DataFrame:
    """The dictionary keyed on (attribute_id, intervention_id); a pair listed twice counts once."""
    return (
        code_dictionary.where(F.col("attribute_id").isNotNull())
        .groupBy("attribute_id", "intervention_id")
        .agg(F.min("prop_name").alias("dict_prop"), F.min("label").alias("dict_label"))
    )


def dictionary_by_attribute(code_dictionary: DataFrame) -> DataFrame:
    """The dictionary keyed on attribute_id alone, each attribute counted once."""
    return (
        code_dictionary.where(F.col("attribute_id").isNotNull())
        .groupBy("attribute_id")
        .agg(F.min("prop_name").alias("dict_prop"), F.min("label").alias("dict_label"))
    )


def decode(obs: DataFrame, code_dictionary: DataFrame) -> DataFrame:
    """Attach dictionary names on both ids; rows without a matching pair are dropped.

    The dictionary is broadcast when its row count is within the lookup
    bound (a shuffle join otherwise).  The row's own
    property name (medications) is kept as ``row_prop``; ``code`` is the name
    the spec lists: the label for medications, the property name otherwise.
    """
    d = lookup_hint(code_dictionary)(dictionary_by_pair(code_dictionary))
    out = obs.withColumnRenamed("prop_name", "row_prop").join(d, ["attribute_id", "intervention_id"])
    return (
        out.withColumnRenamed("dict_prop", "prop_name")
        .withColumnRenamed("dict_label", "label")
        .withColumn("code", F.when(F.col("source") == "medications", F.col("label")).otherwise(F.col("prop_name")))
    )


def route(decoded: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Tag each decoded row with the spec features (and tiers) its code feeds.

    One row per (observation, feature); codes the spec does not list are
    dropped.  The routing table is small and fixed, hence broadcast.
    """
    routes = F.broadcast(spec.routes(decoded.sparkSession))
    return decoded.join(routes, ["source", "code"])


def cutoff_asof(obs: DataFrame, census: DataFrame) -> DataFrame:
    """Observations a score at ref_ts may use: patients present, charted at or before ref_ts.

    ``census`` holds (encounter_id, ref_ts, ...).  The entry time is not used.
    """
    c = census.select("encounter_id", "ref_ts").dropDuplicates()
    return obs.join(c, "encounter_id").where(F.col("chart_ts") <= F.col("ref_ts"))


def relevant_rows(obs: DataFrame, requests: DataFrame) -> DataFrame:
    """Observations of the requested encounters up to their latest reference time, de-duplicated.

    Rows are hash-partitioned once on (encounter, clock hour): a busy
    encounter is spread over its hours, and de-duplication, the
    per-timestamp aggregation and the clock-hour source preference all run
    inside these partitions.  Nothing here depends on a particular
    reference time, so each row is read and aggregated once however many
    times (sweeps, trajectory offsets, backfill hours) ask for it.
    """
    last = requests.groupBy("encounter_id").agg(F.max("ref_ts").alias("_last_ref"))
    rows = obs.join(last, "encounter_id").where(F.col("chart_ts") <= F.col("_last_ref")).drop("_last_ref")
    rows = rows.withColumn("clock_hour", F.date_trunc("hour", F.col("chart_ts")))
    keys = ["encounter_id", "clock_hour"]
    return rows.repartition(*keys).dropDuplicates(keys + ["source", "row_id"])


def in_context(obs: DataFrame, requests: DataFrame) -> DataFrame:
    """Row-level observations of each request (encounter_id, ref_ts, in_ts), cut off at ref_ts."""
    r = requests.select("encounter_id", "ref_ts", "in_ts")
    return relevant_rows(obs, requests).join(r, "encounter_id").where(F.col("chart_ts") <= F.col("ref_ts"))


def filter_by_intervention(
    medications: DataFrame, code_dictionary: DataFrame, drug_labels: list[str], props: list[str]
) -> DataFrame:
    """Medication rows whose intervention carries a listed drug label and whose property is listed.

    A semi join on intervention_id: a row appears at most once however many
    dictionary rows match, and attribute_id is not used.
    """
    ids = code_dictionary.where(F.col("label").isin(list(drug_labels))).select("intervention_id").distinct()
    return medications.where(F.col("prop_name").isin(list(props))).join(lookup_hint(code_dictionary)(ids), "intervention_id", "left_semi")


def is_listed(c: Column, values) -> Column:
    values = list(values)
    return c.isin(values) if values else F.lit(False)
