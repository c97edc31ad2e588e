"""Feature extraction: per-timestamp values of every spec column in one pass.

Input rows come from ``observations.relevant_rows``: the observations of the
requested encounters, de-duplicated and hash-partitioned on (encounter,
clock hour).  Both dictionary look-ups are broadcast joins (after a size
check) and the spec's
routing is a set of column expressions, so every extractor kind becomes a
conditional aggregate of a single ``groupBy`` on (encounter, clock hour,
chart time).  That grouping is covered by the input partitioning, as is the
clock-hour window of the invasive-source preference: the observations are
scanned, shuffled and aggregated once, whatever the number of features and
of reference times.

The result is wide (one row per timestamp, one nullable column per spec
column); ``to_long`` gives the ``(column_name, ts, value)`` form.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions.columns import like_any
from wardline.operators.lookup import bounded_ids, lookup_hint
from wardline.operators.observations import dictionary_by_attribute, dictionary_by_pair, is_listed
from wardline.spec import FeatureSpec, SpecEntry

ROW_KEYS = ["encounter_id", "clock_hour", "chart_ts"]
TS_KEYS = ["encounter_id", "ref_ts", "in_ts", "clock_hour", "chart_ts"]
LONG_COLUMNS = ["encounter_id", "ref_ts", "in_ts", "column_name", "ts", "value"]
FLOW_TO_FIO2_BASE = 21.0
FLOW_TO_FIO2_PER_LPM = 4.0
O2_DEVICE_FRAGMENT = "O2DeliveryInt"
DIALYSIS_TIERS = ("hdi", "cvvhf")


def decode_both(ctx: DataFrame, code_dictionary: DataFrame) -> DataFrame:
    """Attach the dictionary names found on both ids and on attribute_id alone (left joins,
    broadcast when the dictionary is within the lookup bound)."""
    hint = lookup_hint(code_dictionary)
    pair = dictionary_by_pair(code_dictionary)
    attr = dictionary_by_attribute(code_dictionary).select("attribute_id", F.col("dict_prop").alias("attr_prop"))
    out = (
        ctx.withColumnRenamed("prop_name", "row_prop")
        .join(hint(pair), ["attribute_id", "intervention_id"], "left")
        .join(hint(attr), "attribute_id", "left")
    )
    code = F.when(F.col("source") == "medications", F.col("dict_label")).otherwise(F.col("dict_prop"))
    return out.withColumn("code", code)


def _tier_of(e: SpecEntry, key: Column) -> Column:
    pairs = [x for i, c in enumerate(e.codes) for x in (F.lit(c), F.lit(e.tier_of(i)))]
    return F.try_element_at(F.create_map(*pairs), key) if pairs else F.lit(None).cast("string")


def dialysis_columns(entry: SpecEntry) -> tuple[str, str, str]:
    """(absence, intermittent, continuous) column names of a dialysis entry, in its declared order."""
    cols = list(entry.out_columns) + ["abs_dialyse", "dialyse_hdi", "dialyse_cvvhf"][len(entry.out_columns):]
    return cols[0], cols[1], cols[2]


class TimestampPlan:
    """Aggregates of the single pass, and the expressions applied after it.

    An expression may be a function of the keys within which it looks across
    the rows of one clock hour.
    """

    def __init__(self):
        self.aggs: list[Column] = []
        self.post: list[tuple[str, Column | Callable[[list[str]], Column]]] = []
        self._n = 0

    def agg(self, expr: Column) -> str:
        name = f"_a{self._n}"
        self._n += 1
        self.aggs.append(expr.alias(name))
        return name


def _standard(p: TimestampPlan, e: SpecEntry) -> None:
    col = e.out_columns[0]
    v = F.col("value_number")
    routed = (F.col("source") == e.source_table) & is_listed(F.col("code"), e.codes) & v.isNotNull()
    tier = _tier_of(e, F.col("code"))
    all_med = p.agg(F.median(F.when(routed, v)))
    if "INV" in e.code_tiers:
        kept_med = p.agg(F.median(F.when(routed & (tier.isNull() | (tier != "NON_INV")), v)))
        has_inv = p.agg(F.max(F.when(routed & (tier == "INV"), F.lit(1)).otherwise(F.lit(0))))

        def preferred(keys: list[str]) -> Column:
            hour_inv = F.max(F.col(has_inv)).over(Window.partitionBy(*keys))
            return F.when(hour_inv == 1, F.col(kept_med)).otherwise(F.col(all_med))

        p.post.append((col, preferred))
    else:
        p.post.append((col, F.col(all_med)))


def _text_flag(p: TimestampPlan, e: SpecEntry) -> None:
    cand = (
        (F.col("source") == "assessments")
        & F.col("value_string").isNotNull()
        & F.col("dict_prop").isNotNull()
        & like_any(F.col("dict_prop"), list(e.search_props))
    )
    pattern = e.exclusion_pattern or ""
    text = F.concat_ws(" ", F.col("dict_prop"), F.col("value_string"))
    excl = text.rlike("(?iu)" + pattern) if pattern else F.lit(False)
    o2 = F.lower(F.col("dict_prop")).contains(O2_DEVICE_FRAGMENT.lower())
    n = p.agg(F.count_if(cand))
    o2_excl = p.agg(F.bool_or(cand & o2 & excl))
    kept = p.agg(F.bool_or(cand & ~excl))
    flag = F.when(F.col(o2_excl), F.lit(0)).when(F.col(kept), F.lit(1)).otherwise(F.lit(0))
    p.post.append((e.out_columns[0], F.when(F.col(n) > 0, flag)))


def _one_hot(p: TimestampPlan, e: SpecEntry) -> None:
    is_cat = (F.col("source") == "assessments") & is_listed(F.col("dict_prop"), e.codes)
    last = p.agg(F.max_by(F.when(is_cat, F.col("dict_prop")), F.when(is_cat, F.col("row_id"))))
    n = p.agg(F.count_if(is_cat))
    pairs = [x for code, state in zip(e.codes, e.map_to) for x in (F.lit(code), F.lit(state))]
    state = F.try_element_at(F.create_map(*pairs), F.col(last)) if pairs else F.lit(None).cast("string")
    for c in e.out_columns:
        p.post.append((c, F.when(F.col(n) > 0, F.when(state.eqNullSafe(F.lit(c)), 1).otherwise(0))))


def _dialysis(p: TimestampPlan, e: SpecEntry) -> None:
    rows = (F.col("source") == "assessments") & is_listed(F.col("dict_prop"), e.codes) & (F.col("value_number") > 0)
    tier = _tier_of(e, F.col("dict_prop"))
    n = p.agg(F.count_if(rows))
    hdi = p.agg(F.bool_or(rows & (tier == DIALYSIS_TIERS[0])))
    cv = p.agg(F.bool_or(rows & (tier == DIALYSIS_TIERS[1])))
    absent_col, hdi_col, cv_col = dialysis_columns(e)
    some = F.col(n) > 0
    p.post.append((absent_col, F.when(some, F.lit(0))))
    p.post.append((hdi_col, F.when(some, F.when(F.col(hdi), 1).otherwise(0))))
    p.post.append((cv_col, F.when(some, F.when(F.col(cv) & ~F.col(hdi), 1).otherwise(0))))


def _fio2(p: TimestampPlan, e: SpecEntry) -> None:
    rows = (F.col("source") == "assessments") & F.col("value_number").isNotNull() & is_listed(F.col("attr_prop"), e.codes)
    tier = _tier_of(e, F.col("attr_prop"))
    direct = p.agg(F.median(F.when(rows & (tier == "direct"), F.col("value_number"))))
    flow = p.agg(F.median(F.when(rows & (tier == "flow"), F.col("value_number"))))
    value = F.coalesce(F.col(direct), F.lit(FLOW_TO_FIO2_BASE) + F.lit(FLOW_TO_FIO2_PER_LPM) * F.col(flow))
    p.post.append((e.out_columns[0], value))


def _infusion(p: TimestampPlan, e: SpecEntry, drug_ids: list[int] | str) -> None:
    """``drug_ids`` is the inlined id list, or the name of a row flag set by ``_flag_drug_rows``."""
    is_drug = F.col(drug_ids) if isinstance(drug_ids, str) else is_listed(F.col("intervention_id"), drug_ids)
    rows = (
        (F.col("source") == "medications")
        & is_drug
        & is_listed(F.col("row_prop"), e.search_props)
        & (F.col("value_number") > 0)
    )
    n = p.agg(F.count_if(rows))
    dose = p.agg(F.sum(F.when(rows, F.col("value_number"))))
    p.post.append((e.out_columns[0], F.when(F.col(n) > 0, F.col(dose))))


def drug_ids_table(code_dictionary: DataFrame, labels) -> DataFrame:
    """Intervention ids carrying any of the drug labels."""
    return code_dictionary.where(is_listed(F.col("label"), labels)).select("intervention_id").distinct()


def drug_intervention_ids(code_dictionary: DataFrame, labels) -> list[int] | None:
    """Intervention ids carrying any of the drug labels, or None when too many to inline."""
    return bounded_ids(drug_ids_table(code_dictionary, labels), "intervention_id")


def _flag_drug_rows(rows: DataFrame, code_dictionary: DataFrame, labels, flag: str) -> DataFrame:
    """Mark rows whose intervention carries a listed drug label, by a join on the id table.

    Used when the id list is too long to inline as a literal set.
    """
    ids = drug_ids_table(code_dictionary, labels).withColumn(flag, F.lit(True))
    out = rows.join(lookup_hint(code_dictionary)(ids), "intervention_id", "left")
    return out.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def timestamp_aggregates(rows: DataFrame, code_dictionary: DataFrame, spec: FeatureSpec) -> tuple[DataFrame, TimestampPlan]:
    """One row per (encounter, clock hour, chart time), whatever the reference times, and how to read values from it.

    ``rows`` come from ``observations.relevant_rows``.
    """
    spec.validate_sources()
    p = TimestampPlan()
    for e in spec.active:
        kind = e.effective_kind
        if kind == "standard":
            _standard(p, e)
        elif kind == "regex_match":
            _text_flag(p, e)
        elif kind == "categorical_mapping":
            _one_hot(p, e)
        elif kind == "dialyse":
            _dialysis(p, e)
        elif kind == "fio2_corrected":
            _fio2(p, e)
        elif kind == "drip_medication":
            ids = drug_intervention_ids(code_dictionary, e.codes)
            if ids is None:
                flag = f"_drug_{e.position}"
                rows = _flag_drug_rows(rows, code_dictionary, e.codes, flag)
                ids = flag
            _infusion(p, e, ids)
    if not p.aggs:
        return rows.select(*ROW_KEYS).where(F.lit(False)), p
    return decode_both(rows, code_dictionary).groupBy(*ROW_KEYS).agg(*p.aggs), p


def timestamp_values(aggregates: DataFrame, plan: TimestampPlan, keys: list[str]) -> DataFrame:
    """Wide values per timestamp; rows without any value are dropped.

    ``keys`` end with chart_ts; the others bound what the preference for
    invasive readings sees, so a row after a reference time must be left out before.
    """
    scope = [k for k in keys if k != "chart_ts"]
    wide = aggregates.select(*keys, *[(e(scope) if callable(e) else e).cast("double").alias(c) for c, e in plan.post])
    present = F.lit(False)
    for c, _ in plan.post:
        present = present | F.col(c).isNotNull()
    return wide.where(present)


def per_timestamp(rows: DataFrame, code_dictionary: DataFrame, spec: FeatureSpec, requests: DataFrame) -> DataFrame:
    """Wide per-timestamp values of every observation-based spec column for every request.

    The aggregates are taken once per (encounter, chart time); the
    per-timestamp rows are then matched to each request (chart time at or
    before ref_ts).  Only the invasive-source preference looks across a clock
    hour, so it is applied after that match: a reading after ref_ts never
    removes one before it.
    """
    aggregates, plan = timestamp_aggregates(rows, code_dictionary, spec)
    matched = aggregates.join(requests.select("encounter_id", "ref_ts", "in_ts"), "encounter_id").where(F.col("chart_ts") <= F.col("ref_ts"))
    return timestamp_values(matched, plan, TS_KEYS)


def to_long(wide: DataFrame, columns: list[str]) -> DataFrame:
    """(encounter_id, ref_ts, in_ts, column_name, ts, value) for every non-NULL value."""
    cols = [c for c in columns if c in wide.columns]
    items = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols])
    return (
        wide.select("encounter_id", "ref_ts", "in_ts", F.col("chart_ts").alias("ts"), F.explode(items).alias("_x"))
        .where(F.col("_x.value").isNotNull())
        .select("encounter_id", "ref_ts", "in_ts", "_x.column_name", "ts", "_x.value")
    )


def static_points(requests: DataFrame, demographics: DataFrame, entry: SpecEntry) -> DataFrame:
    """The age point of each request: at the encounter's first admission, with the encounter's age."""
    r = requests.select("encounter_id", "ref_ts", "in_ts").join(demographics, "encounter_id")
    return r.select(
        "encounter_id", "ref_ts", "in_ts", F.lit(entry.out_columns[0]).alias("column_name"),
        F.col("first_in_ts").alias("ts"), F.col("age").cast("double").alias("value"),
    )


def extract_all(
    rows: DataFrame, code_dictionary: DataFrame, spec: FeatureSpec, requests: DataFrame, demographics: DataFrame
) -> DataFrame:
    """Every spec column's per-timestamp values, long, including the static age point."""
    wide = per_timestamp(rows, code_dictionary, spec, requests)
    out = to_long(wide, spec.columns)
    for e in spec.entries_of("column_value"):
        out = out.unionByName(static_points(requests, demographics, e))
    return out


def prefer_source(routed: DataFrame) -> DataFrame:
    """Row-level view of the invasive-source preference: within a clock hour holding an
    invasive reading of a feature, that feature's non-invasive readings are dropped."""
    w = Window.partitionBy("encounter_id", "ref_ts", "column_name", "clock_hour")
    has_inv = F.max(F.when(F.col("tier") == "INV", 1).otherwise(0)).over(w)
    return routed.withColumn("_has_inv", has_inv).where(
        F.col("tier").isNull() | (F.col("tier") != "NON_INV") | (F.col("_has_inv") == 0)
    ).drop("_has_inv")


def standard_rows(routed: DataFrame) -> DataFrame:
    """Routed numeric rows of standard entries, after the invasive-source preference."""
    r = routed.where((F.col("kind") == "standard") & F.col("value_number").isNotNull())
    return prefer_source(r)
