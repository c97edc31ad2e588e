"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state.

Each statement runs over the input tables registered as views under their
own names and uses the jobs' default parameters: the reference time t is the
latest sweep request, and every unit is in scope.  Tests compare each job
with its statement.  Timestamps parsed from text are naive UTC and are
turned into instants with ``timezone('UTC', ...)``.
"""

from __future__ import annotations

T = "p AS (SELECT max(ref_ts) AS t FROM score_requests WHERE mode = 'sweep')"

CENSUS = (
    "census AS (SELECT p.t AS ref_ts, s.* FROM bed_stays s, p "
    "WHERE s.bed_label IS NOT NULL AND s.bed_id <> 1 AND s.in_ts <= p.t AND (s.out_ts IS NULL OR s.out_ts > p.t))"
)

RAW_OBS = """raw_obs AS (
  SELECT 'assessments' AS source, obs_id AS row_id, encounter_id, chart_ts, entered_ts, attribute_id, intervention_id,
         NULL::VARCHAR AS prop_name, CASE WHEN isnan(value_number) THEN NULL ELSE value_number END AS value_number, value_string
  FROM assessments
  UNION ALL
  SELECT 'lab_results', result_id, encounter_id, chart_ts, entered_ts, attribute_id, intervention_id,
         NULL, CASE WHEN isnan(value_number) THEN NULL ELSE value_number END, NULL
  FROM lab_results
  UNION ALL
  SELECT 'medications', med_id, encounter_id, chart_ts, NULL::TIMESTAMPTZ, attribute_id, intervention_id,
         prop_name, CASE WHEN isnan(value_number) THEN NULL ELSE value_number END, NULL
  FROM medications
), obs AS (SELECT DISTINCT ON (source, row_id) * FROM raw_obs)"""

DICT = """dict AS (
  SELECT attribute_id, intervention_id, min(prop_name) AS dprop, min(label) AS dlabel
  FROM code_dictionary WHERE attribute_id IS NOT NULL GROUP BY attribute_id, intervention_id
)"""

DECODED = """decoded AS (
  SELECT o.*, d.dprop, d.dlabel, CASE WHEN o.source = 'medications' THEN d.dlabel ELSE d.dprop END AS code
  FROM obs o JOIN dict d USING (attribute_id, intervention_id)
)"""

SPEC = "spec AS (SELECT * FROM feature_spec WHERE spec_name = 'shipped')"

ROUTES = """routes AS (
  SELECT DISTINCT source_table AS source, codes[i] AS code, feature, out_columns[1] AS column_name, code_tiers[i] AS tier, kind
  FROM spec, range(1, 200) r(i)
  WHERE kind IN ('standard', 'dialyse', 'categorical_mapping', 'fio2_corrected') AND i <= len(codes)
)"""

PARSED = """parsed AS (
  SELECT *, CASE WHEN regexp_full_match(trim(calc_time), '\\d{4}-\\d{2}-\\d{2}[ T]\\d{2}:\\d{2}:\\d{2}')
                 THEN timezone('UTC', coalesce(try_strptime(trim(calc_time), '%Y-%m-%d %H:%M:%S'),
                                                try_strptime(trim(calc_time), '%Y-%m-%dT%H:%M:%S'))) END AS ct
  FROM score_log
)"""

SUBS = ["sys_haemodynamic", "sys_respiratory", "sys_neurological", "sys_infectious", "sys_general", "sys_metabolic",
        "sys_haemostasis", "sys_hepatic"]
VALUES = ["score"] + SUBS


def _r4(c: str) -> str:
    return f"floor(CASE WHEN isnan({c}) THEN NULL ELSE {c} END * 10000 + 0.5) / 10000"


REGISTRY = f"""registry AS (
  SELECT ct AS calc_time, bed_label, arg_max_null(encounter_id, write_seq) AS encounter_id,
         {", ".join(f"{_r4(f'arg_max_null({c}, write_seq)')} AS {c}" for c in VALUES)}
  FROM parsed, p
  WHERE ct IS NOT NULL AND ct >= p.t - INTERVAL 30 DAY
  GROUP BY ct, bed_label
)"""

UNITS = "units AS (SELECT DISTINCT unit_id FROM bed_stays)"


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


CUT = f"""cut AS (
  SELECT o.*, c.ref_ts, c.in_ts AS stay_in_ts FROM obs o JOIN census c USING (encounter_id) WHERE o.chart_ts <= c.ref_ts
), cutdec AS (
  SELECT o.*, d.dprop, d.dlabel, CASE WHEN o.source = 'medications' THEN d.dlabel ELSE d.dprop END AS code
  FROM cut o JOIN dict d USING (attribute_id, intervention_id)
)"""

WINDOW_ROWS = """win AS (
  SELECT c.unit_id, o.encounter_id, o.source, d.dprop, d.dlabel, o.value_number, o.value_string
  FROM obs o JOIN census c USING (encounter_id) JOIN dict d USING (attribute_id, intervention_id)
  WHERE o.chart_ts BETWEEN c.ref_ts - INTERVAL 4 HOUR AND c.ref_ts
)"""

FLAG = {
    "ventilated": "w.source = 'assessments' AND (w.dprop ILIKE '%VentMode%' OR w.dprop ILIKE '%Mode_ventilatoire%') "
                  "AND w.value_string IS NOT NULL AND NOT w.value_string ILIKE '%Veille%' AND NOT w.value_string ILIKE '%VS%'",
    "vasopressor": "w.source = 'medications' AND w.value_number > 0 AND w.dlabel IN "
                   "(SELECT unnest(codes) FROM spec WHERE list_contains(out_columns, 'nad_dose_poids'))",
    "dialysed": "w.source = 'assessments' AND w.value_number > 0 AND w.dprop IN (SELECT unnest(codes) FROM spec WHERE kind = 'dialyse')",
    "febrile": "w.source = 'assessments' AND w.value_number >= 38.3 AND w.dprop IN "
               "(SELECT unnest(codes) FROM spec WHERE list_contains(out_columns, 'temp'))",
}


def _count(name: str) -> str:
    return _with(T, CENSUS, RAW_OBS, DICT, SPEC, UNITS, WINDOW_ROWS) + f"""
SELECT u.unit_id, count(DISTINCT CASE WHEN {FLAG[name]} THEN w.encounter_id END) AS n
FROM units u LEFT JOIN win w USING (unit_id) GROUP BY u.unit_id"""


ACTIVE = """active AS (
  SELECT r.*, ce.unit_id FROM registry r JOIN (SELECT DISTINCT unit_id, encounter_id FROM census) ce USING (encounter_id)
  UNION ALL
  SELECT r.*, e.unit_id FROM registry r, (SELECT unit_id FROM units EXCEPT SELECT unit_id FROM census) e
), latest AS (
  SELECT unit_id, bed_label, max(calc_time) AS calc_time, arg_max_null(encounter_id, calc_time) AS encounter_id,
         arg_max_null(score, calc_time) AS score
  FROM active WHERE score IS NOT NULL AND NOT isnan(score) GROUP BY unit_id, bed_label
)"""

BAND = "CASE WHEN {s} IS NULL OR isnan({s}) THEN 'N/A' WHEN {s} >= 0.7 THEN 'critical' WHEN {s} >= 0.4 THEN 'watch' ELSE 'stable' END"


ORACLE_SQL: dict[str, str] = {
    "load_observations": _with(RAW_OBS) + "SELECT source, row_id, encounter_id, chart_ts, entered_ts, attribute_id, "
                                          "intervention_id, prop_name, value_number, value_string FROM obs",
    "decode_observations": _with(RAW_OBS, DICT) + """
SELECT o.source, o.row_id, o.encounter_id, o.chart_ts, d.dprop AS prop_name, o.prop_name AS row_prop, d.dlabel AS label,
       o.value_number, o.value_string
FROM obs o JOIN dict d USING (attribute_id, intervention_id)""",
    "route_observations": _with(RAW_OBS, DICT, DECODED, SPEC, ROUTES) + """
SELECT d.source, d.row_id, r.feature, r.tier, d.encounter_id, d.chart_ts, d.code, d.value_number, d.value_string
FROM decoded d JOIN routes r ON d.source = r.source AND d.code = r.code""",
    "census_open": _with(T) + """
SELECT stay_id, encounter_id, bed_id, bed_label, in_ts FROM bed_stays, p
WHERE out_ts IS NULL AND in_ts <= p.t AND bed_label IS NOT NULL AND bed_id <> 1""",
    "census_asof": """
WITH times AS (SELECT DISTINCT unit_id, ref_ts FROM score_requests WHERE mode = 'sweep')
SELECT t.ref_ts, s.stay_id, s.encounter_id, s.bed_id, s.bed_label, s.in_ts
FROM bed_stays s JOIN times t USING (unit_id)
WHERE s.bed_label IS NOT NULL AND s.bed_id <> 1 AND s.in_ts <= t.ref_ts AND (s.out_ts IS NULL OR s.out_ts > t.ref_ts)""",
    "resolve_bed": """
WITH r AS (
  SELECT request_id, unit_id, ref_ts, ref_ts - hour_offset * INTERVAL 1 HOUR AS at_ts, lower(trim(bed_query)) AS q
  FROM score_requests WHERE mode IN ('trajectory', 'point') AND bed_query IS NOT NULL
), c AS (
  SELECT r.request_id, r.ref_ts, s.stay_id, s.encounter_id, s.bed_label, s.in_ts,
         row_number() OVER (PARTITION BY r.request_id ORDER BY length(s.bed_label), s.bed_label, s.stay_id) AS rk
  FROM r JOIN bed_stays s ON s.unit_id = r.unit_id
  WHERE s.bed_id <> 1 AND s.in_ts <= r.at_ts AND (s.out_ts IS NULL OR s.out_ts > r.at_ts)
    AND (contains(lower(s.bed_label), r.q) OR contains(lower(s.bed_label), '0' || r.q))
)
SELECT request_id, ref_ts, stay_id, encounter_id, bed_label, in_ts FROM c WHERE rk = 1""",
    "bed_inventory": """
WITH units AS (SELECT DISTINCT unit_id FROM bed_stays),
census AS (SELECT DISTINCT unit_id, bed_label FROM bed_stays
           WHERE bed_id <> 1 AND bed_label IS NOT NULL AND NOT upper(bed_label) LIKE '%P'),
empty AS (SELECT unit_id FROM units EXCEPT SELECT unit_id FROM census),
hist AS (SELECT DISTINCT bed_label FROM score_log WHERE bed_label IS NOT NULL),
allb AS (SELECT unit_id, bed_label, 'census' AS source FROM census
         UNION ALL SELECT e.unit_id, h.bed_label, 'history' FROM empty e, hist h)
SELECT bed_label, min(source) AS source FROM allb GROUP BY unit_id, bed_label""",
    "cutoff_asof": _with(T, CENSUS, RAW_OBS) + """
SELECT o.source, o.row_id, o.encounter_id, o.chart_ts, o.attribute_id, o.intervention_id, o.value_number, o.value_string
FROM obs o JOIN (SELECT DISTINCT encounter_id, ref_ts FROM census) c USING (encounter_id) WHERE o.chart_ts <= c.ref_ts""",
    "filter_by_intervention": """
WITH e AS (SELECT * FROM feature_spec WHERE spec_name = 'extended' AND kind = 'drip_medication'),
ids AS (SELECT DISTINCT intervention_id FROM code_dictionary WHERE label IN (SELECT unnest(codes) FROM e)),
m AS (SELECT DISTINCT ON (med_id) * FROM medications)
SELECT med_id, encounter_id, chart_ts, intervention_id, prop_name, value_number FROM m
WHERE intervention_id IN (SELECT intervention_id FROM ids) AND prop_name IN (SELECT unnest(search_props) FROM e)""",
    "attach_demographics": """
SELECT s.encounter_id, coalesce(CASE WHEN isnan(max(e.age)) THEN NULL ELSE max(e.age) END, 60.0) AS age, min(s.in_ts) AS first_in_ts
FROM bed_stays s LEFT JOIN (SELECT encounter_id, max(CASE WHEN isnan(age) THEN NULL ELSE age END) AS age FROM encounters GROUP BY 1) e
USING (encounter_id) GROUP BY s.encounter_id""",
    "extract_static": """
SELECT encounter_id, arg_min(in_ts, (in_ts, stay_id)) AS ts,
       CASE WHEN isnan(arg_min(age, (in_ts, stay_id))) THEN NULL ELSE arg_min(age, (in_ts, stay_id)) END AS value
FROM bed_stays GROUP BY encounter_id""",
    "natural_bed_order": """
WITH l AS (SELECT DISTINCT unit_id, bed_label FROM bed_stays WHERE bed_label IS NOT NULL),
k AS (SELECT unit_id, bed_label, TRY_CAST(regexp_extract(bed_label, '([0-9]+)', 1) AS BIGINT) AS census_key,
             coalesce(TRY_CAST(regexp_replace(bed_label, '[^0-9]', '', 'g') AS BIGINT), 0) AS board_key FROM l)
SELECT bed_label, census_key, board_key,
       row_number() OVER (PARTITION BY unit_id ORDER BY census_key ASC NULLS LAST, bed_label) AS census_rank,
       row_number() OVER (PARTITION BY unit_id ORDER BY board_key, bed_label) AS board_rank
FROM k""",
    "severity_band": "SELECT write_seq, score, " + BAND.format(s="score") + " AS band FROM score_log",
    "score_record": _with(PARSED) + "SELECT write_seq, ct AS calc_time, bed_label, encounter_id, "
                    + ", ".join(f"{_r4(c)} AS {c}" for c in VALUES) + " FROM parsed",
    "upsert_scores": _with(PARSED) + "SELECT max(write_seq) AS write_seq, ct AS calc_time, bed_label, "
                     "arg_max_null(encounter_id, write_seq) AS encounter_id, "
                     + ", ".join(f"arg_max_null({c}, write_seq) AS {c}" for c in VALUES)
                     + " FROM parsed WHERE ct IS NOT NULL GROUP BY ct, bed_label",
    "expire_scores": _with(T, PARSED) + "SELECT write_seq, ct AS calc_time, bed_label, encounter_id, "
                     + ", ".join(VALUES) + " FROM parsed, p WHERE ct IS NOT NULL AND ct >= p.t - INTERVAL 30 DAY",
    "score_registry_ingest": _with(T, PARSED, REGISTRY) + "SELECT * FROM registry",
    "recent_points": _with(T, PARSED, REGISTRY) + """
SELECT bed_label, calc_time, rk AS rank, encounter_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY bed_label ORDER BY calc_time DESC) AS rk FROM registry) WHERE rk <= 6""",
    "score_delta": _with(T, PARSED, REGISTRY) + """
SELECT bed_label, calc_time, score, score - lag(score) OVER (PARTITION BY bed_label ORDER BY calc_time) AS delta FROM (
  SELECT *, row_number() OVER (PARTITION BY bed_label ORDER BY calc_time DESC) AS rk FROM registry) WHERE rk <= 6""",
    "weighted_subscores": _with(T, PARSED, REGISTRY) + """
, u AS (SELECT bed_label, calc_time, score, 'haemodynamic' AS system, sys_haemodynamic AS sub FROM registry UNION ALL SELECT bed_label, calc_time, score, 'respiratory' AS system, sys_respiratory AS sub FROM registry UNION ALL SELECT bed_label, calc_time, score, 'neurological' AS system, sys_neurological AS sub FROM registry UNION ALL SELECT bed_label, calc_time, score, 'infectious' AS system, sys_infectious AS sub FROM registry UNION ALL SELECT bed_label, calc_time, score, 'general' AS system, sys_general AS sub FROM registry UNION ALL SELECT bed_label, calc_time, score, 'metabolic' AS system, sys_metabolic AS sub FROM registry UNION ALL SELECT bed_label, calc_time, score, 'haemostasis' AS system, sys_haemostasis AS sub FROM registry UNION ALL SELECT bed_label, calc_time, score, 'hepatic' AS system, sys_hepatic AS sub FROM registry)
SELECT bed_label, calc_time, system, floor(sub * score * 10000 + 0.5) / 10000 AS weighted,
       calc_time = max(calc_time) OVER (PARTITION BY bed_label) AS is_latest
FROM u QUALIFY count(sub) OVER (PARTITION BY bed_label, system) > 0""",
    "active_scores": _with(T, CENSUS, UNITS, PARSED, REGISTRY, ACTIVE) + "SELECT calc_time, bed_label, encounter_id, "
                     + ", ".join(VALUES) + " FROM active",
    "latest_score": _with(T, CENSUS, UNITS, PARSED, REGISTRY, ACTIVE) + "SELECT bed_label, calc_time, encounter_id, score FROM latest",
    "ward_band_counts": _with(T, CENSUS, UNITS, PARSED, REGISTRY, ACTIVE) + """
SELECT u.unit_id,
  (SELECT count(*) FROM census c WHERE c.unit_id = u.unit_id) AS occupied,
  (SELECT count(*) FROM latest l WHERE l.unit_id = u.unit_id AND l.score >= 0.7) AS n_critical,
  (SELECT count(*) FROM latest l WHERE l.unit_id = u.unit_id AND l.score >= 0.4 AND l.score < 0.7) AS n_watch,
  (SELECT count(*) FROM latest l WHERE l.unit_id = u.unit_id AND l.score < 0.4) AS n_stable
FROM units u""",
    "cohort_score_stats": _with(T, CENSUS, UNITS, PARSED, REGISTRY, ACTIVE) + """
SELECT u.unit_id, count(l.score) AS n, avg(l.score) AS mean_score, stddev_pop(l.score) AS sd_score
FROM units u LEFT JOIN latest l USING (unit_id) GROUP BY u.unit_id""",
    "count_ventilated": _count("ventilated"),
    "count_on_vasopressor": _count("vasopressor"),
    "count_dialysed": _count("dialysed"),
    "count_febrile": _count("febrile"),
    "cohort_prevalence": _with(T, CENSUS, RAW_OBS, DICT, SPEC, UNITS, WINDOW_ROWS) + """
, n AS (
  SELECT u.unit_id, """ + ", ".join(f"count(DISTINCT CASE WHEN {FLAG[k]} THEN w.encounter_id END) AS n_{k}" for k in FLAG) + """
  FROM units u LEFT JOIN win w USING (unit_id) GROUP BY u.unit_id
), occ AS (SELECT u.unit_id, count(c.stay_id) AS occupied FROM units u LEFT JOIN census c USING (unit_id) GROUP BY u.unit_id)
""" + " UNION ALL ".join(
        f"SELECT n.unit_id, '{k}' AS indicator, n_{k} AS n, occupied, CASE WHEN occupied = 0 THEN NULL ELSE 100.0 * n_{k} / occupied END AS pct FROM n JOIN occ USING (unit_id)"
        for k in FLAG),
    "local_time": _with(PARSED) + """
SELECT write_seq, ct AS calc_time, strftime(timezone('Europe/Paris', ct), '%Y-%m-%d %H:%M:%S') AS local_time
FROM parsed WHERE ct IS NOT NULL""",
    "prefer_source": _with(T, CENSUS, RAW_OBS, DICT, CUT, SPEC, ROUTES) + """
, r AS (
  SELECT o.source, o.row_id, o.encounter_id, rt.column_name, o.chart_ts, rt.tier, o.value_number AS value, rt.feature,
         date_trunc('hour', o.chart_ts) AS hr
  FROM cutdec o JOIN routes rt ON o.source = rt.source AND o.code = rt.code
  WHERE rt.kind = 'standard' AND o.value_number IS NOT NULL
    AND rt.feature IN (SELECT feature FROM spec WHERE list_contains(code_tiers, 'INV') OR list_contains(code_tiers, 'NON_INV'))
), h AS (SELECT *, max(CASE WHEN tier = 'INV' THEN 1 ELSE 0 END) OVER (PARTITION BY encounter_id, column_name, hr) AS has_inv FROM r)
SELECT source, row_id, encounter_id, column_name, chart_ts, tier, value FROM h
WHERE tier IS NULL OR tier <> 'NON_INV' OR has_inv = 0""",
    "extract_numeric": _with(T, CENSUS, RAW_OBS, DICT, CUT, SPEC, ROUTES) + """
, r AS (
  SELECT o.encounter_id, rt.column_name, o.chart_ts, rt.tier, o.value_number AS value, date_trunc('hour', o.chart_ts) AS hr
  FROM cutdec o JOIN routes rt ON o.source = rt.source AND o.code = rt.code
  WHERE rt.kind = 'standard' AND o.value_number IS NOT NULL
), h AS (SELECT *, max(CASE WHEN tier = 'INV' THEN 1 ELSE 0 END) OVER (PARTITION BY encounter_id, column_name, hr) AS has_inv FROM r)
SELECT encounter_id, column_name, chart_ts AS ts, median(value) AS value FROM h
WHERE tier IS NULL OR tier <> 'NON_INV' OR has_inv = 0 GROUP BY encounter_id, column_name, chart_ts""",
    "extract_text_flag": _with(T, CENSUS, RAW_OBS, DICT, CUT, SPEC) + """
, e AS (SELECT * FROM spec WHERE kind = 'regex_match'),
c AS (
  SELECT o.encounter_id, o.chart_ts,
         CASE WHEN coalesce((SELECT exclusion_pattern FROM e), '') = '' THEN false
              ELSE regexp_matches(o.dprop || ' ' || o.value_string, (SELECT exclusion_pattern FROM e), 'i') END AS excl,
         contains(lower(o.dprop), 'o2deliveryint') AS o2
  FROM cutdec o
  WHERE o.source = 'assessments' AND o.value_string IS NOT NULL
    AND EXISTS (SELECT 1 FROM (SELECT unnest(search_props) AS f FROM e) WHERE o.dprop ILIKE '%' || f || '%')
)
SELECT encounter_id, chart_ts AS ts,
       CASE WHEN bool_or(o2 AND excl) THEN 0 WHEN bool_or(NOT excl) THEN 1 ELSE 0 END AS is_ventilated
FROM c GROUP BY encounter_id, chart_ts""",
    "extract_one_hot": _with(T, CENSUS, RAW_OBS, DICT, CUT, SPEC) + """
, e AS (SELECT * FROM spec WHERE kind = 'categorical_mapping'),
m AS (SELECT codes[i] AS code, map_to[i] AS state FROM e, range(1, 200) r(i) WHERE i <= len(codes)),
last AS (
  SELECT encounter_id, chart_ts, arg_max_null(dprop, row_id) AS code FROM cutdec
  WHERE source = 'assessments' AND dprop IN (SELECT code FROM m) GROUP BY encounter_id, chart_ts
), s AS (SELECT l.*, m.state FROM last l LEFT JOIN m USING (code))
SELECT encounter_id, chart_ts AS ts,
       CASE WHEN state = 'is_conscious' THEN 1 ELSE 0 END AS is_conscious,
       CASE WHEN state = 'is_sedated' THEN 1 ELSE 0 END AS is_sedated,
       CASE WHEN state = 'is_not_alert' THEN 1 ELSE 0 END AS is_not_alert
FROM s""",
    "extract_exclusive_modes": _with(T, CENSUS, RAW_OBS, DICT, CUT, SPEC) + """
, e AS (SELECT * FROM spec WHERE kind = 'dialyse'),
m AS (SELECT codes[i] AS code, code_tiers[i] AS tier FROM e, range(1, 200) r(i) WHERE i <= len(codes)),
x AS (
  SELECT o.encounter_id, o.chart_ts, bool_or(m.tier = 'hdi') AS hdi, bool_or(m.tier = 'cvvhf') AS cv
  FROM cutdec o JOIN m ON o.dprop = m.code
  WHERE o.source = 'assessments' AND o.value_number > 0 GROUP BY o.encounter_id, o.chart_ts
)
SELECT encounter_id, chart_ts AS ts, 0 AS abs_dialyse, CASE WHEN hdi THEN 1 ELSE 0 END AS dialyse_hdi,
       CASE WHEN cv AND NOT hdi THEN 1 ELSE 0 END AS dialyse_cvvhf
FROM x""",
    "extract_with_fallback": _with(T, CENSUS, RAW_OBS) + """
, e AS (SELECT * FROM feature_spec WHERE spec_name = 'extended' AND kind = 'fio2_corrected'),
m AS (SELECT codes[i] AS code, code_tiers[i] AS tier FROM e, range(1, 200) r(i) WHERE i <= len(codes)),
da AS (SELECT attribute_id, min(prop_name) AS dprop FROM code_dictionary WHERE attribute_id IS NOT NULL GROUP BY attribute_id),
x AS (
  SELECT o.encounter_id, o.chart_ts,
         median(CASE WHEN m.tier = 'direct' THEN o.value_number END) AS direct,
         median(CASE WHEN m.tier = 'flow' THEN o.value_number END) AS flow
  FROM obs o JOIN census c USING (encounter_id) JOIN da USING (attribute_id) JOIN m ON da.dprop = m.code
  WHERE o.source = 'assessments' AND o.value_number IS NOT NULL AND o.chart_ts <= c.ref_ts
  GROUP BY o.encounter_id, o.chart_ts
)
SELECT encounter_id, chart_ts AS ts, coalesce(direct, 21 + 4 * flow) AS fio2 FROM x""",
    "extract_infusion": _with(T, CENSUS, RAW_OBS) + """
, e AS (SELECT * FROM feature_spec WHERE spec_name = 'extended' AND kind = 'drip_medication'),
ids AS (SELECT DISTINCT intervention_id FROM code_dictionary WHERE label IN (SELECT unnest(codes) FROM e))
SELECT o.encounter_id, o.chart_ts AS ts, sum(o.value_number) AS dose
FROM obs o JOIN census c USING (encounter_id)
WHERE o.source = 'medications' AND o.chart_ts <= c.ref_ts AND o.value_number > 0
  AND o.intervention_id IN (SELECT intervention_id FROM ids) AND o.prop_name IN (SELECT unnest(search_props) FROM e)
GROUP BY o.encounter_id, o.chart_ts""",
}



# extract_all: every extractor's statement embedded whole as a subquery, plus the age point
_EXTRACT_LONG = """
, xnum AS (SELECT encounter_id, column_name, ts, value FROM ({numeric}))
, xvent AS (SELECT encounter_id, 'is_ventilated' AS column_name, ts, is_ventilated::DOUBLE AS value FROM ({vent}))
, xneuro AS (
  SELECT encounter_id, c.column_name, ts, CASE c.column_name WHEN 'is_conscious' THEN is_conscious WHEN 'is_sedated' THEN is_sedated
         ELSE is_not_alert END::DOUBLE AS value
  FROM ({neuro}) n, (VALUES ('is_conscious'), ('is_sedated'), ('is_not_alert')) c(column_name))
, xdial AS (
  SELECT encounter_id, c.column_name, ts, CASE c.column_name WHEN 'abs_dialyse' THEN abs_dialyse WHEN 'dialyse_hdi' THEN dialyse_hdi
         ELSE dialyse_cvvhf END::DOUBLE AS value
  FROM ({dial}) d, (VALUES ('abs_dialyse'), ('dialyse_hdi'), ('dialyse_cvvhf')) c(column_name))
, demo AS (
  SELECT s.encounter_id, coalesce(CASE WHEN isnan(max(e.age)) THEN NULL ELSE max(e.age) END, 60.0) AS age, min(s.in_ts) AS first_in_ts
  FROM bed_stays s LEFT JOIN (SELECT encounter_id, max(CASE WHEN isnan(age) THEN NULL ELSE age END) AS age FROM encounters GROUP BY 1) e
  USING (encounter_id) GROUP BY s.encounter_id)
, req AS (SELECT encounter_id, arg_max(in_ts, (in_ts, stay_id)) AS in_ts, arg_max(bed_label, (in_ts, stay_id)) AS bed_label
          FROM census GROUP BY encounter_id)
, xage AS (SELECT r.encounter_id, 'age' AS column_name, d.first_in_ts AS ts, d.age AS value FROM req r JOIN demo d USING (encounter_id))
, xall AS (SELECT * FROM xnum UNION ALL SELECT * FROM xvent UNION ALL SELECT * FROM xneuro UNION ALL SELECT * FROM xdial
           UNION ALL SELECT * FROM xage)
"""


def _extract_all_sql(final: str) -> str:
    body = _EXTRACT_LONG.format(numeric=ORACLE_SQL["extract_numeric"], vent=ORACLE_SQL["extract_text_flag"],
                                neuro=ORACLE_SQL["extract_one_hot"], dial=ORACLE_SQL["extract_exclusive_modes"])
    return _with(T, CENSUS).rstrip("\n") + body + final


ORACLE_SQL["extract_all"] = _extract_all_sql("SELECT encounter_id, column_name, ts, value FROM xall")
ORACLE_SQL["hours_since_admission"] = _extract_all_sql("""
SELECT DISTINCT x.encounter_id, x.ts, floor((epoch_us(x.ts) - epoch_us(r.in_ts)) / 3600000000.0)::BIGINT AS hour
FROM xall x JOIN req r USING (encounter_id)""")
ORACLE_SQL["anchor_hours"] = _extract_all_sql("""
, hrs AS (SELECT DISTINCT x.encounter_id, x.ts, floor((epoch_us(x.ts) - epoch_us(r.in_ts)) / 3600000000.0)::BIGINT AS hour
          FROM xall x JOIN req r USING (encounter_id))
, m AS (SELECT *, max(hour) OVER (PARTITION BY encounter_id) AS mx FROM hrs)
SELECT encounter_id, k.hour_offset, ts, hour - (mx - k.hour_offset) AS rel_hour
FROM m, (VALUES (0), (1), (2), (3), (4), (5)) k(hour_offset) WHERE hour - (mx - k.hour_offset) <= 0""")

_ALIGN_COLUMNS = ["pam", "pad", "heart_rate", "spo2", "temp", "fio2_corr", "glyc_cap", "nad_dose_poids", "is_ventilated",
                  "is_conscious", "is_sedated", "is_not_alert", "creat", "num_plq", "bili_tot", "tp", "abs_dialyse",
                  "dialyse_hdi", "dialyse_cvvhf"]

ORACLE_SQL["align_features"] = _extract_all_sql("""
, w AS (SELECT encounter_id, ts, """ + ", ".join(f"max(CASE WHEN column_name = '{c}' THEN value END) AS {c}" for c in _ALIGN_COLUMNS) + """
        FROM xall GROUP BY encounter_id, ts)
SELECT w.*, r.bed_label, r.in_ts, (epoch_us(w.ts) - epoch_us(r.in_ts)) / 3600000000.0 AS delta_hour, d.age
FROM w JOIN req r USING (encounter_id) LEFT JOIN demo d USING (encounter_id)""")

ORACLE_SQL["unit_occupancy_hourly"] = _with(T) + """
, b AS (SELECT date_trunc('hour', min(in_ts)) AS s, date_trunc('hour', greatest(max(in_ts), max(out_ts), max(p.t))) AS e FROM bed_stays, p)
, hours AS (SELECT u.unit_id, h.hour_ts FROM (SELECT DISTINCT unit_id FROM bed_stays) u,
            (SELECT unnest(generate_series(b.s, b.e + INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS hour_ts FROM b) h)
, real AS (SELECT * FROM bed_stays WHERE bed_label IS NOT NULL AND bed_id <> 1)
SELECT h.unit_id, h.hour_ts,
  (SELECT count(*) FROM real s WHERE s.unit_id = h.unit_id AND s.in_ts <= h.hour_ts AND (s.out_ts IS NULL OR s.out_ts > h.hour_ts)) AS occupied,
  (SELECT count(*) FROM real s WHERE s.unit_id = h.unit_id AND date_trunc('hour', s.in_ts) + INTERVAL 1 HOUR = h.hour_ts) AS admitted,
  (SELECT count(*) FROM real s WHERE s.unit_id = h.unit_id AND date_trunc('hour', s.out_ts) + INTERVAL 1 HOUR = h.hour_ts) AS discharged
FROM hours h"""

ORACLE_SQL["score_latency"] = """
WITH r AS (
  SELECT DISTINCT ON (source, row_id) * FROM (
    SELECT 'assessments' AS source, obs_id AS row_id, chart_ts, entered_ts FROM assessments
    UNION ALL SELECT 'lab_results', result_id, chart_ts, entered_ts FROM lab_results)
), d AS (SELECT source, date_trunc('hour', chart_ts) AS chart_hour, (epoch_us(entered_ts) - epoch_us(chart_ts)) / 60000000.0 AS d
         FROM r WHERE entered_ts IS NOT NULL)
SELECT source, chart_hour, count(*) AS n, median(d) AS median_delay_min, quantile_cont(d, 0.9) AS p90_delay_min,
       max(d) AS max_delay_min, avg(CASE WHEN d > 60 THEN 1.0 ELSE 0.0 END) AS late_share
FROM d GROUP BY source, chart_hour"""
