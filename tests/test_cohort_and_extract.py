"""Hand-computed cases for the census, bed search, bed ordering and feature extraction."""

from datetime import datetime as dt

import pytest
from pyspark.sql import functions as F

from wardline.functions.columns import hours_between_floor
from wardline.operators import cohort, extract, observations
from wardline.sources.tables import SCHEMAS
from wardline.spec import FeatureSpec, SpecEntry

STAYS = "stay_id long, encounter_id long, unit_id int, bed_id long, bed_label string, in_ts timestamp, out_ts timestamp, age double"


def stays(spark, rows):
    return spark.createDataFrame(rows, STAYS)


def test_census_interval_is_half_open_and_skips_placeholder_beds(spark):
    s = stays(spark, [
        (1, 10, 3, 5, "CH_1", dt(2025, 3, 1, 10), dt(2025, 3, 1, 12), 50.0),
        (2, 11, 3, 1, "SSPI-RECOV", dt(2025, 3, 1, 9), None, 50.0),
        (3, 12, 3, 6, None, dt(2025, 3, 1, 9), None, 50.0),
    ])
    sweeps = spark.createDataFrame([(3, dt(2025, 3, 1, 10)), (3, dt(2025, 3, 1, 12))], "unit_id int, ref_ts timestamp")
    got = {(r.ref_ts, r.stay_id) for r in cohort.census_asof(s, sweeps).collect()}
    assert got == {(dt(2025, 3, 1, 10), 1)}


def test_census_hourly_matches_census_at_each_hour(spark):
    s = stays(spark, [
        (1, 10, 3, 5, "CH_1", dt(2025, 3, 1, 9, 30), dt(2025, 3, 1, 12), 50.0),
        (2, 11, 4, 7, "CH_2", dt(2025, 3, 1, 11), None, 50.0),
    ])
    hourly = {(r.ref_ts, r.stay_id) for r in cohort.census_hourly(s, dt(2025, 3, 1, 8), dt(2025, 3, 1, 14)).collect()}
    sweeps = spark.createDataFrame([(u, dt(2025, 3, 1, h)) for u in (3, 4) for h in range(8, 14)], "unit_id int, ref_ts timestamp")
    direct = {(r.ref_ts, r.stay_id) for r in cohort.census_asof(s, sweeps).collect()}
    assert hourly == direct
    assert (dt(2025, 3, 1, 12), 1) not in hourly and (dt(2025, 3, 1, 10), 1) in hourly


def test_census_over_many_days_matches_brute_force(spark):
    rows = [
        (1, 10, 3, 5, "CH_1", dt(2025, 2, 20, 8), dt(2025, 3, 4, 6), 50.0),
        (2, 11, 3, 6, "CH_2", dt(2025, 2, 27, 23, 59), None, 50.0),
        (3, 12, 3, 7, "CH_3", dt(2025, 3, 2, 0), dt(2025, 3, 3, 0), 50.0),
        (4, 13, 4, 8, "CH_4", dt(2025, 1, 1), dt(2025, 1, 2), 50.0),
        (5, 14, 4, 9, "CH_5", dt(2025, 3, 9), None, 50.0),
        (6, 15, 3, 5, "CH_1", dt(2025, 3, 4, 6), None, 50.0),
        (7, 16, None, 10, "CH_6", dt(2025, 3, 1), None, 50.0),
    ]
    times = [dt(2025, 3, 1, 0), dt(2025, 3, 2, 0), dt(2025, 3, 3, 0), dt(2025, 3, 4, 6), dt(2025, 3, 5, 13, 30)]
    sweeps = spark.createDataFrame([(u, t) for u in (3, 4) for t in times], "unit_id int, ref_ts timestamp")
    got = {(r.ref_ts, r.stay_id) for r in cohort.census_asof(stays(spark, rows), sweeps).collect()}
    want = {
        (t, r[0]) for r in rows for u in (3, 4) for t in times
        if r[2] == u and r[5] <= t and (r[6] is None or r[6] > t)
    }
    assert got == want


def test_bed_search_prefers_shortest_label(spark):
    s = stays(spark, [
        (1, 10, 3, 5, "CH_10", dt(2025, 3, 1), None, 50.0),
        (2, 11, 3, 6, "CH_1", dt(2025, 3, 1), None, 50.0),
        (3, 12, 3, 7, "CH_2", dt(2025, 3, 1), None, 50.0),
    ])
    req = spark.createDataFrame(
        [(1, 3, "  ch_1 ", dt(2025, 3, 2), 0), (2, 3, "CH_9", dt(2025, 3, 2), 0), (3, 3, None, dt(2025, 3, 2), 0),
         (4, 3, "ch_10", dt(2025, 3, 2), 0)],
        "request_id long, unit_id int, bed_query string, ref_ts timestamp, hour_offset int",
    )
    got = {r.request_id: r.bed_label for r in cohort.resolve_bed(s, req).collect()}
    assert got == {1: "CH_1", 4: "CH_10"}


def test_bed_search_uses_the_time_hours_back(spark):
    s = stays(spark, [(1, 10, 3, 5, "CH_1", dt(2025, 3, 1, 0), dt(2025, 3, 1, 12), 50.0)])
    req = spark.createDataFrame([(1, 3, "CH_1", dt(2025, 3, 1, 14), 3), (2, 3, "CH_1", dt(2025, 3, 1, 14), 1)],
                                "request_id long, unit_id int, bed_query string, ref_ts timestamp, hour_offset int")
    got = {r.request_id for r in cohort.resolve_bed(s, req).collect()}
    assert got == {1}


def test_natural_bed_order(spark):
    s = stays(spark, [(i, i, 3, 10 + i, lab, dt(2025, 3, 1), None, 50.0) for i, lab in enumerate(["CH_10", "CH_2", "BOX"])])
    rows = cohort.natural_bed_order(s).collect()
    census = [r.bed_label for r in sorted(rows, key=lambda r: r.census_rank)]
    board = [r.bed_label for r in sorted(rows, key=lambda r: r.board_rank)]
    assert census == ["CH_2", "CH_10", "BOX"]
    assert board == ["BOX", "CH_2", "CH_10"]


def test_demographics_default_age(spark):
    s = stays(spark, [(1, 10, 3, 5, "A", dt(2025, 3, 1), None, 70.0), (2, 11, 3, 6, "B", dt(2025, 3, 1), None, 70.0),
                      (3, 12, 3, 7, "C", dt(2025, 3, 2), None, 70.0), (4, 12, 3, 8, "D", dt(2025, 3, 1), None, 70.0)])
    enc = spark.createDataFrame([(10, 44.0), (11, float("nan"))], "encounter_id long, age double")
    got = {r.encounter_id: (r.age, r.first_in_ts) for r in cohort.attach_demographics(s, enc).collect()}
    assert got == {10: (44.0, dt(2025, 3, 1)), 11: (60.0, dt(2025, 3, 1)), 12: (60.0, dt(2025, 3, 1))}


def test_hours_since_admission_floors(spark):
    df = spark.createDataFrame(
        [(dt(2025, 3, 1, 9, 30), dt(2025, 3, 1, 10)), (dt(2025, 3, 1, 10), dt(2025, 3, 1, 10)),
         (dt(2025, 3, 1, 10, 59, 59), dt(2025, 3, 1, 10))], "ts timestamp, in_ts timestamp")
    assert [r.h for r in df.select(hours_between_floor(F.col("ts"), F.col("in_ts")).alias("h")).collect()] == [-1, 0, 0]


# ---------------------------------------------------------------- extraction

DICT = [
    (1, 101, "Art.mean", "Art.mean"), (2, 102, "Cuff.mean", "Cuff.mean"),
    (3, 103, "VentModeInt.mode", "VentModeInt.mode"), (4, 104, "O2DeliveryInt.device", "O2DeliveryInt.device"),
    (5, 105, "Fio2.direct", "Fio2.direct"), (6, 106, "O2Flow.lpm", "O2Flow.lpm"),
    (7, 107, "IHD.flow", "IHD.flow"), (8, 108, "CRRT.flow", "CRRT.flow"),
    (9, 109, "LOC.Awake", "LOC.Awake"), (9, 110, "LOC.Sedated", "LOC.Sedated"),
    (20, None, None, "Infusion: drug"), (20, 120, "Dose/Weight", "Infusion: drug.Dose/Weight"),
]

ENTRIES = [
    SpecEntry(1, "PAM", ("pam",), "assessments", "standard", codes=("Art.mean", "Cuff.mean"), code_tiers=("INV", "NON_INV"),
              agg_method="median", imputation_method="interpolate_ffill_bfill", default_value=70.0),
    SpecEntry(2, "VENT", ("is_ventilated",), "assessments", "regex_match", search_props=("VentMode", "O2DeliveryInt"),
              exclusion_pattern="lunettes|masque|haut débit", agg_method="max", imputation_method="ffill_zero"),
    SpecEntry(3, "FIO2", ("fio2_corr",), "assessments", "fio2_corrected", codes=("Fio2.direct", "O2Flow.lpm"),
              code_tiers=("direct", "flow"), imputation_method="interpolate_limit", default_value=21.0),
    SpecEntry(4, "DIAL", ("abs_dialyse", "dialyse_hdi", "dialyse_cvvhf"), "assessments", "dialyse",
              codes=("IHD.flow", "CRRT.flow"), code_tiers=("hdi", "cvvhf"), agg_method="max", imputation_method="ffill_zero"),
    SpecEntry(5, "NEURO", ("is_conscious", "is_sedated"), "assessments", "categorical_mapping",
              codes=("LOC.Awake", "LOC.Sedated"), map_to=("is_conscious", "is_sedated"), agg_method="max"),
    SpecEntry(6, "NAD", ("nad",), "medications", "drip_medication", codes=("Infusion: drug",), search_props=("Dose/Weight",),
              agg_method="sum", imputation_method="fillna_zero"),
]


def ctx_rows(spark, rows):
    """rows: (row_id, source, chart_ts, attribute_id, intervention_id, value_number, value_string, prop_name)."""
    schema = ("encounter_id long, clock_hour timestamp, source string, row_id long, "
              "chart_ts timestamp, entered_ts timestamp, attribute_id long, intervention_id long, prop_name string, "
              "value_number double, value_string string")
    data = [(1, r[2].replace(minute=0, second=0), r[1], r[0], r[2], r[2], r[3], r[4], r[7], r[5], r[6]) for r in rows]
    return spark.createDataFrame(data, schema)


def one_request(spark, ref=dt(2025, 3, 2)):
    return spark.createDataFrame([(1, ref, dt(2025, 3, 1))], "encounter_id long, ref_ts timestamp, in_ts timestamp")


def dictionary(spark):
    return spark.createDataFrame(DICT, SCHEMAS["code_dictionary"])


def wide(spark, rows, entries=ENTRIES, ref=dt(2025, 3, 2)):
    out = extract.per_timestamp(ctx_rows(spark, rows), dictionary(spark), FeatureSpec("t", list(entries)), one_request(spark, ref))
    return {r.chart_ts: r.asDict() for r in out.collect()}


def t(h, m=0):
    return dt(2025, 3, 1, h, m)


def test_invasive_reading_removes_non_invasive_in_its_clock_hour(spark):
    got = wide(spark, [(1, "assessments", t(10, 5), 102, 2, 60.0, None, None),
                       (2, "assessments", t(11, 5), 102, 2, 61.0, None, None),
                       (3, "assessments", t(10, 50), 101, 1, 80.0, None, None)], ENTRIES[:1])
    assert {k: v["pam"] for k, v in got.items()} == {t(10, 50): 80.0, t(11, 5): 61.0}


def test_reading_after_the_reference_time_never_removes_an_earlier_one(spark):
    rows = [(1, "assessments", t(10, 5), 102, 2, 60.0, None, None), (3, "assessments", t(10, 50), 101, 1, 80.0, None, None)]
    got = wide(spark, rows, ENTRIES[:1], ref=t(10, 30))
    assert {k: v["pam"] for k, v in got.items()} == {t(10, 5): 60.0}


def test_median_per_timestamp(spark):
    got = wide(spark, [(1, "assessments", t(10), 102, 2, 1.0, None, None), (2, "assessments", t(10), 102, 2, 4.0, None, None)], ENTRIES[:1])
    assert got[t(10)]["pam"] == 2.5


def test_ventilation_flag(spark):
    got = wide(spark, [
        (1, "assessments", t(10), 103, 3, None, "VAC", None), (2, "assessments", t(10), 104, 4, None, "Lunettes O2", None),
        (3, "assessments", t(11), 103, 3, None, "VAC", None),
        (4, "assessments", t(12), 103, 3, None, "Veille", None),
        (5, "assessments", t(13), 104, 4, None, "HAUT DÉBIT nasal", None),
        (6, "assessments", t(14), 104, 4, None, "Respirateur", None),
    ], ENTRIES[1:2])
    assert {k: v["is_ventilated"] for k, v in got.items()} == {t(10): 0, t(11): 1, t(12): 1, t(13): 0, t(14): 1}


def test_fio2_fallback_from_flow(spark):
    got = wide(spark, [(1, "assessments", t(10), 106, 6, 3.0, None, None),
                       (2, "assessments", t(11), 106, 6, 3.0, None, None), (3, "assessments", t(11), 105, 5, 50.0, None, None)],
               ENTRIES[2:3])
    assert {k: v["fio2_corr"] for k, v in got.items()} == {t(10): 33.0, t(11): 50.0}


def test_intermittent_dialysis_wins(spark):
    got = wide(spark, [(1, "assessments", t(10), 107, 7, 200.0, None, None), (2, "assessments", t(10), 108, 8, 150.0, None, None),
                       (3, "assessments", t(11), 108, 8, 150.0, None, None), (4, "assessments", t(12), 108, 8, 0.0, None, None)],
               ENTRIES[3:4])
    assert {k: (v["abs_dialyse"], v["dialyse_hdi"], v["dialyse_cvvhf"]) for k, v in got.items()} == {
        t(10): (0, 1, 0), t(11): (0, 0, 1)}


def test_last_state_wins_per_timestamp(spark):
    got = wide(spark, [(1, "assessments", t(10), 109, 9, None, None, None), (2, "assessments", t(10), 110, 9, None, "Y", None)],
               ENTRIES[4:5])
    assert (got[t(10)]["is_conscious"], got[t(10)]["is_sedated"]) == (0, 1)


def test_infusion_sums_positive_doses(spark):
    got = wide(spark, [(1, "medications", t(10), 120, 20, 0.1, None, "Dose/Weight"),
                       (2, "medications", t(10), 120, 20, 0.2, None, "Dose/Weight"),
                       (3, "medications", t(10), 120, 20, -0.1, None, "Dose/Weight"),
                       (4, "medications", t(11), None, 20, 0.3, None, "Dose/Weight"),
                       (5, "medications", t(12), 120, 20, 0.0, None, "Dose/Weight")], ENTRIES[5:6])
    assert {k: round(v["nad"], 9) for k, v in got.items()} == {t(10): 0.3, t(11): 0.3}


def test_decode_counts_a_repeated_pair_once(spark):
    d = spark.createDataFrame(DICT + [(1, 101, "Art.mean", "Art.mean")], SCHEMAS["code_dictionary"])
    obs = spark.createDataFrame([("assessments", 1, 1, dt(2025, 3, 1), 101, 1)],
                                "source string, row_id long, encounter_id long, chart_ts timestamp, attribute_id long, intervention_id long")
    assert observations.decode(obs.withColumn("prop_name", F.lit(None).cast("string")), d).count() == 1


@pytest.mark.parametrize("bad", ["elsewhere"])
def test_unknown_source_table_fails(bad):
    spec = FeatureSpec("t", [SpecEntry(1, "X", ("x",), bad, "standard", codes=("a",))])
    with pytest.raises(ValueError):
        spec.validate_sources()


def test_lookup_sides_above_their_bounds_give_the_same_values(spark, monkeypatch):
    from wardline.operators import lookup

    rows = [(1, "assessments", t(10, 5), 102, 2, 60.0, None, None), (2, "assessments", t(10, 50), 101, 1, 80.0, None, None),
            (3, "assessments", t(11), 103, 3, None, "VAC", None), (4, "assessments", t(11), 106, 6, 3.0, None, None),
            (5, "assessments", t(12), 107, 7, 200.0, None, None), (6, "assessments", t(12), 110, 9, None, "Y", None),
            (7, "medications", t(10), 120, 20, 0.1, None, "Dose/Weight"), (8, "medications", t(10), 120, 20, -0.1, None, "Dose/Weight"),
            (9, "medications", t(11), None, 20, 0.3, None, "Dose/Weight"), (10, "medications", t(13), 120, 99, 0.4, None, "Dose/Weight")]
    inlined = wide(spark, rows)
    monkeypatch.setattr(lookup, "INLINE_MAX_IDS", 0)
    monkeypatch.setattr(lookup, "LOOKUP_MAX_ROWS", 0)
    assert extract.drug_intervention_ids(dictionary(spark), ("Infusion: drug",)) is None
    assert lookup.lookup_hint(dictionary(spark)) is not F.broadcast
    joined = wide(spark, rows)
    assert joined == inlined
    assert {k: v["nad"] for k, v in joined.items() if v["nad"] is not None} == {t(10): 0.1, t(11): 0.3}


def test_lookup_hint_broadcasts_within_its_bound(spark):
    from wardline.operators import lookup

    assert lookup.lookup_hint(dictionary(spark), bound=len(DICT)) is F.broadcast
    assert lookup.lookup_hint(dictionary(spark), bound=len(DICT) - 1) is not F.broadcast
    assert lookup.bounded_ids(dictionary(spark), "intervention_id", bound=10) == [1, 2, 3, 4, 5, 6, 7, 8, 9, 20]
    assert lookup.bounded_ids(dictionary(spark), "intervention_id", bound=9) is None
