"""The window build keeps its physical shape: one scan per source, a fixed number of shuffles."""

import os
import re

from pyspark.sql import functions as F

from wardline import jobs
from wardline.operators import cohort, extract, observations, scoring
from wardline.operators.resample import FACT_COLUMNS
from wardline.plans import sweep as sweeps_plan
from wardline.plans.windows import build_windows
from wardline.session import materialize


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def exchange_keys(plan: str) -> list[str]:
    return [re.sub(r"#\d+L?", "", h) for h in re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)]


def test_sources_scanned_once_and_shuffles_bounded(spark, data_root):
    tb = jobs._tables(spark, os.path.join(data_root, "sf0.01"))
    spec = jobs._spec(tb)
    sweeps = jobs.sweep_request_times(tb)
    req = materialize(sweeps_plan.unique_requests(cohort.census_asof(tb.bed_stays, sweeps)), "requests")
    obs = observations.canonical_observations(tb.assessments, tb.lab_results, tb.medications)
    reading = physical(extract.timestamp_aggregates(observations.relevant_rows(obs, req), tb.code_dictionary, spec)[0])
    for src in ("obs_id", "result_id", "med_id"):
        assert len(re.findall(rf"Scan parquet [^\n]*\[{src}", reading)) == 1, src
    raw = [k for k in exchange_keys(reading) if "clock_hour" in k]
    assert len(raw) == 1 and raw[0].startswith("encounter_id, clock_hour")

    scored = physical(scoring.score_matrices(build_windows(tb, req, spec).matrices, spec.columns, jobs._models(tb), carry=FACT_COLUMNS))
    # windows read the written timestamps, never the sources, and meet their requests by stay;
    # two more exchanges list the requests' stays, for their readings and for their age points
    assert not re.findall(r"Scan parquet [^\n]*\[(?:obs_id|result_id|med_id)", scored)
    by_stay = [k for k in exchange_keys(scored) if re.match(r"encounter_id, in_ts, \d", k)]
    assert 1 <= len(by_stay) <= 3, exchange_keys(scored)


def test_filters_reach_the_scan(spark, data_root):
    tb = jobs._tables(spark, os.path.join(data_root, "sf0.01"))
    df = tb.assessments.where(F.col("chart_ts") <= F.lit("2025-03-10").cast("timestamp")).select("encounter_id", "value_number")
    plan = physical(df)
    assert "PushedFilters: [IsNotNull(chart_ts), LessThanOrEqual(chart_ts" in plan
    assert "ReadSchema: struct<encounter_id:bigint,chart_ts:timestamp,value_number:double>" in plan
