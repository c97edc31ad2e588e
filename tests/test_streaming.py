"""Rescoring while rows arrive."""

from wardline import jobs
from wardline.operators import scoring
from wardline.sources.tables import Tables
from wardline.streaming import rescore


def test_patients_without_rows_have_scores_before_the_stream(spark, sf001, tmp_path):
    tables = Tables(spark, sf001)
    census = rescore.census_at(tables, jobs.reference_time(tables))
    rows = jobs.load_observations(spark, sf001).limit(0)
    for name in set(rescore.STORE_COLUMNS) - set(rows.columns):
        rows = rows.selectExpr("*", f"cast(null as string) as {name}")
    rescorer = rescore.Rescorer(tables, census, jobs._spec(tables, "shipped"), scoring.load_models(tables.score_models), str(tmp_path))
    rescorer.score(census, rows.select(*rescore.STORE_COLUMNS), rescore.BEFORE_ROWS)
    got = rescore.latest_scores(spark, str(tmp_path), census).collect()
    assert sorted(r.encounter_id for r in got) == sorted(r.encounter_id for r in census.collect())
    assert all(r.score is not None and r.n_observed == 0 for r in got)
