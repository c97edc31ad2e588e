"""The 24-hour, gap-free feature window of every scoring request.

requests (encounter, ref_ts, stay in_ts) -> observations up to the last
reference time -> aggregates per timestamp, written once -> hourly history of
each stay, and the open hours of each request -> last 24 hours without gaps.

No request reads its patient's whole history; only ``WindowBuild.anchored`` and
``grid``, whose rows are that history, do.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.operators import cohort, extract, history, observations, resample
from wardline.session import materialize
from wardline.sources.tables import Tables
from wardline.spec import FeatureSpec


class WindowBuild:
    """Windows of ``requests`` at each offset, in several forms; each is only built when asked for."""

    def __init__(self, hours: DataFrame, own: DataFrame, requests: DataFrame, spec: FeatureSpec, offsets: Sequence[int], full_grid: bool):
        self._hours, self._own, self._requests = hours, own, requests
        self._spec, self._offsets, self._full_grid = spec, offsets, full_grid

    @cached_property
    def matrices(self) -> DataFrame:
        """One row per window, its hours flattened as ``x``."""
        return history.window_matrices(self._hours, self._own, self._requests, self._spec, self._offsets)

    @cached_property
    def windows(self) -> DataFrame:
        """24 rows per window, request facts on every row."""
        return history.matrix_rows(self.matrices, self._spec.columns)

    @cached_property
    def anchored(self) -> DataFrame:
        """Every measured hour of each window's history."""
        hourly = history.whole_history(self._hours, self._own, self._requests)
        return resample.anchor_hours(resample.zero_sums(hourly, self._spec), self._offsets)

    @cached_property
    def grid(self) -> DataFrame:
        """Every hour of each window's history, before imputation; the rows of a request stand together."""
        return resample.densify_grid(self.anchored, self._spec, compact=not self._full_grid, grouped=True)


def _observations(tables: Tables, requests: DataFrame, obs: DataFrame | None) -> DataFrame:
    if obs is None:
        obs = observations.canonical_observations(tables.assessments, tables.lab_results, tables.medications)
    return observations.relevant_rows(obs, requests)


def feature_values(tables: Tables, requests: DataFrame, spec: FeatureSpec, obs: DataFrame | None = None) -> DataFrame:
    """extract_all for every request (encounter_id, ref_ts, in_ts).

    ``obs`` replaces the three source tables with canonical rows (for
    example the rows a stream has stored so far).
    """
    demo = cohort.attach_demographics(tables.bed_stays, tables.encounters)
    return extract.extract_all(_observations(tables, requests, obs), tables.code_dictionary, spec, requests, demo)


def build_windows(
    tables: Tables, requests: DataFrame, spec: FeatureSpec, offsets: Sequence[int] = (0,), full_grid: bool = False,
    obs: DataFrame | None = None,
) -> WindowBuild:
    """Feature windows for ``requests`` (encounter_id, ref_ts, in_ts) at each offset."""
    aggregates, plan = extract.timestamp_aggregates(_observations(tables, requests, obs), tables.code_dictionary, spec)
    timestamps = materialize(aggregates, "timestamps")
    demo = cohort.attach_demographics(tables.bed_stays, tables.encounters)
    rest = (plan, requests, demo, spec)
    return WindowBuild(history.stay_hours(timestamps, *rest), history.request_hours(timestamps, *rest), requests, spec, offsets, full_grid)


def sweep_requests(tables: Tables, sweeps: DataFrame) -> DataFrame:
    """Census stays of each (unit_id, ref_ts) sweep, as window requests."""
    return cohort.census_asof(tables.bed_stays, sweeps)


def encounter_requests(tables: Tables, wanted: DataFrame, time_col: str) -> DataFrame:
    """Requests (encounter_id, time) resolved to the stay open at that time (latest admission)."""
    req = wanted.select("encounter_id", F.col(time_col).alias("ref_ts")).dropDuplicates()
    return cohort.open_stay_for(tables.bed_stays, req, "ref_ts")
