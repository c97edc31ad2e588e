"""Python tasks handle large batches in parts."""

from dataclasses import replace
from datetime import datetime as dt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import types as T

from tests.test_windows_and_scoring import random_pack
from wardline.functions.gap_fill import FillRules
from wardline.operators import history, scoring
from wardline.session import BATCH_BYTES, ROWS_AT_ONCE, prepare_session


class Frame:
    """A data frame whose functions run here, on one large batch."""

    def __init__(self, batch):
        self.batch, self.columns = batch, list(batch.columns)
        self.schema = {c: T.StructField(c, T.IntegerType()) for c in self.columns}

    def mapInPandas(self, function, schema):
        return list(function(iter([self.batch])))


def test_large_batches_are_scored_in_parts():
    n = 2 * ROWS_AT_ONCE + 1
    x = np.random.default_rng(3).normal(size=(n, 24 * 3))
    windows = pd.DataFrame({"encounter_id": np.arange(n), "ref_ts": dt(2025, 3, 1), "hour_offset": 0, "n_steps": 24, "x": list(x)})
    parts = scoring.matrix_logits(Frame(windows), ["c0", "c1", "c2"], [random_pack()])
    assert max(map(len, parts)) <= ROWS_AT_ONCE
    assert pd.concat(parts)["encounter_id"].tolist() == list(range(n))


def test_large_batches_are_filled_in_parts():
    n = 2 * ROWS_AT_ONCE + 1
    same = {"anchor": 30, "first_hour": 30, "hours": [30], "cells": [5.0], "earlier_hour": [None], "earlier_value": [None], "earlier_measured": [None]}
    facts = {"ref_ts": dt(2025, 3, 1), "n_observed": 1, "last_observed_ts": dt(2025, 3, 1), "last_feature_ts": dt(2025, 3, 1)}
    types = {"hours": pa.list_(pa.int64()), "cells": pa.list_(pa.float64()), "earlier_hour": pa.list_(pa.int64()), "earlier_value": pa.list_(pa.float64()), "earlier_measured": pa.list_(pa.bool_())}
    columns = {"encounter_id": pa.array(range(n)), **{k: pa.array([v] * n, types.get(k)) for k, v in (same | facts).items()}}
    parts = list(history._filled(iter([pa.record_batch(columns)]), FillRules(("ffill",), (1.0,), (False,)), (0,), 24, None))
    assert max(p.num_rows for p in parts) <= ROWS_AT_ONCE and sum(p.num_rows for p in parts) == n
    assert parts[-1].column("x").to_pylist() == [[1.0] * 23 + [5.0]]


def test_wide_rows_go_to_python_in_small_batches(spark):
    prepare_session(spark)
    rows = spark.range(0, 3000, 1, 1).selectExpr("transform(sequence(1, 700), x -> double(id)) AS x")
    sizes = rows.mapInArrow(lambda batches: (pa.record_batch({"size": [b.nbytes]}) for b in batches), "size long").collect()
    assert sum(r["size"] for r in sizes) > 3 * BATCH_BYTES
    assert max(r["size"] for r in sizes) < 1.1 * BATCH_BYTES


def test_all_models_score_a_part_at_once():
    x = np.random.default_rng(4).normal(size=(3, 24 * 3))
    windows = pd.DataFrame({"encounter_id": range(3), "ref_ts": dt(2025, 3, 1), "hour_offset": 0, "n_steps": [24, 24, 23], "n_observed": [7, 8, 9], "x": list(x)})
    packs = [replace(random_pack(), label=label) for label in ("a", "b")]
    (part,) = scoring.matrix_logits(Frame(windows), ["c0", "c1", "c2"], packs, ["n_observed"])
    assert part["label"].tolist() == ["a"] * 3 + ["b"] * 3 and part["n_observed"].tolist() == [7, 8, 9] * 2
    assert part["logit"].isna().tolist() == part["error"].notna().tolist() == [False, False, True] * 2
