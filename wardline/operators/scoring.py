"""Scaling, sequence assembly, recurrent logits, calibration and the score pivot.

Models are a small fixed lookup table: they are read once, checked for size,
and shipped to executors with the scoring function (a broadcast).  The
windows never leave the executors: each Arrow batch of windows is scored for
every model in one vectorised NumPy pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardline.functions.columns import round_half_up
from wardline.functions.lstm import GLOBAL_LABEL, SYSTEM_LABELS, ModelPack, logits_with_errors, pack_from_row
from wardline.functions.lstm import scale as scale_np
from wardline.operators.resample import WINDOW_KEYS, WINDOW_HOURS
from wardline.session import parts_of, ship_package

VALUES_AT_ONCE = 50_000_000  # weights shipped with one scoring function
MISSING_FEATURE = "missing feature"
NON_FINITE_LOGIT = "non-finite logit"
SCORE_COLUMNS = ["score"] + [f"sys_{s}" for s in SYSTEM_LABELS]

LOGIT_SCHEMA = T.StructType([
    T.StructField("encounter_id", T.LongType()),
    T.StructField("ref_ts", T.TimestampType()),
    T.StructField("hour_offset", T.IntegerType()),
    T.StructField("label", T.StringType()),
    T.StructField("logit", T.DoubleType()),
    T.StructField("error", T.StringType()),
])


def load_models(score_models: DataFrame, with_weights_only: bool = True) -> list[ModelPack]:
    """Read the model table (one row per label)."""
    ship_package(score_models.sparkSession)
    packs = [pack_from_row(r) for r in score_models.orderBy("label").collect()]
    return [p for p in packs if p.has_weights] if with_weights_only else packs


def model_groups(models: list[ModelPack], limit: int = VALUES_AT_ONCE) -> list[list[ModelPack]]:
    """The models in order, split where a group would exceed ``limit`` weights; a larger model has its own group."""
    groups: list[list[ModelPack]] = [[]]
    for m in models:
        if groups[-1] and sum(g.n_values() for g in groups[-1]) + m.n_values() > limit:
            groups.append([])
        groups[-1].append(m)
    return groups


def window_matrix(windows: DataFrame, columns: list[str], carry: list[str] | None = None) -> DataFrame:
    """One row per window: its 24 hourly vectors flattened in time order (hour -23 first).

    ``carry`` names per-window columns (constant within a window) to keep.
    """
    carry = [c for c in (carry or []) if c in windows.columns]
    rows = F.sort_array(F.collect_list(F.struct(F.col("rel_hour"), F.array(*[F.col(c).cast("double") for c in columns]).alias("v"))))
    return windows.groupBy(*WINDOW_KEYS).agg(rows.alias("_rows"), F.count(F.lit(1)).alias("n_steps"), *[F.max(c).alias(c) for c in carry]).select(
        *WINDOW_KEYS, *carry, "n_steps", F.flatten(F.transform("_rows", lambda r: r["v"])).alias("x")
    )


def window_logits(windows: DataFrame, columns: list[str], models: list[ModelPack], carry: list[str] | None = None) -> DataFrame:
    """Raw logit of every model for every window, with an error when a model cannot score it.

    ``carry`` names per-window columns copied to every output row.
    """
    return matrix_logits(window_matrix(windows, columns, carry), columns, models, carry)


def matrix_logits(mats: DataFrame, columns: list[str], models: list[ModelPack], carry: list[str] | None = None) -> DataFrame:
    """``window_logits`` for windows that already stand in one row each."""
    return reduce(DataFrame.unionByName, [_matrix_logits(mats, columns, group, carry) for group in model_groups(models)])


def _matrix_logits(mats: DataFrame, columns: list[str], models: list[ModelPack], carry: list[str] | None) -> DataFrame:
    n_cols = len(columns)
    index = {c: i for i, c in enumerate(columns)}
    plans = []
    for m in models:
        missing = [f for f in m.features if f not in index]
        plans.append((m, None if missing else np.array([index[f] for f in m.features], dtype=int)))

    kept = [c for c in (carry or []) if c in mats.columns]

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in parts_of(batches) if plans else ():
            n = len(pdf)
            full = pdf["n_steps"].to_numpy() == WINDOW_HOURS
            x = np.full((n, WINDOW_HOURS, n_cols), np.nan)
            if full.any():
                x[full] = np.stack([np.asarray(v, dtype=np.float64) for v in pdf["x"][full]]).reshape(-1, WINDOW_HOURS, n_cols)
            found = [(np.full(n, np.nan), [MISSING_FEATURE] * n) if idx is None else logits_with_errors(m, scale_np(m, x[:, :, idx])) for m, idx in plans]
            out = pdf[WINDOW_KEYS + kept].iloc[np.tile(np.arange(n), len(plans))].reset_index(drop=True)
            out["label"] = np.repeat([m.label for m, _ in plans], n)
            out["error"] = pd.Series([e for _, errors in found for e in errors], dtype=object)
            out["logit"] = pd.Series(np.concatenate([z for z, _ in found])).where(out["error"].isna(), None)
            yield out

    schema = T.StructType(list(LOGIT_SCHEMA.fields) + [mats.schema[c] for c in kept])
    return mats.mapInPandas(score, schema)


def sequence_logits(sequences: DataFrame, models: list[ModelPack]) -> DataFrame:
    """Logits for assembled, already scaled sequences (one row per window and label)."""
    first, *others = model_groups(models)
    if not others:
        return _sequence_logits(sequences, first)
    # Rows of unknown labels go with the first group, which reports them.
    elsewhere = F.coalesce(F.col("label").isin([m.label for group in others for m in group]), F.lit(False))
    parts = [_sequence_logits(sequences.where(~elsewhere), first)]
    parts += [_sequence_logits(sequences.where(F.col("label").isin([m.label for m in group])), group) for group in others]
    return reduce(DataFrame.unionByName, parts)


def _sequence_logits(sequences: DataFrame, models: list[ModelPack]) -> DataFrame:
    by_label = {m.label: m for m in models}

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in parts_of(batches):
            logit = np.full(len(pdf), np.nan)
            error = pdf["error"].astype(object).where(pdf["error"].notna(), None).tolist()
            for label, part in pdf.groupby("label"):
                m = by_label.get(label)
                pos = pdf.index.get_indexer(part.index)
                ok = [i for i, p in zip(pos, part["seq"]) if error[i] is None and p is not None and m is not None]
                if m is None:
                    for i in pos:
                        error[i] = error[i] or "no model"
                    continue
                if not ok:
                    continue
                x = np.stack([np.stack([np.asarray(s, dtype=np.float64) for s in pdf["seq"].iloc[i]]) for i in ok])
                z, errs = logits_with_errors(m, x)
                for j, i in enumerate(ok):
                    logit[i] = z[j]
                    error[i] = errs[j]
            out = pdf[WINDOW_KEYS + ["label"]].copy()
            out["logit"] = pd.Series(logit).where(pd.Series(error).isna(), None).to_numpy()
            out["error"] = error
            yield out

    return sequences.select(*WINDOW_KEYS, "label", "seq", "error").mapInPandas(score, LOGIT_SCHEMA)


def temperature_table(spark, models: list[ModelPack]) -> DataFrame:
    rows = [(m.label, None if m.temperature is None else float(m.temperature)) for m in models]
    return spark.createDataFrame(rows, "label string, temperature double")


def calibrate(logits: DataFrame, models: list[ModelPack]) -> DataFrame:
    """p = sigmoid(logit / T); T is the model temperature when finite and positive, else 1."""
    temps = {m.label: m.effective_temperature for m in models}
    pairs = [x for k, v in temps.items() for x in (F.lit(k), F.lit(float(v)))]
    t = F.coalesce(F.try_element_at(F.create_map(*pairs), F.col("label")), F.lit(1.0)) if pairs else F.lit(1.0)
    z = F.col("logit")
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(-z / F.col("temperature_used")))
    infinite = z.isNotNull() & ((z == F.lit(float("inf"))) | (z == F.lit(float("-inf"))))
    return (
        logits.withColumn("temperature_used", t)
        .withColumn("p", F.when(z.isNotNull(), p))
        .withColumn("error", F.when(infinite, F.lit(NON_FINITE_LOGIT)).otherwise(F.col("error")))
    )


def score_by_group(calibrated: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Spread probabilities per window: global score, one subscore per organ system, failures."""
    carry = [c for c in (carry or []) if c in calibrated.columns]
    failed = F.col("error").isNotNull() & (F.col("error") != NON_FINITE_LOGIT)
    aggs = [F.max(F.when((F.col("label") == GLOBAL_LABEL) & ~failed, F.col("p"))).alias("score")]
    aggs += [F.max(F.when((F.col("label") == s) & ~failed, F.col("p"))).alias(f"sys_{s}") for s in SYSTEM_LABELS]
    aggs.append(F.count(F.when(failed, 1)).cast("int").alias("n_failed"))
    aggs += [F.max(c).alias(c) for c in carry]
    return calibrated.groupBy(*WINDOW_KEYS).agg(*aggs)


def score_windows(windows: DataFrame, columns: list[str], models: list[ModelPack], carry: list[str] | None = None) -> DataFrame:
    """Windows -> one row per window with score, the eight subscores, n_failed and the carried columns."""
    return score_matrices(window_matrix(windows, columns, carry), columns, models, carry)


def score_matrices(mats: DataFrame, columns: list[str], models: list[ModelPack], carry: list[str] | None = None) -> DataFrame:
    """``score_windows`` for windows that already stand in one row each."""
    return score_by_group(calibrate(matrix_logits(mats, columns, models, carry), models), carry)


def round_scores(df: DataFrame) -> DataFrame:
    for c in SCORE_COLUMNS:
        df = df.withColumn(c, round_half_up(F.col(c), 4))
    return df


def scale_features(windows: DataFrame, columns: list[str], models: list[ModelPack]) -> DataFrame:
    """Per window row and model: the model's columns in its order, standardised; error when one is missing."""
    items = []
    for m in models:
        if all(f in columns for f in m.features):
            scaled = F.array(*[_standardise(F.col(f), float(c), float(s)) for f, c, s in zip(m.features, m.center, m.scale)])
            err = F.lit(None).cast("string")
        else:
            scaled = F.lit(None).cast("array<double>")
            err = F.lit(MISSING_FEATURE)
        items.append(F.struct(F.lit(m.label).alias("label"), scaled.alias("scaled"), err.alias("error")))
    return windows.select(*WINDOW_KEYS, "rel_hour", F.explode(F.array(*items)).alias("_m")).select(
        *WINDOW_KEYS, "rel_hour", "_m.label", "_m.scaled", "_m.error"
    )


def _standardise(x, center: float, scale: float):
    """(x - center) / scale with IEEE results for a zero scale (+/-inf, NaN) instead of an error."""
    num = x - F.lit(center)
    if scale != 0.0:
        return num / F.lit(scale)
    return (F.when(num > 0, F.lit(float("inf"))).when(num < 0, F.lit(float("-inf")))
            .when(num == 0, F.lit(float("nan"))))


def assemble_sequences(scaled: DataFrame) -> DataFrame:
    """Per window and model: the 24 scaled vectors ordered from hour -23 to 0 (NULL with an error)."""
    rows = F.sort_array(F.collect_list(F.struct("rel_hour", "scaled")))
    agg = scaled.groupBy(*WINDOW_KEYS, "label").agg(rows.alias("_rows"), F.max("error").alias("error"))
    seq = F.transform("_rows", lambda r: r["scaled"])
    return agg.select(*WINDOW_KEYS, "label", F.when(F.col("error").isNull(), seq).alias("seq"), "error")


CHANGED_SCHEMA = "encounter_id long, ref_ts timestamp, column_name string, value double, logit double, changed_logit double"


def changed_logits(mats: DataFrame, columns: list[str], model: ModelPack, normal: dict[str, float]) -> DataFrame:
    """Each window's logit, and what it becomes with one input at its normal value in all hours: one row per window and input.

    Windows that the model can't score give no rows.
    """
    ship_package(mats.sparkSession)
    missing = [f for f in model.features if f not in columns]
    if missing:
        raise ValueError(f"windows lack model features {missing}")
    index = [columns.index(f) for f in model.features]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in parts_of(batches):
            x = np.stack([np.asarray(v, dtype=np.float64) for v in pdf["x"]]).reshape(len(pdf), WINDOW_HOURS, len(columns))[:, :, index]
            logit, _ = logits_with_errors(model, scale_np(model, x))
            for i, name in enumerate(model.features):
                changed = x.copy()
                changed[:, :, i] = normal[name]
                other, _ = logits_with_errors(model, scale_np(model, changed))
                out = pdf[["encounter_id", "ref_ts"]].assign(column_name=name, value=x[:, -1, i], logit=logit, changed_logit=other)
                yield out[~np.isnan(logit)]

    return mats.select("encounter_id", "ref_ts", "x").mapInPandas(run, CHANGED_SCHEMA)
