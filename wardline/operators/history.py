"""Hourly history of every stay, and the windows that scoring requests read from it.

An hour of a stay has the same values for every request made after it, save
for the hours that overlap the request's own clock hour.  So the hours of a stay are aggregated
once, however many requests read them.  A request adds the (at most two) hours
that its clock hour touches, built from the readings up to its time, and looks
up the rest: the last day of hourly rows, the last value of each column before
them, and running totals.  Rows grow with the hours of the stays plus the number of requests.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardline.functions.columns import hours_between_floor
from wardline.functions.gap_fill import FILLED, MEASURED, Earlier, FillRules, fill
from wardline.operators.extract import TimestampPlan, dialysis_columns, timestamp_values
from wardline.operators.resample import FACT_COLUMNS, WINDOW_HOURS, hourly_buckets
from wardline.session import parts_of, ship_package
from wardline.spec import FeatureSpec

STAY = ["encounter_id", "in_ts"]
REQUEST = ["encounter_id", "ref_ts", "in_ts"]
HOURS_PER_TASK = 100_000  # of the histories laid out by one task, about


def _static(points_of: DataFrame, demographics: DataFrame, spec: FeatureSpec) -> DataFrame:
    """The age points of the given encounters, at their first admission."""
    entries = spec.entries_of("column_value")
    rows = points_of.join(demographics, "encounter_id")
    values = [F.col("age").cast("double").alias(e.out_columns[0]) for e in entries]
    out = rows.select(*points_of.columns, F.col("first_in_ts").alias("chart_ts"), F.lit(False).alias("observed"), *values)
    return out if entries else out.where(F.lit(False))


def stay_hours(timestamps: DataFrame, plan: TimestampPlan, requests: DataFrame, demographics: DataFrame, spec: FeatureSpec) -> DataFrame:
    """One row per stay and hour with a value, from all readings up to the stay's last request."""
    stays = requests.groupBy(*STAY).agg(F.max("ref_ts").alias("_until"))
    values = timestamp_values(timestamps, plan, ["encounter_id", "clock_hour", "chart_ts"]).withColumn("observed", F.lit(True))
    points = values.join(stays, "encounter_id").where(F.col("chart_ts") <= F.col("_until"))
    points = points.unionByName(_static(stays, demographics, spec), allowMissingColumns=True)
    return hourly_buckets(points, spec, STAY)


def request_hours(timestamps: DataFrame, plan: TimestampPlan, requests: DataFrame, demographics: DataFrame, spec: FeatureSpec) -> DataFrame:
    """The hours of each request that its own clock hour touches, from readings up to its time."""
    clock = F.date_trunc("hour", "ref_ts")
    asked = requests.select(*REQUEST, F.explode(F.array(clock - F.expr("INTERVAL 1 HOUR"), clock)).alias("clock_hour"))
    rows = timestamps.join(asked, ["encounter_id", "clock_hour"]).where(F.col("chart_ts") <= F.col("ref_ts"))
    values = timestamp_values(rows, plan, ["encounter_id", "ref_ts", "in_ts", "clock_hour", "chart_ts"]).withColumn("observed", F.lit(True))
    points = values.unionByName(_static(requests.select(*REQUEST), demographics, spec), allowMissingColumns=True)
    return hourly_buckets(points.where(hours_between_floor(F.col("chart_ts"), F.col("in_ts")) >= open_hour()), spec, REQUEST)


def open_hour() -> Column:
    """The first hour of the stay that the request's clock hour touches; all hours before it are settled."""
    return hours_between_floor(F.date_trunc("hour", "ref_ts"), F.col("in_ts"))


def layout_tasks(requests: DataFrame) -> int:
    """How many tasks lay out the histories of all requests.

    A history is stored once and laid out for each of its requests, so the size
    of what is stored doesn't tell Spark how much a task will have to do.
    """
    hours = requests.agg(F.sum(F.greatest(open_hour(), F.lit(WINDOW_HOURS)))).first()[0] or 0
    return max(requests.sparkSession.sparkContext.defaultParallelism, hours // HOURS_PER_TASK)


def whole_history(hours: DataFrame, own: DataFrame, requests: DataFrame) -> DataFrame:
    """Every hour that a request may use, one row per request and hour, with the request's facts.

    Stays and requests meet as one row each and are only then laid out by hour,
    so the rows of a request stand together and are never shuffled.
    """
    tasks = layout_tasks(requests)
    cells = F.collect_list(F.struct(*[c for c in hours.columns if c not in STAY]))
    past, latest = hours.repartition(tasks, *STAY).groupBy(*STAY).agg(cells.alias("past")), own.groupBy(*REQUEST).agg(cells.alias("latest"))
    asked = requests.select(*REQUEST, open_hour().alias("open")).join(latest, REQUEST, "left").repartition(tasks, *STAY).join(past, STAY, "left")
    none = F.array().cast(past.schema["past"].dataType)
    found = F.concat(F.filter(F.coalesce("past", none), lambda x: x["hour"] < F.col("open")), F.coalesce("latest", none))
    facts = [F.aggregate("found", F.lit(0).cast("long"), lambda n, x: n + x["_n_obs"]).cast("int"), F.array_max("found._last_obs"), F.array_max("found._last_ts")]
    return asked.select(*REQUEST, found.alias("found")).select(
        *REQUEST, F.array_max("found.hour").alias("_max_hour"), *[f.alias(c) for f, c in zip(facts, FACT_COLUMNS)], F.inline("found")
    )


def _cells(columns: Sequence[str]) -> Column:
    return F.struct("hour", F.array(*columns).alias("cells"))


def _lookup(hours: DataFrame, own: DataFrame, requests: DataFrame, spec: FeatureSpec, reach: int) -> DataFrame:
    """One row per request: the last ``reach`` hours up to its latest value, what was known before them, and its totals."""
    columns = spec.columns
    facts = [F.sum("_n_obs"), F.max("_last_obs"), F.max("_last_ts")]
    ends = ["_n_obs", "_last_obs", "_last_ts"]
    own = own.groupBy("encounter_id", "ref_ts").agg(
        F.collect_list(_cells(columns)).alias("cells"), F.min("hour").alias("low"), F.max("hour").alias("high"), *[f.alias(c) for f, c in zip(facts, ends)]
    )
    asked = requests.select(*REQUEST).join(own, ["encounter_id", "ref_ts"], "left")
    asked = asked.select(*STAY, (open_hour() - 1).alias("hour"), F.struct("ref_ts", open_hour().alias("open"), *own.columns[2:]).alias("own"))
    rows = hours.unionByName(asked, allowMissingColumns=True)

    stored = F.col("own").isNull()
    so_far = Window.partitionBy(*STAY).orderBy("hour").rangeBetween(Window.unboundedPreceding, 0)
    rows = rows.select(
        "*", F.min(F.when(stored, F.col("hour"))).over(so_far).alias("_low"), F.max(F.when(stored, F.col("hour"))).over(so_far).alias("_high"),
        *[f.over(so_far).alias(f"{c}_so_far") for f, c in zip(facts, ends)],
    )
    rows = rows.withColumn("anchor", F.when(stored, F.col("hour")).otherwise(F.greatest("_high", "own.high"))).where("anchor IS NOT NULL")
    by_anchor = Window.partitionBy(*STAY).orderBy("anchor")
    recent, before = by_anchor.rangeBetween(1 - reach, 0), by_anchor.rangeBetween(Window.unboundedPreceding, -reach)
    entry = spec.column_entry()

    def last_before(c: str) -> Column:
        known = F.coalesce(F.col(c), F.lit(0.0)) if entry[c].sums else F.col(c)
        return F.last(F.when(stored & known.isNotNull(), F.struct("hour", known.alias("value"), F.col(c).isNotNull().alias("measured"))), ignorenulls=True).over(before)

    rows = rows.select("*", F.collect_list(F.when(stored, _cells(columns))).over(recent).alias("_recent"), *[last_before(c).alias(f"_before_{c}") for c in columns]).where(~stored)
    settled = F.filter("_recent", lambda x: x["hour"] < F.col("own.open"))
    found = F.concat(settled, F.coalesce("own.cells", F.array().cast(rows.schema["_recent"].dataType)))
    return rows.select(
        "encounter_id", "own.ref_ts", "anchor", F.least("_low", "own.low").alias("first_hour"),
        F.transform(found, lambda x: x["hour"]).alias("hours"), F.flatten(F.transform(found, lambda x: x["cells"])).alias("cells"),
        *[F.array(*[F.col(f"_before_{c}")[k] for c in columns]).alias(f"earlier_{k}") for k in ("hour", "value", "measured")],
        (F.coalesce("_n_obs_so_far", F.lit(0)) + F.coalesce("own._n_obs", F.lit(0))).cast("int").alias("n_observed"),
        F.greatest("_last_obs_so_far", "own._last_obs").alias("last_observed_ts"),
        F.greatest("_last_ts_so_far", "own._last_ts").alias("last_feature_ts"),
    )


def fill_rules(spec: FeatureSpec) -> FillRules:
    entries = [spec.column_entry()[c] for c in spec.columns]
    return FillRules(tuple(e.imputation_method for e in entries), tuple(e.default for e in entries), tuple(e.sums for e in entries))


def _floats(column: pa.Array, missing: float = np.nan) -> np.ndarray:
    return np.nan_to_num(column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False), nan=missing, posinf=np.inf, neginf=-np.inf)


def _lists(values: np.ndarray) -> pa.Array:
    flat = values.reshape(len(values), -1)
    return pa.ListArray.from_arrays(pa.array(np.arange(len(flat) + 1, dtype=np.int32) * flat.shape[1]), pa.array(flat.ravel()))


def _filled(batches: Iterator[pa.RecordBatch], rules: FillRules, offsets: tuple[int, ...], reach: int, dialysis: tuple[int, int, int] | None) -> Iterator[pa.RecordBatch]:
    width = len(rules.methods)
    for batch in parts_of(batches):
        n = batch.num_rows
        anchor = batch.column("anchor").to_numpy()
        start = anchor - reach + 1
        sizes = np.diff(batch.column("hours").offsets.to_numpy())
        row = np.repeat(np.arange(n), sizes)
        place = batch.column("hours").flatten().to_numpy() - start[row]
        values, present = np.full((n, reach, width), np.nan), np.zeros((n, reach), bool)
        values[row, place] = _floats(batch.column("cells")).reshape(-1, width)
        present[row, place] = True
        earlier = Earlier(
            _floats(batch.column("earlier_hour"), -np.inf).reshape(n, width) - start[:, None],
            _floats(batch.column("earlier_value")).reshape(n, width), _floats(batch.column("earlier_measured"), 0).reshape(n, width) > 0,
        )
        for k in offsets:
            full, origin = fill(values[:, : reach - k], present[:, : reach - k], earlier, rules)
            x, origin = full[:, -WINDOW_HOURS:], origin[:, -WINDOW_HOURS:]
            if dialysis:
                absent, *modes = dialysis
                x[:, :, absent] = (x[:, :, modes] == 0).all(2)
            exists = pa.array(batch.column("first_hour").to_numpy() <= anchor - k)
            columns = {
                "encounter_id": batch.column("encounter_id"), "ref_ts": batch.column("ref_ts"), "hour_offset": pa.array(np.full(n, k, np.int32)),
                **{c: batch.column(c) for c in FACT_COLUMNS}, "n_steps": pa.array(np.full(n, WINDOW_HOURS, np.int64)), "x": _lists(x),
                "n_measured": _lists((origin == MEASURED).sum(1).astype(np.int32)), "n_filled": _lists((origin == FILLED).sum(1).astype(np.int32)),
            }
            yield pa.record_batch(list(columns.values()), names=list(columns)).filter(exists)


MATRIX_SCHEMA = T.StructType([
    T.StructField("encounter_id", T.LongType()), T.StructField("ref_ts", T.TimestampType()), T.StructField("hour_offset", T.IntegerType()),
    T.StructField("n_observed", T.IntegerType()), T.StructField("last_observed_ts", T.TimestampType()), T.StructField("last_feature_ts", T.TimestampType()),
    T.StructField("n_steps", T.LongType()), T.StructField("x", T.ArrayType(T.DoubleType())),
    T.StructField("n_measured", T.ArrayType(T.IntegerType())), T.StructField("n_filled", T.ArrayType(T.IntegerType())),
])


def window_matrices(hours: DataFrame, own: DataFrame, requests: DataFrame, spec: FeatureSpec, offsets: Sequence[int] = (0,)) -> DataFrame:
    """One row per request and offset: the gap-free last 24 hours, flattened in time order as ``x``.

    ``hours`` and ``own`` come from ``stay_hours`` and ``request_hours``.  Also
    returns the request's facts, and how many hours of each column were measured
    or filled from measured ones.
    """
    ship_package(requests.sparkSession)
    reach = WINDOW_HOURS + max(offsets)
    rules, columns, entry = fill_rules(spec), spec.columns, spec.entry_for_kind("dialyse")
    named = dialysis_columns(entry) if entry else ()
    dialysis = tuple(columns.index(c) for c in named) if named and set(named) <= set(columns) else None
    found = _lookup(hours, own, requests, spec, reach)
    return found.mapInArrow(lambda it: _filled(it, rules, tuple(offsets), reach, dialysis), MATRIX_SCHEMA)


def matrix_rows(matrices: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The windows as one row per hour, with ``rel_hour`` from -23 to 0 and a column per feature."""
    rows = matrices.select("encounter_id", "ref_ts", "hour_offset", *FACT_COLUMNS, "x", F.explode(F.sequence(F.lit(0), F.lit(WINDOW_HOURS - 1))).alias("_h"))
    cells = [F.get("x", F.col("_h") * len(columns) + i).alias(c) for i, c in enumerate(columns)]
    return rows.select("encounter_id", "ref_ts", "hour_offset", (F.col("_h") - (WINDOW_HOURS - 1)).alias("rel_hour"), *cells, *FACT_COLUMNS)
