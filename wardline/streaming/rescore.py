"""Keep a unit's scores current while observation rows arrive.

Each micro-batch (1) stores its rows under its batch id, (2) finds the
encounters of the census it touches and (3) rescores only those from all
stored rows, writing the scores under the same batch id.  Both writes
overwrite their batch-id folder, so a batch replayed after a restart
replaces its own output instead of adding to it; the stream checkpoint
records which batches are done.  A late row changes a whole window, which is
why touched encounters are rescored from the stored rows rather than patched.
"""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.functions.lstm import ModelPack
from wardline.operators import cohort, scoring
from wardline.plans.sweep import SWEEP_COLUMNS, score_requests_plan, unique_requests
from wardline.sources.tables import Tables
from wardline.spec import FeatureSpec

STORE_COLUMNS = ["source", "row_id", "encounter_id", "chart_ts", "entered_ts", "attribute_id", "intervention_id",
                 "prop_name", "value_number", "value_string"]
# Stored rows are spread over this many encounter buckets, so a batch reads
# back only the buckets of the encounters it touched.
STORE_BUCKETS = 256
BEFORE_ROWS = -1  # batch id of the scores given before any row arrived


def _bucket():
    return F.pmod(F.xxhash64(F.col("encounter_id")), F.lit(STORE_BUCKETS)).cast("int")


class Rescorer:
    """The per-batch function of the rescoring stream."""

    def __init__(self, tables: Tables, census: DataFrame, spec: FeatureSpec, models: list[ModelPack], base: str):
        self.tables = tables
        self.census = census
        self.spec = spec
        self.models = models
        self.store = os.path.join(base, "observations")
        self.registry = os.path.join(base, "registry")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        (batch.select(*STORE_COLUMNS).withColumn("bucket", _bucket())
         .write.mode("overwrite").partitionBy("bucket").parquet(os.path.join(self.store, f"batch_id={batch_id}")))
        touched = batch.select("encounter_id").distinct()
        req = self.census.join(touched, "encounter_id", "left_semi")
        # at most STORE_BUCKETS small integers: the partitions to read back
        buckets = [r["b"] for r in req.select(_bucket().alias("b")).distinct().collect()]
        if not buckets:
            return
        self.score(req, spark.read.parquet(self.store).where(F.col("bucket").isin(buckets)).select(*STORE_COLUMNS), batch_id)

    def score(self, req: DataFrame, stored: DataFrame, batch_id: int) -> None:
        scored = score_requests_plan(self.tables, unique_requests(req), self.spec, self.models, obs=stored)
        out = scoring.round_scores(scored.withColumn("calc_time", F.col("ref_ts")))
        (out.select(*SWEEP_COLUMNS, "n_observed", "last_observed_ts").withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").parquet(os.path.join(self.registry, f"batch_id={batch_id}")))


def start_rescore_stream(rows: DataFrame, tables: Tables, census: DataFrame, spec: FeatureSpec,
                         models: list[ModelPack], base: str, available_now: bool = True):
    rescorer = Rescorer(tables, census, spec, models, base)
    # Patients without any row yet are scored on the defaults; their first batch replaces that.
    rescorer.score(census, rows.sparkSession.createDataFrame([], rows.select(*STORE_COLUMNS).schema), BEFORE_ROWS)
    writer = rows.writeStream.foreachBatch(rescorer).option(
        "checkpointLocation", os.path.join(base, "checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def latest_scores(spark: SparkSession, base: str, census: DataFrame) -> DataFrame:
    """The newest registry row of each census encounter."""
    reg = spark.read.parquet(os.path.join(base, "registry"))
    w = Window.partitionBy("encounter_id").orderBy(F.col("batch_id").desc())
    latest = reg.withColumn("_rk", F.row_number().over(w)).where(F.col("_rk") == 1).drop("_rk", "batch_id")
    return latest.join(census.select("encounter_id", "ref_ts"), (latest["encounter_id"] == census["encounter_id"]) & (latest["calc_time"] == census["ref_ts"]), "left_semi")


def census_at(tables: Tables, t: datetime, units=None) -> DataFrame:
    u = tables.bed_stays.select("unit_id").distinct()
    if units is not None:
        u = u.where(F.col("unit_id").isin(list(units) if not isinstance(units, int) else [units]))
    return cohort.census_asof(tables.bed_stays, u.withColumn("ref_ts", F.lit(t).cast("timestamp")))
