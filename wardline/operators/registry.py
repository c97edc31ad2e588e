"""The score registry: conform, merge (last write wins), expire, and per-bed histories.

Score rows are appended by every run with a growing ``write_seq``.  The
current registry is derived from the log: parse the time, keep the last
write per (bed, time), drop rows past retention.  Merging is an aggregate
(``max_by`` on write_seq), so a busy bed is combined map-side first.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions.columns import nan_to_null, parse_calc_time, round_half_up
from wardline.sources.tables import SUBSCORE_COLUMNS

RETENTION_DAYS = 30
VALUE_COLUMNS = ["score"] + SUBSCORE_COLUMNS
REGISTRY_COLUMNS = ["calc_time", "bed_label", "encounter_id"] + VALUE_COLUMNS


def parsed(log: DataFrame) -> DataFrame:
    """The log with calc_time parsed (NULL when unparsable)."""
    return log.withColumn("calc_time", parse_calc_time(F.col("calc_time")))


def score_record(log: DataFrame) -> DataFrame:
    """Conform raw rows to the registry layout: parsed time, values rounded half up to 4 decimals."""
    p = parsed(log)
    return p.select(
        "write_seq", "calc_time", "bed_label", "encounter_id",
        *[round_half_up(nan_to_null(F.col(c)), 4).alias(c) for c in VALUE_COLUMNS],
    )


def upsert_scores(rows: DataFrame) -> DataFrame:
    """Last write wins per (bed_label, calc_time); rows without a time are dropped. Idempotent."""
    cols = [c for c in rows.columns if c not in ("bed_label", "calc_time")]
    winner = F.max_by(F.struct(*[F.col(c) for c in cols]), F.col("write_seq"))
    return (
        rows.where(F.col("calc_time").isNotNull())
        .groupBy("bed_label", "calc_time")
        .agg(winner.alias("_w"))
        .select("_w.write_seq", "calc_time", "bed_label", *[f"_w.{c}" for c in cols if c != "write_seq"])
    )


def expire_scores(rows: DataFrame, now: datetime, days: int = RETENTION_DAYS) -> DataFrame:
    """Keep rows at or after now - retention; rows without a time are dropped."""
    cutoff = now - timedelta(days=days)
    return rows.where(F.col("calc_time").isNotNull() & (F.col("calc_time") >= F.lit(cutoff)))


def registry_ingest(log: DataFrame, now: datetime, days: int = RETENTION_DAYS) -> DataFrame:
    """The current registry from appended rows: parse, expire, last write wins, NaN to NULL, 4 decimals."""
    p = expire_scores(parsed(log), now, days)
    merged = upsert_scores(p.select("write_seq", "calc_time", "bed_label", "encounter_id", *VALUE_COLUMNS))
    return merged.select(
        "calc_time", "bed_label", "encounter_id",
        *[round_half_up(nan_to_null(F.col(c)), 4).alias(c) for c in VALUE_COLUMNS],
    )


def unparsable_count(log: DataFrame) -> DataFrame:
    return parsed(log).agg(F.count_if(F.col("calc_time").isNull()).alias("unparsable_rows"))


def write_registry(registry: DataFrame, path: str) -> None:
    """Write the registry partitioned by calculation date, each date's beds in up to eight tasks."""
    (registry.withColumn("calc_date", F.to_date("calc_time"))
     .repartition("calc_date", F.pmod(F.xxhash64("bed_label"), F.lit(8)))
     .write.mode("overwrite").partitionBy("calc_date").parquet(path))


def history_file_name(label) -> F.Column:
    """'history_' + the label with every '/' replaced by '_'."""
    return F.concat(F.lit("history_"), F.regexp_replace(label, "/", "_"))


def history_rows(log: DataFrame) -> DataFrame:
    """Rows that go to bed histories: parsable time and a bed label; nothing merged or expired."""
    return parsed(log).where(F.col("calc_time").isNotNull() & F.col("bed_label").isNotNull())


# Labels keep their blanks and times their microseconds.
HISTORY_FORMAT = {
    "header": True, "sep": ";", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}


def write_bed_histories(rows: DataFrame, path: str) -> None:
    """One time-sorted ';' file per bed, replacing only the beds present (dynamic partition overwrite)."""
    out = rows.withColumn("file_name", history_file_name(F.col("bed_label")))
    (out.repartition("file_name")
     .sortWithinPartitions("file_name", "calc_time", "write_seq")
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .options(**HISTORY_FORMAT)
     .partitionBy("file_name")
     .csv(path))


def read_bed_histories(spark, path: str, schema) -> DataFrame:
    """Read the bed files back with their file name and 1-based position by (calc_time, write_seq)."""
    df = spark.read.schema(schema).options(**HISTORY_FORMAT).csv(path)
    w = Window.partitionBy("file_name").orderBy("calc_time", "write_seq")
    return df.withColumn("pos", F.row_number().over(w))


def patch_histories(history: DataFrame, patches: DataFrame) -> DataFrame:
    """Replace or insert single time points: the latest patch per (bed, time) wins over the history."""
    latest = upsert_scores(patches)
    kept = history.join(latest.select("bed_label", "calc_time"), ["bed_label", "calc_time"], "left_anti")
    return kept.unionByName(latest.select(*history.columns))
