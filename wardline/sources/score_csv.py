"""The ';'-separated score history file used for interchange.

Lines are split on ';' and only lines with exactly the expected number of
fields are kept; Spark's CSV modes either keep short lines or drop them
silently, while here every skipped line is counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from wardline.functions.columns import parse_calc_time
from wardline.sources.tables import SUBSCORE_COLUMNS

CSV_COLUMNS = ["write_seq", "calc_time", "bed_label", "encounter_id", "score"] + SUBSCORE_COLUMNS
CSV_SCHEMA = (
    "write_seq bigint, calc_time timestamp, bed_label string, encounter_id bigint, score double, "
    + ", ".join(f"{c} double" for c in SUBSCORE_COLUMNS)
)


def _field(i: int):
    raw = F.col("_f")[i]
    return F.when(raw != "", raw)


def _number(i: int):
    v = _field(i)
    return F.when(F.lower(v).isin("nan", "-nan", "+nan"), F.lit(None)).otherwise(F.expr(f"try_cast(_f[{i}] AS DOUBLE)")).cast("double")


def read_score_csv(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Typed registry rows of a score file and a one-row count of skipped lines.

    A missing file reads as an empty table with the registry schema.
    """
    try:
        lines = spark.read.text(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        empty = spark.createDataFrame([], CSV_SCHEMA)
        return empty, spark.createDataFrame([(0,)], "skipped_lines long")
    n = len(CSV_COLUMNS)
    split = lines.select(F.split(F.col("value"), ";", -1).alias("_f"))
    header = F.col("_f")[0] == CSV_COLUMNS[0]
    body = split.where(~header | (F.size("_f") != n))
    good = body.where(F.size("_f") == n)
    rows = good.select(
        F.expr("try_cast(_f[0] AS BIGINT)").alias("write_seq"),
        parse_calc_time(_field(1)).alias("calc_time"),
        _field(2).alias("bed_label"),
        F.expr("try_cast(_f[3] AS BIGINT)").alias("encounter_id"),
        *[_number(4 + i).alias(c) for i, c in enumerate(["score"] + SUBSCORE_COLUMNS)],
    )
    skipped = body.agg(F.count_if(F.size("_f") != n).alias("skipped_lines"))
    return rows, skipped


def write_score_csv(rows: DataFrame, path: str) -> None:
    """Write registry rows as ";" part files in write_seq order with a header, NULL as an empty field."""
    (rows.select(*CSV_COLUMNS).orderBy("write_seq")
     .write.mode("overwrite").option("header", True).option("sep", ";").option("nullValue", "")
     .option("emptyValue", "").csv(path))
