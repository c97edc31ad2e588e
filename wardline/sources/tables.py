"""Declared schemas of the input tables and a lazy reader over one folder.

Every table is read with its schema stated up front, so a drifting file fails
at the scan instead of deep inside a job, and Parquet column pruning and
filter pushdown see exactly the columns each operator asks for.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SUBSCORE_SYSTEMS = [
    "haemodynamic",
    "respiratory",
    "neurological",
    "infectious",
    "general",
    "metabolic",
    "haemostasis",
    "hepatic",
]
SUBSCORE_COLUMNS = [f"sys_{s}" for s in SUBSCORE_SYSTEMS]

_L, _I, _D, _S, _TS, _B = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType(), T.TimestampType(), T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "bed_stays": _schema(
        ("stay_id", _L), ("encounter_id", _L), ("unit_id", _I), ("bed_id", _L), ("bed_label", _S),
        ("in_ts", _TS), ("out_ts", _TS), ("age", _D),
    ),
    "encounters": _schema(("encounter_id", _L), ("age", _D)),
    "code_dictionary": _schema(("intervention_id", _L), ("attribute_id", _L), ("prop_name", _S), ("label", _S)),
    "assessments": _schema(
        ("obs_id", _L), ("encounter_id", _L), ("chart_ts", _TS), ("entered_ts", _TS), ("attribute_id", _L),
        ("intervention_id", _L), ("value_number", _D), ("value_string", _S),
    ),
    "lab_results": _schema(
        ("result_id", _L), ("encounter_id", _L), ("chart_ts", _TS), ("entered_ts", _TS), ("attribute_id", _L),
        ("intervention_id", _L), ("value_number", _D),
    ),
    "medications": _schema(
        ("med_id", _L), ("encounter_id", _L), ("chart_ts", _TS), ("attribute_id", _L), ("intervention_id", _L),
        ("prop_name", _S), ("value_number", _D),
    ),
    "feature_spec": _schema(
        ("spec_name", _S), ("position", _I), ("feature", _S), ("out_columns", T.ArrayType(_S)),
        ("source_table", _S), ("kind", _S), ("codes", T.ArrayType(_S)), ("code_tiers", T.ArrayType(_S)),
        ("map_to", T.ArrayType(_S)), ("search_props", T.ArrayType(_S)), ("exclusion_pattern", _S),
        ("agg_method", _S), ("imputation_method", _S), ("default_value", _D), ("groups", T.ArrayType(_S)),
    ),
    "score_log": _schema(
        ("write_seq", _L), ("calc_time", _S), ("bed_label", _S), ("encounter_id", _L), ("score", _D),
        *[(c, _D) for c in SUBSCORE_COLUMNS],
    ),
    "score_models": _schema(
        ("label", _S), ("features", T.ArrayType(_S)), ("center", T.ArrayType(_D)), ("scale", T.ArrayType(_D)),
        ("temperature", _D), ("hidden_size", _I), ("num_layers", _I), ("bidirectional", _B),
        ("layer_norm", _B), ("fc_units", T.ArrayType(_I)),
        ("weights", T.ArrayType(T.StructType([
            T.StructField("name", _S), T.StructField("shape", T.ArrayType(_I)), T.StructField("values", T.ArrayType(_D)),
        ]))),
    ),
    "outcomes": _schema(("outcome_id", _L), ("encounter_id", _L), ("anchor_ts", _TS), ("label", _S), ("y", _I)),
    "score_requests": _schema(
        ("request_id", _L), ("unit_id", _I), ("mode", _S), ("bed_query", _S), ("ref_ts", _TS), ("hour_offset", _I),
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Tables:
    """Lazy access to the tables of one folder, each read once per instance."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def bed_stays(self) -> DataFrame:
        return self.read("bed_stays")

    @cached_property
    def encounters(self) -> DataFrame:
        return self.read("encounters")

    @cached_property
    def code_dictionary(self) -> DataFrame:
        return self.read("code_dictionary")

    @cached_property
    def assessments(self) -> DataFrame:
        return self.read("assessments")

    @cached_property
    def lab_results(self) -> DataFrame:
        return self.read("lab_results")

    @cached_property
    def medications(self) -> DataFrame:
        return self.read("medications")

    @cached_property
    def feature_spec(self) -> DataFrame:
        return self.read("feature_spec")

    @cached_property
    def score_log(self) -> DataFrame:
        return self.read("score_log")

    @cached_property
    def score_models(self) -> DataFrame:
        return self.read("score_models")

    @cached_property
    def outcomes(self) -> DataFrame:
        return self.read("outcomes")

    @cached_property
    def score_requests(self) -> DataFrame:
        return self.read("score_requests")
