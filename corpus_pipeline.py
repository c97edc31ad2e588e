"""Clean a corpus for training: each stage reads what the one before kept.

    run(spark, data_dir)

needs the tables ``documents``, ``labels`` (trusted texts have quality 1) and
``benchmark`` in ``data_dir``, and the folder of public tokenizers in the
environment variable TOKENIZER_DIR.

Null and empty texts are no copies of each other and pass all stages; an empty
table stays empty.

A stage's result must be written before the next stage is called: each stage
begins by deleting the tables that the one before wrote on its way.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.leaks import find_leaks
from wardline.llm.neardup import group_near_duplicates
from wardline.llm.perplexity import score_quality
from wardline.llm.pieces import encode_documents
from wardline.llm.repeats import remove_repeats
from wardline.session import drop_tables, materialize, recorded_tables

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
_on_the_way: list[str] = []


def _tidy(stage: Stage) -> Stage:
    """Delete the tables of the stage before, and note those of this one."""

    @wraps(stage)
    def tidied(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        drop_tables(spark, _on_the_way)
        with recorded_tables() as written:
            result = stage(spark, docs, data_dir)
        _on_the_way.extend(written)
        return result

    return tidied


@_tidy
def drop_poor_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that a model of trusted text finds too unlikely."""
    trusted = spark.read.parquet(f"{data_dir}/labels.parquet").filter("quality = 1")
    poor = score_quality(docs, trusted).filter("not keep").select("doc_id")
    return docs.join(poor, "doc_id", "left_anti").select(docs.columns)


@_tidy
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near duplicates."""
    others = group_near_duplicates(docs).filter("not kept").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


@_tidy
def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 50 words and more that an earlier document has."""
    cut = remove_repeats(docs).withColumn("n_chars", F.length("text").cast("long"))
    return cut.select(docs.columns)


@_tidy
def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaking = find_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")).select("doc_id").distinct()
    return docs.join(leaking, "doc_id", "left_anti").select(docs.columns)


@_tidy
def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode what is left, with the source bytes of every piece."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality classifier", drop_poor_text),
    ("near-duplicate removal", drop_near_duplicates),
    ("repeated passage removal", cut_repeats),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("subword encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written to the work folder and read again."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    drop_tables(spark, _on_the_way)
    return docs
