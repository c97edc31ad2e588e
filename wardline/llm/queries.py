"""One (spark, data_dir) query per operator, over its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm import archives, leaks, licenses, neardup, pieces, piecewise, repeats, text_rules, token_links, url_rules, whitening
from wardline.llm import main_text as main_text_labeller

# (host, path, verdict)
SITE_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"), ("com", "/de/", "block")]
SPACE = r"[\x20\x09-\x0D]+"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives and read every record back."""
    index = archives.write_archives(_table(spark, data_dir, "pages"))
    return archives.read_archives(index, payloads=False).drop("payload", "url")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and an edited version of it."""
    return piecewise.compare_with_next(_table(spark, data_dir, "documents"))


def judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the site rules to every page's URL."""
    rules = spark.createDataFrame(SITE_RULES, "host string, path string, verdict string")
    return url_rules.match_rules(_table(spark, data_dir, "pages").select("page_id", "url"), rules).select("page_id", "host", "path", "rule", "verdict")


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut 13-word runs that an earlier document has; digest what is left of every document."""
    docs = _table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    kept = F.trim(F.regexp_replace("text", SPACE, " "))
    return repeats.remove_repeats(docs, window=13).select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def encode_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document with the 32k piece model."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return pieces.encode_documents(_table(spark, data_dir, "documents"), model, digests=True)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the licence notices of all documents."""
    return licenses.scan_licenses(_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents by near-equal sets of two-word shingles."""
    return neardup.group_near_duplicates(_table(spark, data_dir, "documents"), shingle=2)


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of all pages."""
    return main_text_labeller.extract_main_text(_table(spark, data_dir, "pages"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find benchmark items in all documents."""
    return leaks.find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def linked_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the byte-level and the piece tokens of all documents and rate their links."""
    folder = os.environ["TOKENIZER_DIR"]
    aligned = token_links.align_tokens(_table(spark, data_dir, "documents"), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    return token_links.rate_links(aligned)


def ruled_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge all documents by the quality rules."""
    return text_rules.judge_texts(_table(spark, data_dir, "documents"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whiten all embeddings in steps of 1/64; those with a missing or non-finite entry are left out."""
    rows = _table(spark, data_dir, "embeddings").filter("forall(embedding, c -> c IS NOT NULL AND NOT isnan(c) AND abs(c) < float('inf'))")
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 64).cast("long") + 1_000_000)
    return whitening.whiten(rows.select("vec_id", steps.alias("x")))
