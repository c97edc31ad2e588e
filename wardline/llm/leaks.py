"""Benchmark items that stand in documents, found with SimHash windows of the item's size.

Everything runs as DataFrame operations.  Where a document shares a word run
with an item, the item is laid over the document there; the window under it
gets a SimHash.  Windows and items whose hashes differ in at most ``RADIUS``
bits agree in at least one of ``RADIUS + 1`` blocks of bits, so a join on blocks
finds all of them; the exact similarity of their word runs decides.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.session import materialize

SHINGLE = 5
RADIUS = 20
LOOKUP_ROWS = 50_000


def _words(text: Column) -> Column:
    """Lower-cased words: what stands between blanks, control characters and ASCII punctuation."""
    return F.array_remove(F.split(F.lower(text), r"[\x00-/:-@\[-`{-\x7f]+"), "")


def _once(value: str, name: str, body: str) -> Column:
    """``body`` with ``value`` as ``name``: computed once, not again in every step of a lambda."""
    return F.expr(f"get(transform(array({value}), {name} -> {body}), 0)")


def _shingles(words: str) -> Column:
    """Hashes of all runs of ``SHINGLE`` words of an array column, in order."""
    rest = ", ".join(f"get(all, i + {k})" for k in range(1, SHINGLE))
    return _once(words, "all", f"transform(slice(all, 1, greatest(size(all) - {SHINGLE - 1}, 0)), (w, i) -> xxhash64(w, {rest}))")


def _simhash(shingles: str) -> Column:
    """64 bits: each set where more shingles have it than not; a repeated shingle counts as often as it occurs."""
    balance = "aggregate(hashes, 0, (s, h) -> s + 2 * getbit(h, b) - 1)"
    return _once(shingles, "hashes", f"aggregate(sequence(0, 63), 0L, (f, b) -> f | if({balance} > 0, shiftleft(1L, b), 0L))")


def _blocks(simhash: str) -> Column:
    """The hash in ``RADIUS + 1`` blocks, each with its number."""
    width = 64 // (RADIUS + 1)
    mask = f"if(k = {RADIUS}, {(1 << (64 - RADIUS * width)) - 1}L, {(1 << width) - 1}L)"
    return _once(simhash, "bits", f"transform(sequence(0, {RADIUS}), k -> k * 65536L + (shiftrightunsigned(bits, k * {width}) & {mask}))")


def _similarity(a: str, b: str) -> Column:
    """Shared over all shingles, each weighted by how often it occurs."""
    shared = F.expr(f"aggregate(array_distinct({a}), 0, (s, h) -> s + least(size(filter({a}, x -> x = h)), size(filter({b}, x -> x = h))))")
    return shared / (F.size(a) + F.size(b) - shared)


def find_leaks(docs: DataFrame, benchmark: DataFrame, least_similarity: float = 0.8) -> DataFrame:
    """Passages of documents that are at least ``least_similarity`` like a benchmark item of the same number of words.

    Words are what stands between blanks and ASCII punctuation, in lower case; similarity is that of
    their five-word runs.  Returns doc_id, item_id, start_word, n_words, distance
    (bits) and similarity.  Items of fewer than five words are too short to tell
    from ordinary text and match nothing, as do null and empty texts.
    """
    items = benchmark.filter("item_id is not null").select("item_id", _words(F.col("text")).alias("words"))
    items = items.filter(F.size("words") >= SHINGLE).select("item_id", "words", F.size("words").alias("n_words"), _shingles("words").alias("item_shingles"))
    items = materialize(items.withColumn("item_hash", _simhash("item_shingles")), "benchmark-items")
    # Each run is looked up by its longest word, so a document's words are hashed one by one and runs only where that word fits.
    run = F.expr(f"transform(slice(words, __at + 1, {SHINGLE}), (w, i) -> struct(length(w), w, i))")
    places = items.select("item_id", "n_words", "words", F.posexplode("item_shingles").alias("__at", "__shingle")).withColumn("__longest", F.array_max(run))
    places = places.select("item_id", "n_words", "__at", "__shingle", F.col("__longest.i").alias("__in"), F.col("__longest.w").alias("__longest"))
    places = materialize(places, "benchmark-runs")
    texts = docs.filter("text is not null").select(F.col("doc_id").cast("long"), _words(F.col("text")).alias("words"))
    around = ", ".join(f"get(words, __pos - __in + {k})" for k in range(SHINGLE))

    def windows(part: DataFrame) -> DataFrame:
        wanted = [r[0] for r in part.select("__longest").distinct().collect()]
        at = F.array_compact(F.transform("words", lambda w, i: F.when(w.isin(wanted), i)))
        hits = texts.select("doc_id", "words", F.explode_outer(at).alias("__pos")).filter("__pos is not null")
        hits = hits.withColumn("__longest", F.get("words", F.col("__pos")))
        hits = hits.join(F.broadcast(part), (hits["__longest"] == part["__longest"]) & (F.expr(f"xxhash64({around})") == F.col("__shingle")))
        start = F.greatest(F.col("__pos") - F.col("__in") - F.col("__at"), F.lit(0))
        return hits.select("doc_id", "item_id", start.alias("start_word"), F.slice("words", start + 1, F.col("n_words")).alias("window"))

    # The looked-up runs go to every task; those of a larger benchmark do so in several passes of bounded size.
    parts = max(1, ceil(places.count() / LOOKUP_ROWS))
    found = windows(places.filter(F.pmod(F.hash("item_id"), F.lit(parts)) == 0))
    for part in range(1, parts):
        found = found.unionByName(windows(places.filter(F.pmod(F.hash("item_id"), F.lit(parts)) == part)))
    found = found.dropDuplicates(["doc_id", "item_id", "start_word"]).withColumn("shingles", _shingles("window"))
    found = found.withColumn("simhash", _simhash("shingles"))
    near = (
        found.withColumn("block", F.explode(_blocks("simhash")))
        .join(items.drop("words").withColumn("block", F.explode(_blocks("item_hash"))), ["item_id", "block"])
        .withColumn("distance", F.bit_count(F.col("simhash").bitwiseXOR(F.col("item_hash"))))
        .filter(F.col("distance") <= RADIUS)
        .dropDuplicates(["doc_id", "item_id", "start_word"])
    )
    judged = near.withColumn("similarity", _similarity("shingles", "item_shingles"))
    return judged.filter(F.col("similarity") >= least_similarity).select("doc_id", "item_id", "start_word", "n_words", "distance", "similarity")
