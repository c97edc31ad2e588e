"""Context-triggered piecewise hashing: fingerprints that show how much of two texts is alike.

A rolling hash over the last bytes ends a chunk wherever it hits a multiple of
the block size, so an edit changes only the chunks around it.  Each chunk gives
one character.  A fingerprint is ``block size:signature:signature at twice the
block size``; two fingerprints are compared where they share a block size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.text import BYTE_VALUES, range_hashes, text_chunks
from wardline.session import ship_package

ROLLINGBYTE_VALUESS = 7
LEAST_BLOCK = 3
SIGNATURE = 64
COMMON_RUN = 5
ALPHABET = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)


class Fingerprints:
    """Fingerprints of many texts: block exponents, and signatures at one and two times the block size."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        n = len(offsets) - 1
        row = np.repeat(np.arange(n), np.diff(offsets))
        at = np.arange(1, len(data) + 1)
        values = BYTE_VALUES[data]
        rolling = range_hashes(values, np.maximum(at - ROLLINGBYTE_VALUESS, offsets[:-1][row]), at) >> np.uint64(16)
        hit = np.flatnonzero(rolling % np.uint64(LEAST_BLOCK) == 0)
        quotient = (rolling[hit] // np.uint64(LEAST_BLOCK)).astype(np.int64) | (1 << 40)
        level = np.log2((quotient & -quotient).astype(float)).astype(np.int64)
        counts = np.bincount(row[hit] * 64 + level, minlength=64 * n).reshape(n, 64)[:, ::-1].cumsum(1)[:, ::-1]
        # The largest block size that still gives half a signature, of those up to the one that suits the length.
        suits = np.ceil(np.log2(np.maximum(np.diff(offsets) / (LEAST_BLOCK * SIGNATURE), 1))).astype(np.int64)
        enough = (counts >= SIGNATURE // 2) & (np.arange(64) <= suits[:, None])
        self.exponent = np.maximum(enough.sum(1) - 1, 0)
        self.signatures = [self._signature(values, offsets, row, hit, level, self.exponent + up) for up in (0, 1)]

    @staticmethod
    def _signature(values, offsets, row, hit, level, least) -> tuple[np.ndarray, np.ndarray]:
        """Chunk characters (0..63) and their number; what follows the 63rd boundary is one chunk."""
        n = len(offsets) - 1
        cut = hit[level >= least[row[hit]]]
        of = row[cut]
        place = np.arange(len(cut)) - np.searchsorted(of, of)
        cut, of, place = (x[place < SIGNATURE - 1] for x in (cut, of, place))
        bounds = np.full((n, SIGNATURE + 1), -1, np.int64)
        bounds[:, 0] = offsets[:-1]
        bounds[of, place + 1] = cut + 1
        count = np.bincount(of, minlength=n)
        tail = bounds[np.arange(n), count] < offsets[1:]
        bounds[np.flatnonzero(tail), count[tail] + 1] = offsets[1:][tail]
        count = count + tail
        used = np.arange(SIGNATURE) < count[:, None]
        codes = np.zeros((n, SIGNATURE), np.uint8)
        codes[used] = range_hashes(values, bounds[:, :-1][used], bounds[:, 1:][used]) >> np.uint64(58)
        return codes, count

    def __getitem__(self, rows: slice) -> Fingerprints:
        out = object.__new__(Fingerprints)
        out.exponent = self.exponent[rows]
        out.signatures = [(codes[rows], count[rows]) for codes, count in self.signatures]
        return out

    def strings(self) -> list[str]:
        text = [[bytes(ALPHABET[c[:m]]).decode() for c, m in zip(codes, count, strict=True)] for codes, count in self.signatures]
        return [f"{LEAST_BLOCK << int(e)}:{a}:{b}" for e, a, b in zip(self.exponent, *text, strict=True)]


def _common_length(a: np.ndarray, na: np.ndarray, b: np.ndarray, nb: np.ndarray) -> np.ndarray:
    """Length of the longest common subsequence of each pair of signatures (64 positions in the bits of one word)."""
    where = np.zeros((len(a), 64), np.uint64)
    rows = np.arange(len(a))
    for i in range(SIGNATURE):
        use = rows[i < na]
        where[use, a[use, i]] |= np.uint64(1 << i)
    state = np.full(len(a), np.iinfo(np.uint64).max, np.uint64)
    for j in range(SIGNATURE):
        both = state & where[rows, b[:, j]]
        state = np.where(j < nb, (state + both) | (state - both), state)
    return np.bitwise_count(~state)


def _has_common_run(a: np.ndarray, na: np.ndarray, b: np.ndarray, nb: np.ndarray) -> np.ndarray:
    def runs(x, n, empty):
        packed = sum(x[:, i : SIGNATURE - COMMON_RUN + 1 + i].astype(np.int64) << (6 * i) for i in range(COMMON_RUN))
        packed[np.arange(packed.shape[1]) > (n - COMMON_RUN)[:, None]] = empty
        return packed

    x, y = runs(a, na, -1), runs(b, nb, -2)
    return np.fromiter((np.isin(p, q).any() for p, q in zip(x, y, strict=True)), bool, len(x))


def _alike(a, na, b, nb) -> np.ndarray:
    same = (na == nb) & (np.where(np.arange(SIGNATURE) < na[:, None], a, 0) == np.where(np.arange(SIGNATURE) < nb[:, None], b, 0)).all(1)
    # Signatures without a common run are alike by chance only; very short ones have none to show.
    short = np.minimum(na, nb) < COMMON_RUN
    score = np.where(short | _has_common_run(a, na, b, nb), 2.0 * _common_length(a, na, b, nb) / np.maximum(na + nb, 1), 0.0)
    return np.where(same, 1.0, score)


def likeness(x: Fingerprints, y: Fingerprints) -> np.ndarray:
    """0 to 1 for each pair: one minus the edit distance (insertions and deletions) over the signatures' lengths.

    The best of the signatures at a shared block size counts; 0 if none is shared.
    """
    best = np.zeros(len(x.exponent))
    for i in (0, 1):
        for j in (0, 1):
            use = np.flatnonzero(x.exponent + i == y.exponent + j)
            if len(use):
                (a, na), (b, nb) = x.signatures[i], y.signatures[j]
                best[use] = np.maximum(best[use], _alike(a[use], na[use], b[use], nb[use]))
    return best


def fingerprints_of(texts: list[str]) -> Fingerprints:
    encoded = [t.encode() for t in texts]
    offsets = np.concatenate([[0], np.cumsum([len(t) for t in encoded])]).astype(np.int64)
    return Fingerprints(np.frombuffer(b"".join(encoded), np.uint8), offsets)


def in_sequence(docs: DataFrame, parts: int | None = None) -> DataFrame:
    """Deal documents into ranges of descending doc_id; each range ends with a copy of the next range's first row.

    Adds ``__part`` and ``__guest`` (true for the copies; after the last range
    comes the first).  Rows of a range lie in one partition, in order.  A null
    doc_id comes after all others.
    """
    spark = docs.sparkSession
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    docs = docs.withColumn("__order", order)
    ids = docs.select("__order")
    splits = sorted(set(ids.stat.approxQuantile("__order", [i / parts for i in range(1, parts)], 0.2 / parts)), reverse=True) if parts > 1 else []
    # A binary search over the splits as nested conditions.
    value = F.col("__order").cast("double")

    def find(lo: int, hi: int):
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(value > splits[mid], find(lo, mid)).otherwise(find(mid + 1, hi))

    docs = docs.withColumn("__part", find(0, len(splits)))
    heads = sorted((r[0], r[1]) for r in docs.select("__part", "__order").groupBy("__part").agg(F.max("__order")).collect())
    guests = spark.createDataFrame([(head, heads[i - 1][0]) for i, (_, head) in enumerate(heads)], "__order long, __host int")
    docs = docs.join(F.broadcast(guests), "__order", "left")
    own = F.struct(F.col("__part").alias("part"), F.lit(False).alias("guest"))
    copy = F.struct(F.col("__host").alias("part"), F.lit(True).alias("guest"))
    places = F.when(F.col("__host").isNull(), F.array(own)).otherwise(F.array(own, copy))
    dealt = docs.withColumn("__place", F.explode(places)).withColumns({"__part": F.col("__place.part"), "__guest": F.col("__place.guest")})
    return dealt.repartition(parts, "__part").sortWithinPartitions("__part", "__guest", F.desc("__order")).drop("__place", "__host")


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    import hashlib

    def judged(rows: list[tuple]) -> pa.RecordBatch:
        """All rows but the last, each with its successor; nothing for a guest."""
        texts = [r[1] for r in rows]
        edited = [t[: len(t) - len(t) // 3] + nxt[: len(t) // 3] for t, nxt in zip(texts, texts[1:], strict=False)]
        own, changed = fingerprints_of(texts), fingerprints_of(edited)
        use = [i for i, r in enumerate(rows[:-1]) if not r[3]]
        own_names, changed_names = own.strings(), changed.strings()
        near_edited, near_next = likeness(own[:-1], changed), likeness(own[:-1], own[1:])
        return pa.record_batch(
            {
                "doc_id": pa.array([rows[i][0] for i in use], pa.int64()),
                "n_chars": pa.array([len(texts[i]) for i in use], pa.int64()),
                "edited_sha256": pa.array([hashlib.sha256(edited[i].encode()).hexdigest() for i in use], pa.string()),
                "fingerprint": pa.array([own_names[i] for i in use], pa.string()),
                "edited_fingerprint": pa.array([changed_names[i] for i in use], pa.string()),
                "near_edited": pa.array(near_edited[use]),
                "near_next": pa.array(near_next[use]),
            }
        )

    last: list[tuple] = []
    for batch in batches:
        for lo, hi, _, _ in text_chunks(batch.column(1)):
            part = batch.slice(lo, hi - lo)
            columns = [c.to_pylist() for c in part.columns]
            columns[1] = [t or "" for t in columns[1]]
            rows = last + list(zip(*columns, strict=True))
            if len(rows) > 1:
                yield judged(rows)
            last = rows[-1:]


def compare_with_next(docs: DataFrame, parts: int | None = None) -> DataFrame:
    """Fingerprint each whole text and an edited version, and compare it with that and with the next document.

    Documents stand in descending order of doc_id; after the last comes the
    first.  The edited text has its last third (rounded down, in code points)
    replaced by as many leading code points of the next document.  A null text
    counts as empty; two empty texts are alike.
    """
    ship_package(docs.sparkSession)
    rows = in_sequence(docs.select("doc_id", "text"), parts).select(F.col("doc_id").cast("long"), "text", "__part", "__guest")
    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return rows.mapInArrow(_compared, schema)
