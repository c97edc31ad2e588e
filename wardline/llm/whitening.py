"""Whitening of integer vectors, with equal vectors handled once.

Equal vectors are grouped first.  Sums and covariance are weighted by how often
each vector stands in the table, each distinct vector is whitened once, and the
result is joined back to the rows.  Only sums over all vectors (a row per
dimension, or per pair of dimensions) reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.session import materialize

COMMON = 1000  # a vector with more than 1 / COMMON of all rows is joined by broadcast; there are fewer than COMMON
ROWS_AT_ONCE = 4096
MAX_LONG = float(1 << 63)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(at, ROWS_AT_ONCE)


def _total(table: DataFrame, values: str, weight: str, part: Callable[[np.ndarray, np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``part(matrix, weights)`` over all rows, flattened; partial sums per task are added up by Spark."""

    def partial(batches):
        total = None
        for block in _blocks(batches):
            one = part(_matrix(block.column(0)), block.column(1).to_numpy()).ravel()
            total = one if total is None else total + one
        if total is not None:
            yield pa.record_batch([pa.array(np.arange(len(total))), pa.array(total)], names=["at", "part"])

    cells = table.select(values, weight).mapInArrow(partial, f"at long, part {kind}")
    return np.array([r.total for r in cells.groupBy("at").agg(F.sum("part").alias("total")).orderBy("at").collect()])


def _covariance(table: DataFrame, values: str, weight: str, centre: np.ndarray, n: int) -> np.ndarray:
    def part(x, w):
        centred = x - centre
        return (centred * w[:, None]).T @ centred

    return _total(table, values, weight, part, "double").reshape(len(centre), -1) / n


def _principal(covariance: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, with their unit eigenvectors as columns; directions without variance are left out."""
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1], vectors[:, ::-1]
    varied = values > max(values[0], 0) * len(values) * np.finfo(float).eps * 16
    used = np.flatnonzero(varied)[:components]
    return values[used], vectors[:, used]


def _whitened(table: DataFrame, n: int, sums: np.ndarray, values: np.ndarray, vectors: np.ndarray) -> DataFrame:
    centre, scaled = sums / n, vectors / np.sqrt(values)

    def run(batches):
        for block in _blocks(batches):
            x = _matrix(block.column("x"))
            offset = n * x - sums
            fits = ((offset.astype(float)) ** 2).sum(1) < MAX_LONG
            whitened = (x - centre) @ scaled
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype=np.int32) * len(values)), pa.array(whitened.ravel()))
            deviation = pa.array((offset * offset).sum(1), mask=~fits)
            yield pa.record_batch([block.column("digest"), block.column("copies"), block.column("weight"), deviation, lists], names=["digest", "copies", "weight", "deviation", "whitened"])

    return table.mapInArrow(run, "digest binary, copies long, weight long, deviation long, whitened array<double>")


def whiten(vectors: DataFrame, components: int = 32, count_copies: bool = True) -> DataFrame:
    """Project every vector on the principal components of all, scaled to unit variance.

    ``vectors`` has ``vec_id`` and ``x``, an array of longs.  The fit weighs
    each distinct vector by its number of rows, or by one without
    ``count_copies``.  Returns a row per input row and component: ``vec_id``,
    ``component`` (from 1, by falling variance), ``n`` (total weight of the
    fit), ``deviation`` (squared distance of n * x from the sum of all vectors;
    null where a long can't hold it), ``whitened``, ``explained`` (share of the
    total variance) and ``identity_error`` (largest absolute difference between
    the covariance of the whitened vectors and the identity).

    Null and empty vectors are left out, as are vectors with a null entry and those whose length
    isn't the most common one (of equally common lengths, the larger).
    Components without variance are left out, so equal vectors alone give no
    rows.  Repeated rows and null ids are kept; further columns are ignored.
    """
    spark = vectors.sparkSession
    digest = F.unhex(F.md5(F.concat_ws(",", F.col("x").cast("array<string>"))))
    rows = vectors.select("vec_id", "x").filter("size(x) > 0 AND forall(x, v -> v IS NOT NULL)").withColumn("digest", digest)
    distinct = materialize(rows.groupBy("digest").agg(F.first("x").alias("x"), F.count("*").alias("copies")), "distinct-vectors")
    lengths = distinct.groupBy(F.size("x").alias("length")).agg(F.sum("copies").alias("copies"))
    length = lengths.orderBy(F.desc("copies"), F.desc("length")).first()
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if length is None:
        return spark.createDataFrame([], schema)
    distinct = distinct.filter(F.size("x") == length["length"]).withColumn("weight", F.col("copies") if count_copies else F.lit(1).cast("long"))
    n = distinct.agg(F.sum("weight")).first()[0]
    sums = _total(distinct, "x", "weight", lambda x, w: w @ x, "long")
    covariance = _covariance(distinct, "x", "weight", sums / n, n)
    values, axes = _principal(covariance, components)
    if not len(values):
        return spark.createDataFrame([], schema)
    result = materialize(_whitened(distinct.select("digest", "x", "copies", "weight"), n, sums, values, axes), "whitened-vectors")
    spread = _covariance(result, "whitened", "weight", np.zeros(len(values)), n)
    error = float(np.abs(spread - np.eye(len(values))).max())

    common = F.col("copies") * COMMON > length["copies"]
    found = ["vec_id", "deviation", "whitened"]
    keys = rows.select("vec_id", "digest")
    frequent = F.broadcast(result.filter(common))
    others = keys.join(F.broadcast(result.filter(common).select("digest")), "digest", "left_anti").join(result.filter(~common), "digest")
    joined = keys.join(frequent, "digest").select(found).unionByName(others.select(found))
    shares = F.array(*[F.lit(float(v)) for v in values / np.trace(covariance)])
    return joined.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"),
    )
