"""Removal of word passages that already occur in an earlier document.

The corpus is seen as a de Bruijn graph: every run of ``window`` words is an
edge between its first and its last ``window - 1`` words.  Edges are dealt out
by their anchor (the least hash among the edge's short word runs), so that
neighbouring edges travel together as one path and equal edges meet wherever
they stand.  In each anchor's group, edges in document order show which were
seen in an earlier document; neighbouring repeated edges with one source are
compacted into a path.  The paths carry source coordinates and are joined to
their document, where they are merged into the spans to cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.text import binary_array, ngram_hashes, text_chunks, word_hashes, words
from wardline.session import ship_package

ANCHOR_WORDS = 5
HASH_BYTES = 6
_PATHS = "anchor int, doc_id long, start int, edges binary"
_SPANS = "doc_id long, start int, end int, source_id long"


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values."""
    done = 1
    while done * 2 <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    rest = width - done
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def _paths(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Each document's edges, cut where the anchor changes."""
    short = min(ANCHOR_WORDS, window)
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        for lo, _, data, offsets in text_chunks(batch.column(1)):
            starts, ends, rows = words(data, offsets)
            hashes = word_hashes(data, starts, ends)
            edges, at = ngram_hashes(hashes, rows, window)
            if not len(edges):
                continue
            # Short runs that cross into the next row never lie inside an edge.
            runs = np.full(len(hashes) - short + 1, np.iinfo(np.uint64).max, np.uint64)
            values, where = ngram_hashes(hashes, rows, short)
            runs[where] = values
            anchors = _sliding_min(runs, window - short + 1)[at]
            new = np.ones(len(at), bool)
            new[1:] = (anchors[1:] != anchors[:-1]) | (at[1:] != at[:-1] + 1)
            cut = np.flatnonzero(new)
            row = rows[at[cut]]
            first = np.searchsorted(rows, row)
            yield pa.record_batch(
                [
                    pa.array((anchors[cut] >> np.uint64(32)).astype(np.uint32).view(np.int32)),
                    pa.array(ids[lo + row], pa.int64()),
                    pa.array((at[cut] - first).astype(np.int32)),
                    binary_array(edges.view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES], np.append(cut, len(at)) * HASH_BYTES),
                ],
                names=["anchor", "doc_id", "start", "edges"],
            )


def _repeated(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Paths of edges that an earlier document has too.  Rows come sorted by anchor and document.

    What is kept between batches is the distinct edges of one anchor.
    """
    seen = np.zeros(0, np.uint64)
    source = np.zeros(0, np.int64)
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        anchor = batch.column(0).to_numpy().view(np.uint32).astype(np.uint64)
        column = batch.column(3)
        offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
        packed = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]].reshape(-1, HASH_BYTES)
        edges = np.zeros((len(packed), 8), np.uint8)
        edges[:, :HASH_BYTES] = packed
        counts = np.diff(offsets) // HASH_BYTES
        row = np.repeat(np.arange(len(counts)), counts)
        edges = edges.view(np.uint64).ravel() | (anchor[row] << np.uint64(48))
        doc = batch.column(1).to_numpy()[row]
        if last != anchor[0]:
            seen, source = seen[:0], source[:0]
        values, first, back = np.unique(np.concatenate([seen, edges]), return_index=True, return_inverse=True)
        earliest = np.concatenate([source, doc])[first]
        origin = earliest[back[len(seen) :]]
        last = anchor[-1]
        mine = np.flatnonzero(anchor == last)[0]
        ending = np.unique(back[len(seen) + np.searchsorted(row, mine) :])
        if mine == 0:
            ending = np.union1d(ending, back[: len(seen)])
        seen, source = values[ending], earliest[ending]
        hit = np.flatnonzero(origin < doc)
        if not len(hit):
            continue
        new = np.ones(len(hit), bool)
        new[1:] = (hit[1:] != hit[:-1] + 1) | (row[hit[1:]] != row[hit[:-1]]) | (origin[hit[1:]] != origin[hit[:-1]])
        cut = np.flatnonzero(new)
        size = np.diff(np.append(cut, len(hit)))
        head = hit[cut]
        start = batch.column(2).to_numpy()[row[head]] + head - (offsets[row[head]] - offsets[0]) // HASH_BYTES
        yield pa.record_batch(
            [pa.array(doc[head]), pa.array(start.astype(np.int32)), pa.array((start + size + window - 1).astype(np.int32)), pa.array(origin[head])],
            names=["doc_id", "start", "end", "source_id"],
        )


def repeated_spans(docs: DataFrame, window: int = 50) -> DataFrame:
    """Word spans [start, end) of each document whose every ``window``-word run also starts in an earlier document.

    ``source_id`` is the smallest doc_id that holds the span's runs.  Spans of
    one document can overlap.  Documents without doc_id are neither searched
    nor sources.
    """
    ship_package(docs.sparkSession)
    paths = docs.filter("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), "text").mapInArrow(lambda it: _paths(it, window), _PATHS)
    return paths.repartition("anchor").sortWithinPartitions("anchor", "doc_id").mapInArrow(lambda it: _repeated(it, window), _SPANS)


def _list_values(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Values of an int list column and the row of each."""
    sizes = column.value_lengths().fill_null(0).to_numpy()
    return column.flatten().to_numpy(), np.repeat(np.arange(len(column)), sizes)


def _cut(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        column = batch.column(batch.schema.get_field_index("text"))
        begin, row = _list_values(batch.column(batch.schema.get_field_index("__start")))
        finish, _ = _list_values(batch.column(batch.schema.get_field_index("__end")))
        for lo, hi, data, offsets in text_chunks(column):
            starts, ends, rows = words(data, offsets)
            n_words = np.bincount(rows, minlength=hi - lo)
            base = np.concatenate([[0], np.cumsum(n_words)])
            mine = (row >= lo) & (row < hi)
            here = row[mine] - lo
            change = np.zeros(len(starts) + 1, np.int64)
            np.add.at(change, np.minimum(base[here] + begin[mine], base[here + 1]), 1)
            np.add.at(change, np.minimum(base[here] + finish[mine], base[here + 1]), -1)
            removed = np.cumsum(change)[:-1] > 0
            n_removed = np.bincount(rows[removed], minlength=hi - lo)
            # A removed word takes the white space behind it along.
            until = np.append(starts[1:], len(data))
            until = np.minimum(until, offsets[rows + 1])
            edge = np.zeros(len(data) + 1, np.int64)
            np.add.at(edge, starts[removed], 1)
            np.add.at(edge, until[removed], -1)
            keep = np.cumsum(edge)[:-1] == 0
            kept = np.concatenate([[0], np.cumsum(keep)])[offsets]
            text = pa.Array.from_buffers(pa.large_string(), hi - lo, [None, pa.py_buffer(kept.astype(np.int64).tobytes()), pa.py_buffer(data[keep].tobytes())])
            part = batch.slice(lo, hi - lo)
            text = pa.compute.if_else(part.column(part.schema.get_field_index("text")).is_null(), pa.scalar(None, pa.large_string()), text).cast(column.type)
            new = {"text": text, "n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_removed, pa.int64())}
            yield pa.record_batch([new[n] if n in new else part.column(part.schema.get_field_index(n)) for n in names], names=names)


def remove_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """Cut every word covered by a ``window``-word run that also starts in a document with a smaller doc_id.

    Returns the input columns with the shortened ``text``, and ``n_words`` and
    ``n_removed`` (replacing input columns of these names).  Runs are judged on
    the input texts.  A null text stays null with 0 words; documents without
    doc_id stay whole; rows that share a doc_id count as copies of one document.
    """
    spans = repeated_spans(docs, window).groupBy("doc_id").agg(F.collect_list("start").alias("__start"), F.collect_list("end").alias("__end"))
    base = docs.drop("n_words", "n_removed")
    names = [*base.columns, "n_words", "n_removed"]
    joined = base.join(spans.withColumnRenamed("doc_id", "__doc_id"), F.col("doc_id") == F.col("__doc_id"), "left").drop("__doc_id")
    schema = base.withColumns({"n_words": F.lit(0).cast("long"), "n_removed": F.lit(0).cast("long")}).schema
    return joined.mapInArrow(lambda it: _cut(it, names), schema)
