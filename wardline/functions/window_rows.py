"""Hourly rows of windows as Arrow batches: missing hours added, gaps filled.

The rows of a request must stand together.  They are handled a few requests at
a time, so memory doesn't depend on how many there are, and nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

LIMIT_HOURS = 6


def _numbers(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch.column(name).cast(pa.int64()).to_numpy(zero_copy_only=False)


def _joined(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    return pa.Table.from_batches(batches).combine_chunks().to_batches()[0]


def _starts(*keys: np.ndarray) -> np.ndarray:
    """First row of every run of equal keys."""
    return np.flatnonzero(np.concatenate([[True], np.logical_or.reduce([k[1:] != k[:-1] for k in keys])]))


def per_request(batches: Iterator[pa.RecordBatch], change: Callable[[pa.RecordBatch], pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply ``change`` to whole requests, their rows sorted by offset and hour."""

    def changed(rows: pa.RecordBatch) -> pa.RecordBatch:
        request = np.zeros(rows.num_rows, np.int64)
        request[_starts(_numbers(rows, "encounter_id"), _numbers(rows, "ref_ts"))] = 1
        return change(rows.take(pa.array(np.lexsort((_numbers(rows, "rel_hour"), _numbers(rows, "hour_offset"), np.cumsum(request))))))

    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        last = _starts(_numbers(batch, "encounter_id"), _numbers(batch, "ref_ts"))[-1]
        if last:  # the last request may go on in the next batch
            rows = _joined(held)
            whole = rows.num_rows - (batch.num_rows - last)
            yield changed(rows.slice(0, whole))
            held = [rows.slice(whole)]
    if held:
        yield changed(_joined(held))


def _windows(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """First row of every window, and the window of every row."""
    starts = _starts(*(_numbers(rows, k) for k in ("encounter_id", "ref_ts", "hour_offset")))
    return starts, np.repeat(np.arange(len(starts)), np.diff([*starts, rows.num_rows]))


def densify(rows: pa.RecordBatch, columns: list[str], hours: int, compact: bool) -> pa.RecordBatch:
    """Add the missing hours of each window; with ``compact`` only those of the last ``hours``."""
    starts, window = _windows(rows)
    hour, first_hour = _numbers(rows, "rel_hour"), 1 - hours
    recent, place = hour >= first_hour, np.arange(rows.num_rows) - starts[window]
    older = np.add.reduceat((~recent).astype(np.int64), starts) if compact else np.maximum(0, first_hour - hour[starts])
    if not compact:
        place = hour - hour[starts][window]
    place = np.where(recent, older[window] + hour - first_hour, place)
    sizes = older + hours
    begin = np.cumsum(sizes) - sizes
    source = np.full(sizes.sum(), -1)
    source[begin[window] + place] = np.arange(rows.num_rows)
    all_hours = np.arange(len(source)) - np.repeat(begin + older, sizes) + first_hour
    all_hours[begin[window] + place] = hour
    of_window, of_hour = pa.array(np.repeat(starts, sizes)), pa.array(source, mask=source < 0)
    taken = {c: rows.column(c).take(of_hour if c in columns else of_window) for c in rows.schema.names}
    taken["rel_hour"] = pa.array(all_hours.astype(np.int32))
    return pa.record_batch(list(taken.values()), names=list(taken))


def fill_gaps(rows: pa.RecordBatch, methods: dict[str, tuple[str | None, float]], fill_defaults: bool) -> pa.RecordBatch:
    """Fill each column of ``methods`` (method and default) within its window; measured values stay."""
    n = rows.num_rows
    starts, window = _windows(rows)
    start, end = starts[window], np.array([*starts[1:], n])[window]
    hour, at = _numbers(rows, "rel_hour").astype(float), np.arange(n)
    out = {c: rows.column(c) for c in rows.schema.names if c not in methods}
    for c, (method, default) in methods.items():
        cells = rows.column(c).cast(pa.float64()) if c in rows.schema.names else pa.nulls(n, pa.float64())
        seen, values = cells.is_valid().to_numpy(zero_copy_only=False), cells.to_numpy(zero_copy_only=False)
        back = np.maximum.accumulate(np.where(seen, at, -1))
        ahead = np.minimum.accumulate(np.where(seen, at, n)[::-1])[::-1]
        before, after = back >= start, ahead < end
        back, ahead = np.maximum(back, 0), np.minimum(ahead, n - 1)
        filled, known = values, seen
        if method in ("interpolate_ffill_bfill", "interpolate_limit"):
            since = hour - hour[back]
            step = np.minimum(since, LIMIT_HOURS) if method == "interpolate_limit" else since
            with np.errstate(invalid="ignore", divide="ignore"):
                between = values[back] + (values[ahead] - values[back]) * step / (hour[ahead] - hour[back])
            filled, known = np.where(before & after, between, np.where(before, values[back], values[ahead])), before | after
        elif method in ("ffill", "ffill_zero"):
            filled, known = np.where(before, values[back], 0.0 if method == "ffill_zero" else default), np.ones(n, bool)
        elif method == "ffill_bfill":
            filled, known = np.where(before, values[back], values[ahead]), before | after
        elif method == "fillna_zero":
            filled, known = np.zeros(n), np.ones(n, bool)
        filled = np.where(seen, values, filled)
        if fill_defaults:
            filled, known = np.where(known, filled, default), np.ones(n, bool)
        out[c] = pa.array(filled, mask=~known)
    return pa.record_batch(list(out.values()), names=list(out))
