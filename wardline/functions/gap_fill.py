"""Gap filling of many windows at once, on arrays (windows, hours, columns).

The rules are those of ``wardline.operators.impute``.  Every window covers the
same number of hours and brings, per column, the last value from before them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LIMIT_HOURS = 6
DEFAULT, FILLED, MEASURED = 0, 1, 2


@dataclass(frozen=True)
class FillRules:
    """Per column: imputation method, default, and whether an hour without a value counts as zero (sums)."""

    methods: tuple[str | None, ...]
    defaults: tuple[float, ...]
    zero_sums: tuple[bool, ...]


@dataclass
class Earlier:
    """The last value of each column before the first hour: its hour, value and whether it was measured."""

    hour: np.ndarray
    value: np.ndarray
    measured: np.ndarray


def _take(values: np.ndarray, at: np.ndarray, limit: int) -> np.ndarray:
    return np.take_along_axis(values, np.clip(at, 0, limit - 1), axis=1)


def fill(values: np.ndarray, present: np.ndarray, earlier: Earlier, rules: FillRules) -> tuple[np.ndarray, np.ndarray]:
    """Gap-free values, and for each whether it was measured, filled from measured ones, or a default.

    ``values`` holds NaN where nothing was measured; ``present`` tells which
    hours have a measurement of any column.  Hours are counted from 0, those of
    ``earlier`` are negative (-inf where there is no earlier value).
    """
    measured = ~np.isnan(values)
    sums = np.array(rules.zero_sums)
    known = np.where(~measured & sums & present[:, :, None], 0.0, values)
    seen = ~np.isnan(known)
    n = known.shape[1]
    hour = np.arange(n)[None, :, None]
    back = np.maximum.accumulate(np.where(seen, hour, -1), axis=1)
    ahead = np.minimum.accumulate(np.where(seen, hour, n)[:, ::-1], axis=1)[:, ::-1]
    inside, follows = back >= 0, ahead < n
    first = {k: getattr(earlier, k)[:, None, :] for k in ("hour", "value", "measured")}
    before_hour = np.where(inside, back, first["hour"])
    before = np.where(inside, _take(known, back, n), first["value"])
    before_real = np.where(inside, _take(measured, back, n), first["measured"])
    after, after_real = np.where(follows, _take(known, ahead, n), np.nan), follows & _take(measured, ahead, n)
    has_before = before_hour > -np.inf

    out, real = np.full(known.shape, np.nan), np.zeros(known.shape, bool)
    with np.errstate(invalid="ignore", divide="ignore"):
        for method in {*rules.methods}:
            c = [i for i, other in enumerate(rules.methods) if other == method]
            b, a, p = before[:, :, c], after[:, :, c], has_before[:, :, c]
            if method in ("interpolate_ffill_bfill", "interpolate_limit"):
                since = hour - before_hour[:, :, c]
                step = np.minimum(since, LIMIT_HOURS) if method == "interpolate_limit" else since
                between = b + (a - b) * step / (ahead[:, :, c] - before_hour[:, :, c])
                both = p & follows[:, :, c]
                out[:, :, c] = np.where(both, between, np.where(p, b, a))
                real[:, :, c] = (p & before_real[:, :, c]) | after_real[:, :, c]
            elif method in ("ffill", "ffill_zero"):
                out[:, :, c] = np.where(p, b, 0.0 if method == "ffill_zero" else np.array(rules.defaults)[c])
                real[:, :, c] = p & before_real[:, :, c]
            elif method == "ffill_bfill":
                out[:, :, c] = np.where(p, b, a)
                real[:, :, c] = np.where(p, before_real[:, :, c], after_real[:, :, c])
            elif method == "fillna_zero":
                out[:, :, c] = 0.0
    out = np.where(seen, known, out)
    out = np.where(np.isnan(out), np.array(rules.defaults), out)
    return out, np.where(measured, MEASURED, np.where(real & ~seen, FILLED, DEFAULT))
