"""Column-level helpers; all are built-in Spark expressions (JVM side, codegen friendly)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000

# Accepted layouts of a registry calculation time: a space or a 'T' between date and time.
CALC_TIME_FORMATS = ["yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd'T'HH:mm:ss"]


def nan_to_null(c: Column) -> Column:
    """Missing measurements are NULL inside the engine; NaN is normalised on entry."""
    return F.nanvl(c, F.lit(None).cast("double"))


def round_half_up(c: Column, digits: int = 4) -> Column:
    """Round half up to ``digits`` decimals: floor(x * 10^d + 0.5) / 10^d.

    Spark's ``round`` works on the decimal expansion while other engines round
    the binary value; the floor form gives the same answer everywhere.
    """
    scale = float(10 ** digits)
    x = nan_to_null(c)
    finite = x.isNotNull() & (F.abs(x) < F.lit(1e12))
    return F.when(finite, F.floor(x * F.lit(scale) + F.lit(0.5)) / F.lit(scale)).otherwise(x)


def parse_calc_time(c: Column) -> Column:
    """Parse 'YYYY-MM-DD HH:MM:SS' (or with 'T'); NULL when the text is not a valid time."""
    text = F.trim(c)
    ok = text.rlike(r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$")
    parsed = F.coalesce(*[F.try_to_timestamp(text, F.lit(fmt)) for fmt in CALC_TIME_FORMATS])
    return F.when(ok, parsed)


def hours_between_floor(ts: Column, start: Column) -> Column:
    """Whole hours from ``start`` to ``ts``, floored on exact microseconds (negative before start)."""
    diff = F.unix_micros(ts) - F.unix_micros(start)
    return F.floor(diff / F.lit(float(MICROS_PER_HOUR))).cast("long")


def hours_between(start: Column, end: Column) -> Column:
    """Hours from ``start`` to ``end``, fractions included."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(float(MICROS_PER_HOUR))


def severity_band(score: Column, watch: float = 0.40, critical: float = 0.70) -> Column:
    """critical >= critical threshold, watch >= watch threshold, else stable; N/A when missing."""
    s = nan_to_null(score)
    return (
        F.when(s.isNull(), F.lit("N/A"))
        .when(s >= F.lit(critical), F.lit("critical"))
        .when(s >= F.lit(watch), F.lit("watch"))
        .otherwise(F.lit("stable"))
    )


def like_any(c: Column, fragments: list[str]) -> Column:
    """Case-insensitive SQL LIKE '%fragment%' for any fragment; '_' stays a one-character wildcard."""
    if not fragments:
        return F.lit(False)
    out = None
    for frag in fragments:
        cond = c.ilike(f"%{frag}%")
        out = cond if out is None else (out | cond)
    return out


def softplus(a: Column) -> Column:
    """log(1 + e^a) without overflow."""
    return F.greatest(a, F.lit(0.0)) + F.log1p(F.exp(-F.abs(a)))


def sigmoid(a: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-a))
