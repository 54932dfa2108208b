"""Column expressions shared by the operators.

Everything here builds a Spark ``Column``; nothing runs Python per row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_MICROS = 3_600_000_000

# Model priority used to break exact backtest ties: lower wins.
MODEL_PRIORITY = {"moving_average": 0, "linear": 1, "seasonal": 2}
MODELS = ("moving_average", "linear", "seasonal")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nz(*cols: str | Column | float) -> Column:
    """First argument that is neither null nor zero; the last one is the fallback.

    Mirrors ``a or b or c`` on numbers: zero and missing both fall through.
    """
    parts = [col(c) if not isinstance(c, (int, float)) else F.lit(float(c)) for c in cols]
    head, tail = parts[:-1], parts[-1]
    return F.coalesce(*[F.nullif(p, F.lit(0.0)) for p in head], tail)


def round_half_even(c: str | Column, digits: int) -> Column:
    """Round half to even on the decimal value.

    The value is first snapped to ``digits + 6`` decimals so that binary noise
    (``2.675`` stored as ``2.67499999...``) cannot decide a tie.
    """
    x = col(c)
    snap = 10.0 ** (digits + 6)
    scale = 10.0**digits
    return F.rint(F.rint(x * F.lit(snap)) / F.lit(1e6)) / F.lit(scale)


def round_6(c: str | Column) -> Column:
    """Value used to compare means for ranking, so near-equal means tie."""
    return round_half_even(c, 6)


def clip(c: str | Column, lo: float | None, hi: float | None) -> Column:
    x = col(c)
    if lo is not None:
        x = F.greatest(x, F.lit(float(lo)))
    if hi is not None:
        x = F.least(x, F.lit(float(hi)))
    return x


def micros_between(start: str | Column, end: str | Column) -> Column:
    """Microseconds from ``start`` to ``end``, two TIMESTAMP_NTZ values; the session's time zone plays no part."""
    seconds = (col(end) - col(start)).cast("interval second").cast("decimal(18,6)")
    return (seconds * F.lit(1_000_000)).cast("long")


def add_hours(ts: str | Column, hours: str | Column) -> Column:
    return col(ts) + F.make_dt_interval(hours=col(hours).cast("int"))


def hour_floor(ts: str | Column) -> Column:
    """The timestamp truncated to its hour, built from its parts so no time zone is involved."""
    t = col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def weekday_monday0(ts: str | Column) -> Column:
    """Day of week with Monday = 0 and Sunday = 6."""
    return F.weekday(col(ts))


def hour_label(hour: str | Column) -> Column:
    """``HH:00 - HH:00`` for an hour of day; 23 gives ``23:00 - 00:00``."""
    h = col(hour)
    return F.format_string("%02d:00 - %02d:00", h, (h + 1) % 24)


def not_nan(c: str | Column) -> Column:
    x = col(c)
    return x.isNotNull() & ~F.isnan(x)


def nan_to_null(c: str | Column) -> Column:
    x = col(c)
    return F.when(~F.isnan(x), x)


TWO_PI = 2.0 * math.pi
