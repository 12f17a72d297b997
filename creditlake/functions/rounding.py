"""Decimal rounding, half away from zero, identical on every engine.

``round(x * 10^d) / 10^d`` rounds the double's own value rather than its
shortest decimal text, so ``0.285`` (stored as 0.28499999...) rounds to
0.28.  The same expression gives the same answer in any SQL engine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(col: Column | str, digits: int = 0) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    if digits == 0:
        return F.round(c.cast("double"), 0)
    scale = float(10 ** digits)
    return F.round(c.cast("double") * F.lit(scale), 0) / F.lit(scale)


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, null when the denominator is 0 or null."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))
