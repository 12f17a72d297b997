"""Exact order statistics of many columns, without gathering a column anywhere.

Spark's exact ``percentile`` keeps every value of a group in one buffer, so
a global median would sit in a single task.  Here each column's target ranks
are found by narrowing value intervals: every pass counts the values of each
open interval in ``BUCKETS`` equal-width buckets (a small grouped aggregate,
partially aggregated before its shuffle) and keeps, per target, the bucket
holding its rank.  A target is settled when its bucket holds one distinct
value, or when the bucket is small enough (``GATHER_LIMIT`` values) to fetch
and sort on the driver.  Only bucket counts and bounded buckets ever leave the
executors.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 512
GATHER_LIMIT = 4096
MAX_PASSES = 40


@dataclass
class _Target:
    key: tuple            # (group, column)
    rank: int             # 0-based rank among the column's non-null values
    lo: float
    hi: float
    offset: int           # rank within [lo, hi]
    value: float | None = None
    gather: bool = False


def long_values(df: DataFrame, columns: list[str], group_col: str | None = None) -> DataFrame:
    """(group, column, value) rows of every non-null numeric value."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value"))
                      for c in columns])
    group = F.col(group_col) if group_col else F.lit(None).cast("string")
    return (df.select(group.alias("grp"), F.inline(pairs))
            .where(F.col("value").isNotNull() & ~F.isnan("value")))


def _interval_id(targets: list[_Target]) -> tuple[Column, dict[int, tuple]]:
    """Column mapping each long row to the open interval it falls in (or null)."""
    intervals: dict[tuple, int] = {}
    for t in targets:
        intervals.setdefault((t.key, t.lo, t.hi), len(intervals))
    expr = None
    for (key, lo, hi), iid in intervals.items():
        grp, col = key
        cond = ((F.col("column") == col) & (F.col("value") >= F.lit(lo))
                & (F.col("value") <= F.lit(hi)))
        cond = cond & (F.col("grp").isNull() if grp is None else F.col("grp") == grp)
        expr = F.when(cond, iid) if expr is None else expr.when(cond, iid)
    return expr, {iid: k for k, iid in intervals.items()}


def order_statistics(long: DataFrame, wanted: dict[tuple, list[int]]) -> dict[tuple, dict[int, float]]:
    """Values at the given 0-based ranks, per (group, column) key.

    ``long`` has columns grp, column, value (non-null).  ``wanted`` maps each
    key to the ranks needed; ranks must be below the key's value count.
    """
    if not wanted:
        return {}
    bounds = {(r["grp"], r["column"]): (r["lo"], r["hi"])
              for r in long.groupBy("grp", "column")
              .agg(F.min("value").alias("lo"), F.max("value").alias("hi")).collect()}
    targets = [_Target(k, r, *bounds[k], offset=r) for k, ranks in wanted.items()
               for r in sorted(set(ranks))]
    for t in targets:
        if t.lo == t.hi:
            t.value = t.lo
    for _ in range(MAX_PASSES):
        open_ = [t for t in targets if t.value is None and not t.gather]
        if not open_:
            break
        iid_col, by_id = _interval_id(open_)
        width = {iid: (hi - lo) for iid, (_, lo, hi) in by_id.items()}
        lo_of = {iid: lo for iid, (_, lo, _) in by_id.items()}
        lo_expr = None
        w_expr = None
        for iid in by_id:
            lo_expr = (F.when(F.col("iid") == iid, F.lit(lo_of[iid])) if lo_expr is None
                       else lo_expr.when(F.col("iid") == iid, F.lit(lo_of[iid])))
            w_expr = (F.when(F.col("iid") == iid, F.lit(width[iid])) if w_expr is None
                      else w_expr.when(F.col("iid") == iid, F.lit(width[iid])))
        bucket = F.least(
            F.floor((F.col("value") - lo_expr) / w_expr * F.lit(float(BUCKETS))),
            F.lit(BUCKETS - 1)).cast("int")
        counts = (long.withColumn("iid", iid_col).where(F.col("iid").isNotNull())
                  .withColumn("bucket", bucket)
                  .groupBy("iid", "bucket")
                  .agg(F.count(F.lit(1)).alias("n"), F.min("value").alias("bmin"),
                       F.max("value").alias("bmax"))
                  .collect())
        per_interval: dict[int, list] = {}
        for r in counts:
            per_interval.setdefault(r["iid"], []).append((r["bucket"], r["n"], r["bmin"], r["bmax"]))
        id_of = {k: iid for iid, k in by_id.items()}
        for t in open_:
            rows = sorted(per_interval[id_of[(t.key, t.lo, t.hi)]])
            seen = 0
            for _, n, bmin, bmax in rows:
                if t.offset < seen + n:
                    t.offset -= seen
                    t.lo, t.hi = bmin, bmax
                    if bmin == bmax:
                        t.value = bmin
                    elif n <= GATHER_LIMIT:
                        t.gather = True
                    break
                seen += n
    gathered = [t for t in targets if t.value is None]
    if gathered:
        iid_col, by_id = _interval_id(gathered)
        values: dict[int, list[float]] = {}
        for r in (long.withColumn("iid", iid_col).where(F.col("iid").isNotNull())
                  .select("iid", "value").collect()):
            values.setdefault(r["iid"], []).append(r["value"])
        id_of = {k: iid for iid, k in by_id.items()}
        for t in gathered:
            vals = sorted(values[id_of[(t.key, t.lo, t.hi)]])
            t.value = vals[t.offset]
    out: dict[tuple, dict[int, float]] = {}
    for t in targets:
        out.setdefault(t.key, {})[t.rank] = t.value
    return out


def interpolated_quantiles(long: DataFrame, counts: dict[tuple, int],
                           probs: list[float]) -> dict[tuple, list[float | None]]:
    """Quantiles by linear interpolation at position ``p * (count - 1)``."""
    wanted = {}
    for key, n in counts.items():
        if n:
            ranks = []
            for p in probs:
                h = p * (n - 1)
                lo = math.floor(h)
                ranks += [lo, min(lo + 1, n - 1)]
            wanted[key] = ranks
    stats = order_statistics(long, wanted)
    out = {}
    for key, n in counts.items():
        if not n:
            out[key] = [None] * len(probs)
            continue
        vals = []
        for p in probs:
            h = p * (n - 1)
            lo = math.floor(h)
            a, b = stats[key][lo], stats[key][min(lo + 1, n - 1)]
            frac = h - lo
            vals.append(a + (b - a) * frac if frac else a)
        out[key] = vals
    return out


def exact_median(df: DataFrame, column: str) -> float | None:
    """Median of a column's non-null values (mean of the two middle ones)."""
    long = long_values(df, [column])
    n = long.count()
    if n == 0:
        return None
    return interpolated_quantiles(long, {(None, column): n}, [0.5])[(None, column)][0]


def exact_medians(df: DataFrame, columns: list[str]) -> dict[str, float | None]:
    """Medians of several columns, sharing every pass over the data."""
    long = long_values(df, columns)
    counts = {(None, c): 0 for c in columns}
    for r in long.groupBy("column").count().collect():
        counts[(None, r["column"])] = r["count"]
    q = interpolated_quantiles(long, counts, [0.5])
    return {c: q[(None, c)][0] for c in columns}
