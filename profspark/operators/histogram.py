"""Equal-width histograms over each group's own minimum and maximum.

Bins are half-open ``[edge(b), edge(b+1))`` except the last, which also holds
the maximum; ``edge(i) = lo + i * (hi - lo) / bins`` in double precision.  A
constant group gets the range ``[v - 0.5, v + 0.5]``.  Every bin appears, empty
ones with count 0.

The bin of a value is first estimated by scaling and then corrected by one
against the exact edges, so values that sit on an edge land where the edge
comparison puts them, as NumPy's histogram does.  Counting reads the
frequency table, so the work is one aggregate over distinct values; the
per-group ranges are one row per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profspark.operators.util import join_keys

DEFAULT_BINS = 30


def group_ranges(freq: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``(keys..., lo, hi)``, widened by 0.5 on each side for a constant group."""
    r = freq.groupBy(*keys).agg(F.min("value").alias("_lo"), F.max("value").alias("_hi"))
    same = F.col("_lo") == F.col("_hi")
    return r.select(
        *keys,
        F.when(same, F.col("_lo") - 0.5).otherwise(F.col("_lo")).alias("lo"),
        F.when(same, F.col("_hi") + 0.5).otherwise(F.col("_hi")).alias("hi"),
    )


def edge(i: Column, bins: int) -> Column:
    """``lo + i * w`` with ``w = (hi - lo) / bins``."""
    width = (F.col("hi") - F.col("lo")) / float(bins)
    return F.col("lo") + i.cast("double") * width


def bin_index(x: Column, bins: int = DEFAULT_BINS) -> Column:
    """The 0-based bin of ``x`` given columns ``lo`` and ``hi`` in scope."""
    lo, hi = F.col("lo"), F.col("hi")
    b0 = F.least(F.floor((x - lo) / (hi - lo) * float(bins)), F.lit(bins - 1)).cast("int")
    b1 = F.when(x < edge(b0, bins), b0 - 1).otherwise(b0)
    b2 = F.when((b1 < bins - 1) & (x >= edge(b1 + 1, bins)), b1 + 1).otherwise(b1)
    return F.greatest(F.least(b2, F.lit(bins - 1)), F.lit(0))


def histogram(
    freq: DataFrame,
    keys: Sequence[str],
    bins: int = DEFAULT_BINS,
    split_col: str | None = None,
    split_values: dict[str, object] | None = None,
) -> DataFrame:
    """``(keys..., bin, lower, upper, count)`` from a frequency table.

    With ``split_col``, the frequency table carries one more key whose values
    are counted separately: ``split_values`` maps an output column name to a
    value of ``split_col`` (``None`` collects every other value).  Edges then
    come from all values of the group, so the split counts share them.
    """
    keys = list(keys)
    if bins < 1:
        raise ValueError("bins must be positive")
    ranges = group_ranges(freq, keys)
    binned = join_keys(freq, ranges, keys).withColumn("bin", bin_index(F.col("value"), bins))
    if split_col is None:
        counts = binned.groupBy(*keys, "bin").agg(F.sum("count").alias("count"))
        count_cols = ["count"]
    else:
        named = {k: v for k, v in (split_values or {}).items() if v is not None}
        rest = [k for k, v in (split_values or {}).items() if v is None]
        aggs = [
            F.sum(F.when(F.col(split_col) == F.lit(v), F.col("count")).otherwise(0)).alias(k)
            for k, v in named.items()
        ]
        known = F.col(split_col).isin(*named.values()) if named else F.lit(False)
        aggs += [
            F.sum(F.when(known, 0).otherwise(F.col("count"))).alias(k) for k in rest
        ]
        counts = binned.groupBy(*keys, "bin").agg(*aggs)
        count_cols = list(named) + rest
    grid = ranges.select(*keys, "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = join_keys(grid, counts, keys + ["bin"], "left")
    return out.select(
        *keys,
        "bin",
        edge(F.col("bin"), bins).alias("lower"),
        F.when(F.col("bin") == bins - 1, F.col("hi")).otherwise(edge(F.col("bin") + 1, bins)).alias("upper"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in count_cols],
    )


def histogram_drift(freq: DataFrame, keys: Sequence[str], part: str, bins: int = DEFAULT_BINS) -> DataFrame:
    """``(keys..., part, n, distance, flagged)``: how far each part's histogram lies from its whole group's.

    ``freq`` counts values by group and part.  All parts share the group's
    bins.  The distance is half the summed difference of the bins' shares, 0
    for equal shares and at most 1.  A part is flagged if it lies farther off
    than ``n`` random values of the group would once in 10,000 times, and by
    more than a twentieth.
    """
    keys = list(keys)
    binned = join_keys(freq, group_ranges(freq, keys), keys).withColumn("bin", bin_index(F.col("value"), bins))
    counts = binned.groupBy(*keys, part, "bin").agg(F.sum("count").alias("_c"))
    whole = counts.groupBy(*keys, "bin").agg(F.sum("_c").alias("_w"))
    totals = whole.groupBy(*keys).agg(F.sum("_w").alias("_all"))
    sizes = counts.groupBy(*keys, part).agg(F.sum("_c").alias("n"))
    rows = join_keys(join_keys(join_keys(counts, whole, [*keys, "bin"]), totals, keys), sizes, [*keys, part])
    # Bins that the part leaves empty add the share that the group has there.
    shares = rows.groupBy(*keys, part).agg(
        F.max("n").alias("n"), F.expr("(sum(abs(_c / n - _w / _all)) + greatest(0.0D, 1.0D - sum(_w / _all))) / 2").alias("_d")
    )
    distance = F.expr("CASE WHEN _d < 1e-12 THEN 0.0D ELSE least(_d, 1.0D) END")
    chance = F.expr(f"greatest(0.05D, sqrt({bins - 1} / n) / 2 + sqrt(ln(10000.0D) / (2 * n)))")
    return shares.select(*keys, part, "n", distance.alias("distance"), (distance > chance).alias("flagged"))
