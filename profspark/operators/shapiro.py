"""Shapiro-Wilk normality test per group, as a Spark job.

Royston's approximation (AS R94, Applied Statistics 44, 1995) in closed
form: the coefficients come from normal scores of the ranks with polynomial
corrections for the outermost pair, and the p-value from a normalising
transform of W.  ``shapiro_wilk`` takes a bounded sample per group (see
``operators.sampling``), ``shapiro_wilk_all`` all values of groups of any size;
once values have ranks, the test is Column arithmetic and one aggregate.

With the sample sorted ascending and i = 1..n:

* m_i = Phi^-1((i - 0.375) / (n + 0.25)), S = sum m_i^2, u = 1 / sqrt(n);
* a_n = m_n / sqrt(S) + poly1(u) and, when n > 5, a_(n-1) = m_(n-1) / sqrt(S)
  + poly2(u); the low end mirrors them; every other a_i = m_i / sqrt(phi);
* W = (sum a_i x_i)^2 / sum (x_i - mean)^2, clamped to at most 1;
* n = 3 has exact coefficients and an exact arcsine p-value.

n < 3 or a constant sample gives NULL W and p.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from profspark.functions.normal import normal_quantile_sql, normal_upper_tail_sql
from profspark.functions.sqltext import dbl, ident, poly
from profspark.operators.distribution import value_band
from profspark.operators.ranking import banded_rank
from profspark.operators.util import join_keys

MAX_SAMPLE = 5000
STRETCH = 10_000

# Royston's corrections of the outermost coefficients, powers u^1..u^5 (u = 1/sqrt(n)).
POLY_AN = [0.221157, -0.147981, -2.071190, 4.434685, -2.706056]
POLY_AN1 = [0.042981, -0.293762, -1.752461, 5.682633, -3.582633]
# Normalising transform for 4 <= n <= 11: gamma, mean and log-sd polynomials in n.
SMALL_GAMMA = [-2.273, 0.459]
SMALL_MU = [0.5440, -0.39978, 0.025054, -6.714e-4]
SMALL_SIGMA = [1.3822, -0.77857, 0.062767, -0.0020322]
# Normalising transform for n >= 12: mean and log-sd polynomials in ln(n).
LARGE_MU = [-1.5861, -0.31082, -0.083751, 0.0038915]
LARGE_SIGMA = [-0.4803, -0.082676, 0.0030302]


def _score_sql(i: str, n: str) -> str:
    return normal_quantile_sql(f"((CAST({i} AS DOUBLE) - 0.375D) / (CAST({n} AS DOUBLE) + 0.25D))")


def with_p_value(df: DataFrame, w_col: str = "w", n_col: str = "n", out_col: str = "p_value") -> DataFrame:
    """Add the p-value of Royston's normalising transform for statistic ``w_col``.

    Intermediates are named columns, so no expression is copied into another.
    """
    w, n = ident(w_col), ident(n_col)
    nd = f"CAST({n} AS DOUBLE)"
    staged = df.withColumns(
        {
            "_w1": F.expr(f"ln(1.0D - {w})"),
            "_gamma": F.expr(poly(SMALL_GAMMA, nd)),
            "_ln_n": F.expr(f"ln({nd})"),
        }
    )
    small_z = f"((-ln(_gamma - _w1) - {poly(SMALL_MU, nd)}) / exp({poly(SMALL_SIGMA, nd)}))"
    large_z = f"((_w1 - {poly(LARGE_MU, '_ln_n')}) / exp({poly(LARGE_SIGMA, '_ln_n')}))"
    staged = staged.withColumn(
        "_z",
        F.expr(
            f"CASE WHEN {n} >= 4 AND {n} <= 11 AND _w1 < _gamma THEN {small_z} "
            f"WHEN {n} >= 12 THEN {large_z} END"
        ),
    ).withColumn("_tail", F.expr(normal_upper_tail_sql("_z")))
    exact3 = f"greatest(0.0D, {dbl(6.0 / math.pi)} * (asin(sqrt({w})) - {dbl(math.pi / 3.0)}))"
    p = (
        f"CASE WHEN {w} IS NULL OR {n} IS NULL OR {n} < 3 THEN CAST(NULL AS DOUBLE) "
        f"WHEN {w} >= 1.0D THEN 1.0D "
        f"WHEN {n} = 3 THEN least({exact3}, 1.0D) "
        f"WHEN {n} <= 11 AND _w1 >= _gamma THEN 0.0D "
        f"ELSE _tail END"
    )
    return staged.withColumn(out_col, F.expr(p)).drop("_w1", "_gamma", "_ln_n", "_z", "_tail")


def shapiro_wilk(sample: DataFrame, keys: Sequence[str], value_col: str = "value") -> DataFrame:
    """``(keys..., n, w, p_value)`` for each group of ``sample``.

    ``sample`` holds at most ``MAX_SAMPLE`` values per group, which is the
    range the approximation is built for; a window ranks each group.
    """
    x = F.col(value_col)
    group = Window.partitionBy(*keys)
    ranked = sample.select(
        *keys,
        x.alias("_x"),
        F.row_number().over(group.orderBy(value_col)).alias("_i"),
        F.count(F.lit(1)).over(group).alias("_n"),
        F.avg(x).over(group).alias("_mean"),
    )
    return _test_ranked(ranked, keys)


def shapiro_wilk_all(freq: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``(keys..., n, w, p_value)`` over all values of each group, however many.

    ``freq`` is a frequency table ``(keys..., value, count)`` of finite values.
    Ranks are found band by band, and a value's ranks are listed in stretches
    of ``STRETCH``, spread over the tasks, so neither a large group nor a hot
    value stays in one of them.  Above ``MAX_SAMPLE`` values p leans high.
    """
    keys = list(keys)
    totals = freq.groupBy(*keys).agg(
        F.sum("count").alias("_n"), (F.sum(F.col("count") * F.col("value")) / F.sum("count")).alias("_mean")
    )
    placed = banded_rank(freq, keys, value_band("value"), [F.col("value")], F.col("count"))
    stretches = join_keys(placed, totals, keys).select(
        *keys, F.col("value").alias("_x"), "_n", "_mean", (F.col("_rank") + F.col("count")).alias("_last"),
        F.expr(f"explode(sequence(_rank + 1, _rank + count, {STRETCH}L))").alias("_first"),
    )
    ranked = stretches.repartition(*keys, "_first").select(
        *keys, "_x", "_n", "_mean", F.expr(f"explode(sequence(_first, least(_last, _first + {STRETCH - 1}L)))").alias("_i")
    )
    return _test_ranked(ranked, keys)


def _test_ranked(ranked: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The test from one row per value: ``(keys..., _x, _i, _n, _mean)`` with ``_i`` its rank from 1.

    The two outermost coefficients on each side depend on the sum of all
    squared scores.  They multiply only four values, which are picked out on the
    way, so one aggregate per group is enough.
    """
    keys = list(keys)
    outer = "(_i = 1 OR _i = _n OR (_n > 5 AND (_i = 2 OR _i = _n - 1)))"
    sums = (
        ranked.withColumns({"_m": F.expr(_score_sql("_i", "_n")), "_d": F.expr("_x - _mean")})
        .groupBy(*keys)
        .agg(
            F.max("_n").cast("long").alias("n"),
            F.expr("sum(_m * _m)").alias("_S"),
            F.expr(f"sum(CASE WHEN {outer} THEN 0.0D ELSE _m * _d END)").alias("_inner"),
            F.expr("sum(_d * _d)").alias("_ssq"),
            F.expr("max(_x) - min(_x)").alias("_range"),
            F.expr("max(CASE WHEN _i = _n - 1 THEN _x END) - max(CASE WHEN _i = 2 THEN _x END)").alias("_range1"),
        )
        .withColumn("_S", F.expr("CASE WHEN n >= 3 THEN _S END"))  # fewer values have no coefficients
        .withColumns({"_mn": F.expr(_score_sql("n", "n")), "_mn1": F.expr(_score_sql("n - 1", "n")), "_u": F.expr("1.0D / sqrt(CAST(n AS DOUBLE))")})
        .withColumns(
            {
                "_an": F.expr(f"CASE WHEN n = 3 THEN {dbl(math.sqrt(0.5))} ELSE _mn / sqrt(_S) + {poly([0.0, *POLY_AN], '_u')} END"),
                "_an1": F.expr(f"CASE WHEN n > 5 THEN _mn1 / sqrt(_S) + {poly([0.0, *POLY_AN1], '_u')} ELSE 0.0D END"),
                "_mn1": F.expr("CASE WHEN n > 5 THEN _mn1 ELSE 0.0D END"),
            }
        )
        .withColumn("_phi", F.expr("CASE WHEN n > 3 THEN (_S - 2 * _mn * _mn - 2 * _mn1 * _mn1) / (1 - 2 * _an * _an - 2 * _an1 * _an1) END"))
        .withColumn("_sax", F.expr("coalesce(_inner / sqrt(_phi), 0.0D) + _an * _range + _an1 * coalesce(_range1, 0.0D)"))
    )
    w = F.expr("CASE WHEN n >= 3 AND _range > 0 AND _ssq > 0 THEN least(1.0D, _sax * _sax / _ssq) END")
    return with_p_value(sums.select(*keys, "n", w.alias("w")))
