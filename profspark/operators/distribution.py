"""Moments, mode and exact quantiles of every group in one distributed pass.

Input is a frequency table ``(keys..., value, count)`` (see
``operators.frequency``).  Quantile p of n ascending values is
``x[floor h] + (h - floor h)(x[ceil h] - x[floor h])`` with ``h = p (n - 1)``
(zero-based ranks), the linear method of NumPy and pandas.

Spark's ``percentile`` keeps every distinct value of a group in one task's
memory, and a window ordered within a group sorts the whole group in one
task; both break when a group holds billions of distinct values.  Here each
group is cut into value bands instead:

1. Every distinct value gets a band from its binary exponent and leading
   mantissa bits (``value_band``); the band never decreases as the value grows.
   Values that lie close together far from zero, such as ids, would share one
   band, so bands with many values are cut into even steps between their own
   least and greatest value (``split_crowded``).
2. A window keyed by ``(group, band)`` and ordered by value gives each row its
   running count inside its band; no task ever sees more than one band.
3. The per-band totals (a table of at most a few thousand rows per group) give
   every band its first rank and every group its size, mean and highest count.
4. One aggregate per group then reads every row with its global rank range and
   returns n, mean, the central moments, min, max, the mode and, for each
   requested level, the values at ranks floor(h) and ceil(h).

Hot values cost nothing extra, since each is a single row of the frequency
table.  The plan is four shuffles: the frequency table, the band window, the
small band table and the final aggregate, which combines on the map side.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from profspark.operators.util import join_keys

DEFAULT_BAND_BITS = 10
DEFAULT_BAND_ROWS = 20_000  # distinct values that a band may hold before it is split


def value_band_sql(x: str, bits: int = DEFAULT_BAND_BITS) -> str:
    """SQL text of a long that never decreases as ``x`` grows: sign, exponent, mantissa bits.

    ``floor(log2 |x|)`` can be off by one near powers of two, so the exponent is
    corrected against exact powers of two; the mantissa ``|x| / 2^e`` then lies
    in [1, 2) exactly and its leading ``bits`` bits are exact too.
    """
    scale = 1 << bits
    ax = f"abs({x})"
    e0 = f"floor(log2({ax}))"
    e = (
        f"(CASE WHEN pow(2.0D, {e0}) > {ax} THEN {e0} - 1 "
        f"WHEN pow(2.0D, {e0} + 1) <= {ax} THEN {e0} + 1 ELSE {e0} END)"
    )
    mag = f"(({e} + 1075) * {scale} + floor(({ax} / pow(2.0D, {e}) - 1.0D) * {float(scale)!r}D) + 1)"
    top = 2200 * scale
    return (
        f"CAST(CASE WHEN {x} = 0 THEN 0 WHEN {x} = double('inf') THEN {top} "
        f"WHEN {x} = double('-inf') THEN -{top} WHEN {x} > 0 THEN {mag} ELSE -{mag} END AS BIGINT)"
    )


def value_band(x: str, bits: int = DEFAULT_BAND_BITS) -> Column:
    """Column form of ``value_band_sql``; ``x`` is a column name or SQL text."""
    return F.expr(value_band_sql(x, bits))


def split_crowded(banded: DataFrame, keys: Sequence[str], most: int) -> DataFrame:
    """Renumber ``_band`` so that bands with over ``most`` rows become several, in the order of ``value``.

    The table of crowded bands is small, and mostly empty, so the join that
    brings their bounds to the rows is a broadcast.
    """
    bounds = [F.count(F.lit(1)).alias("_rows"), F.min("value").alias("_low"), F.max("value").alias("_high")]
    crowded = banded.groupBy(*keys, "_band").agg(*bounds).where((F.col("_rows") > most) & (F.col("_high") > F.col("_low")))
    step = F.expr(f"CAST(coalesce(floor((value - _low) / (_high - _low) * (_rows / {most})), 0) AS BIGINT)")
    rows = join_keys(banded, crowded, [*keys, "_band"], "left")
    return rows.withColumn("_band", F.col("_band") * (1 << 36) + step).drop("_rows", "_low", "_high")


def quantile_column_name(p: float) -> str:
    """Column name for quantile p: ``q25`` for quartiles, ``p05`` otherwise."""
    pct = round(p * 100, 6)
    if float(pct).is_integer():
        k = int(pct)
        return f"q{k:02d}" if k in (25, 50, 75) else f"p{k:02d}"
    return "p" + str(pct).replace(".", "_")


def distribution_profile(
    freq: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, float] | None = None,
    band_bits: int = DEFAULT_BAND_BITS,
    band_rows: int = DEFAULT_BAND_ROWS,
) -> DataFrame:
    """Per group: ``n, n_distinct, mean, variance, std, skewness, kurtosis, min,
    max, mode, mode_count`` and one column per entry of ``quantiles`` (name -> level).

    ``variance`` has divisor n - 1 (NULL when n < 2), ``std`` divisor n;
    skewness m3 / m2^1.5 and excess kurtosis m4 / m2^2 - 3 are uncorrected and
    NULL for a constant group.  The mode is the most frequent value, the
    smallest on ties.  ``freq`` must hold no NULL or NaN values.
    """
    keys = list(keys)
    quantiles = dict(quantiles or {})
    for p in quantiles.values():
        if not 0.0 <= float(p) <= 1.0:
            raise ValueError("quantile levels must lie in [0, 1]")
    value, count = F.col("value"), F.col("count")

    banded = freq.select(*keys, value, count, value_band("value", band_bits).alias("_band"))
    banded = split_crowded(banded, keys, band_rows)
    in_band = Window.partitionBy(*keys, "_band").orderBy("value").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranked = banded.withColumn("_local_end", F.sum(count).over(in_band))

    whole = Window.partitionBy(*keys)
    running = whole.orderBy("_band").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bands = (
        banded.groupBy(*keys, "_band")
        .agg(F.sum(count).alias("_bn"), F.sum(count * value).alias("_bsx"), F.max(count).alias("_btop"))
        .select(
            *keys,
            "_band",
            (F.sum("_bn").over(running) - F.col("_bn")).alias("_bstart"),
            F.sum("_bn").over(whole).alias("_n"),
            (F.sum("_bsx").over(whole) / F.sum("_bn").over(whole)).alias("_mean"),
            F.max("_btop").over(whole).alias("_top"),
        )
    )

    rows = join_keys(ranked, bands, keys + ["_band"]).select(
        *keys,
        value,
        count,
        "_n",
        "_mean",
        "_top",
        (F.col("_bstart") + F.col("_local_end") - count).alias("_cstart"),
        (F.col("_bstart") + F.col("_local_end")).alias("_cend"),
    )

    rows = rows.withColumn("_d", F.col("value") - F.col("_mean"))
    aggs = [
        F.max("_n").alias("n"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.max("_mean").alias("mean"),
        F.expr("sum(count * _d * _d)").alias("_s2"),
        F.expr("sum(count * _d * _d * _d)").alias("_s3"),
        F.expr("sum(count * _d * _d * _d * _d)").alias("_s4"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
        F.expr("min(CASE WHEN count = _top THEN value END)").alias("mode"),
        F.max("_top").alias("mode_count"),
    ]
    for i, p in enumerate(quantiles.values()):
        h = f"({float(p)!r}D * (_n - 1))"
        for side, fn in (("lo", "floor"), ("hi", "ceil")):
            r = f"{fn}({h})"
            aggs.append(F.expr(f"max(CASE WHEN {r} >= _cstart AND {r} < _cend THEN value END)").alias(f"_{side}{i}"))
    agg = rows.groupBy(*keys).agg(*aggs)

    n = F.col("n").cast("double")
    # A constant group has m2 = 0 exactly; the computed mean may differ from the
    # value in its last bit, so constancy is read from min = max instead.
    spread = F.col("max") > F.col("min")
    s2, s3, s4 = F.col("_s2"), F.col("_s3"), F.col("_s4")
    out = [
        *keys,
        "n",
        "n_distinct",
        "mean",
        F.when(F.col("n") < 2, F.lit(None).cast("double"))
        .when(spread, s2 / (n - 1))
        .otherwise(F.lit(0.0))
        .alias("variance"),
        F.when(spread, F.sqrt(s2 / n)).otherwise(F.lit(0.0)).alias("std"),
        F.when(spread & (s2 > 0), F.sqrt(n) * s3 / F.pow(s2, 1.5)).alias("skewness"),
        F.when(spread & (s2 > 0), n * s4 / (s2 * s2) - 3.0).alias("kurtosis"),
        "min",
        "max",
        "mode",
        "mode_count",
    ]
    for i, (name, p) in enumerate(quantiles.items()):
        h = f"({float(p)!r}D * (n - 1))"
        out.append(F.expr(f"_lo{i} + ({h} - floor({h})) * (_hi{i} - _lo{i})").alias(name))
    return agg.select(*out)
