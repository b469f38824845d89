"""Approximate statistics built on mergeable sketches.

All of these are ordinary aggregates with a partial step on the map side, so
their cost is one pass over the data and a shuffle of small sketches.

* ``approx_quantiles``: ``percentile_approx`` (Greenwald-Khanna style) with a
  relative rank error of ``1 / accuracy``; results are observed values.
* ``approx_distinct_counts``: DataSketches HLL per column over 64-bit value
  hashes.  Small cardinalities are held as exact coupon lists, so columns
  with few distinct values come out exact.
* ``frequent_values``: values above a share of their column's values, with
  their counts read from the frequency table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from profspark.operators.quality import comparable_value
from profspark.schema import positions_of

DEFAULT_ACCURACY = 10_000
DEFAULT_LG_K = 16


def approx_quantiles(
    long: DataFrame, keys: Sequence[str], probs: Sequence[float], accuracy: int = DEFAULT_ACCURACY
) -> DataFrame:
    """``(keys..., p, value)``: observed values within rank error ``1/accuracy``."""
    probs = [float(p) for p in probs]
    agg = long.groupBy(*keys).agg(F.percentile_approx("value", probs, accuracy).alias("_q"))
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("_q").alias("value"))
    return agg.select(*keys, F.inline(pairs))


def _hll_input(c, dt: T.DataType):
    """A long per value that is equal exactly when the values count as the same.

    Strings are hashed to 64 bits first: the sketch ignores empty strings,
    which are values here.
    """
    if isinstance(dt, T.StringType):
        return F.when(c.isNotNull(), F.xxhash64(c))
    if isinstance(dt, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return c.cast("long")
    return F.when(c.isNotNull(), F.xxhash64(comparable_value(c, dt)))


def approx_distinct_counts(
    df: DataFrame, columns: Sequence[str] | None = None, lg_k: int = DEFAULT_LG_K
) -> DataFrame:
    """``(column_name, position, n_distinct_estimate)`` from one HLL sketch per column.

    ``lg_k = 16`` gives a relative standard error of about 0.4 %.
    """
    columns = list(columns) if columns is not None else list(df.columns)
    positions = positions_of(df)
    types = {f.name: f.dataType for f in df.schema.fields}
    cells = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(positions[c]).alias("position"),
            F.hll_sketch_estimate(F.hll_sketch_agg(_hll_input(F.col(f"`{c}`"), types[c]), lg_k)).alias(
                "n_distinct_estimate"
            ),
        )
        for c in columns
    ]
    return df.agg(F.array(*cells).alias("_c")).select(F.inline("_c")).orderBy("position")


def frequent_values(freq: DataFrame, keys: Sequence[str], share: float = 0.01) -> DataFrame:
    """``(keys..., value, est_count)`` for values holding more than ``share`` of their group.

    Counts come from the frequency table, which has already combined rows on
    the map side; the group totals are one row per group.
    """
    keys = list(keys)
    totals = freq.groupBy(*keys).agg(F.sum("count").alias("_n"))
    return (
        freq.join(totals, keys)
        .where(F.col("count") > F.lit(share) * F.col("_n"))
        .select(*keys, "value", F.col("count").alias("est_count"))
    )
