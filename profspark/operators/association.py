"""How measures relate: to each other, to a label, and to repeated measurements.

Each result comes from sums that tasks build on their own and Spark adds up, so
only small tables are shuffled besides the frequency table.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from profspark.functions.sqltext import clean_double, ident
from profspark.operators.distribution import value_band
from profspark.operators.long import feature_values
from profspark.operators.moments import wide_moments
from profspark.operators.ranking import banded_rank

def finite_columns(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` and ``columns`` as doubles, with NaN and infinite cells as NULL."""
    cells = [f"CASE WHEN abs({clean_double(ident(c))}) < double('inf') THEN {clean_double(ident(c))} END AS {ident(c)}" for c in columns]
    return df.select(*(F.col(ident(k)) for k in keep), *map(F.expr, cells))


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(feature_a, feature_b, n, correlation)``: Pearson's coefficient of every pair of columns.

    A pair uses the rows in which both cells are present and finite.  The
    coefficient is NULL with fewer than two such rows or if either column is
    constant in them.  Each task reduces its rows to means and products of
    deviations for every pair, in numpy, and Spark merges these.  All are taken
    over the pair's own rows and from about the column's median, so neither
    outliers in other rows nor values far from zero cost digits.
    """
    columns = list(columns)
    values = finite_columns(df, columns)
    middle = values.agg(*(F.percentile_approx(ident(c), 0.5, 100).alias(f"m{i}") for i, c in enumerate(columns))).first()
    middle = np.array([m or 0.0 for m in middle])
    first, second = np.triu_indices(len(columns), 1)

    def reduce_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            part = _pair_moments(np.stack([c.to_numpy(zero_copy_only=False).astype(float) for c in batch.columns], 1) - middle)
            total = part if total is None else _merged(total, part)
        if total:
            a, b = first, second
            n, mean, square, product, low, high = total
            found = [n[a, b], mean[a, b], mean[b, a], square[a, b], square[b, a], product[a, b], low[a, b], low[b, a], high[a, b], high[b, a]]
            yield pa.RecordBatch.from_arrays([pa.array(a.astype(np.int32)), pa.array(b.astype(np.int32)), *map(pa.array, found)], names)

    names = ["a", "b", "n", "mean_a", "mean_b", "aa", "bb", "ab", "low_a", "low_b", "high_a", "high_b"]
    schema = ", ".join(f"{c} {'int' if c in ('a', 'b') else 'double'}" for c in names)
    pair = Window.partitionBy("a", "b")
    off = {f"off_{c}": F.col(f"mean_{c}") - F.sum(F.col("n") * F.col(f"mean_{c}")).over(pair) / F.sum("n").over(pair) for c in "ab"}
    parts = values.mapInArrow(reduce_rows, schema).where("n > 0").withColumns(off)
    sums = {"n": "n", **{c: f"{c} + n * off_{c[0]} * off_{c[1]}" for c in ("aa", "bb", "ab")}}
    bounds = [(F.min if c.startswith("low") else F.max)(c).alias(c) for c in names[-4:]]
    total = parts.groupBy("a", "b").agg(*(F.sum(F.expr(x)).alias(c) for c, x in sums.items()), *bounds)
    r = "CASE WHEN n >= 2 AND high_a > low_a AND high_b > low_b THEN greatest(-1.0D, least(1.0D, ab / nullif(sqrt(aa) * sqrt(bb), 0.0D))) END"
    pairs = [(int(a), int(b), columns[a], columns[b]) for a, b in zip(first, second)]
    named = df.sparkSession.createDataFrame(pairs, "a int, b int, feature_a string, feature_b string").join(total, ["a", "b"], "left")
    return named.select("feature_a", "feature_b", F.coalesce(F.col("n").cast("long"), F.lit(0).cast("long")).alias("n"), F.expr(r).alias("correlation"))


def _pair_moments(x: np.ndarray) -> tuple[np.ndarray, ...]:
    """For columns i and j over the rows that have both: number, i's mean, its squared deviations, their products with j's, i's range."""
    there = ~np.isnan(x)
    n = there.T.astype(float) @ there
    mean = np.where(there, x, 0).T @ there / np.maximum(n, 1)
    square, product, low, high = (np.zeros_like(n) for _ in range(4))
    for j in range(x.shape[1]):
        rows = x[there[:, j]]
        away = rows - mean[:, j]
        square[:, j] = np.nansum(away * away, axis=0)
        product[:, j] = np.nansum(away * (rows[:, j, None] - mean[j]), axis=0)
        low[:, j] = np.fmin.reduce(rows, axis=0, initial=np.inf)
        high[:, j] = np.fmax.reduce(rows, axis=0, initial=-np.inf)
    return n, mean, square, product, low, high


def _merged(one: tuple[np.ndarray, ...], other: tuple[np.ndarray, ...]) -> tuple[np.ndarray, ...]:
    """The pair moments of two sets of rows together."""
    n = one[0] + other[0]
    apart, weight = other[1] - one[1], one[0] * other[0] / np.maximum(n, 1)
    return (
        n,
        one[1] + apart * other[0] / np.maximum(n, 1),
        one[2] + other[2] + apart * apart * weight,
        one[3] + other[3] + apart * apart.T * weight,
        np.minimum(one[4], other[4]),
        np.maximum(one[5], other[5]),
    )


def separation(df: DataFrame, columns: Sequence[str], positive: Column) -> DataFrame:
    """``(position, n_negative, n_positive, auc)`` of each column with values.

    ``auc`` is the share of all pairs of a positive and a negative row in which
    the positive one has the larger value, ties counting one half.  It follows
    from the number of negative rows below each distinct value, so no pair is
    ever formed.
    """
    long = feature_values(df.withColumn("_positive", positive), columns, keys=["_positive"])
    counts = long.groupBy("position", "value").agg(
        F.sum(F.when(F.col("_positive"), 0).otherwise(1)).alias("_neg"), F.sum(F.when(F.col("_positive"), 1).otherwise(0)).alias("_pos")
    )
    below = banded_rank(counts, ["position"], value_band("value"), [F.col("value")], F.col("_neg"), "_below")
    sums = below.groupBy("position").agg(
        F.sum("_neg").alias("n_negative"), F.sum("_pos").alias("n_positive"), F.expr("sum(CAST(_pos AS DOUBLE) * (_below + _neg / 2))").alias("_won")
    )
    auc = F.expr("CASE WHEN n_negative > 0 AND n_positive > 0 THEN _won / n_negative / n_positive END")
    return sums.select("position", "n_negative", "n_positive", auc.alias("auc"))


def spread_within(df: DataFrame, by: str, columns: Sequence[str]) -> DataFrame:
    """``(feature, n_ids, n_values, within_std)``: the pooled deviation of values from their own group's mean.

    Only groups with at least two finite values of the column take part;
    columns without such a group have no row.
    """
    each = wide_moments(finite_columns(df, columns, [by]), columns, by=[by], fields=["n", "variance"]).where("n >= 2")
    pooled = each.groupBy("feature").agg(
        F.count(F.lit(1)).alias("n_ids"), F.sum("n").alias("n_values"), F.expr("sum(variance * (n - 1))").alias("_ssq")
    )
    return pooled.select("feature", "n_ids", "n_values", F.expr("sqrt(_ssq / (n_values - n_ids))").alias("within_std"))
