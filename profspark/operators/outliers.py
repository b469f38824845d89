"""How unusual a row is as a whole, even where each of its values looks ordinary.

Every value is replaced by a normal score of its rank in its column, so scales and
skewed shapes do not matter.  A row's distance from the middle takes into account how
the columns usually go together (Mahalanobis distance).  Missing cells are left out,
with their rows and columns of the covariance matrix.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profspark.functions.normal import normal_quantile_sql
from profspark.functions.sqltext import ident
from profspark.operators.association import finite_columns
from profspark.operators.distribution import value_band
from profspark.operators.long import feature_values
from profspark.operators.ranking import banded_rank
from profspark.session import saved

SINGULAR = 1e-10  # share of its largest eigenvalue below which a matrix has no inverse


def chi_square_tail(x: np.ndarray, freedom: int) -> np.ndarray:
    """Probability that a chi-square variable with whole ``freedom`` exceeds ``x``."""
    h = x / 2
    term = np.exp(-h) if freedom % 2 == 0 else np.exp(-h) * np.sqrt(h) / math.gamma(1.5)
    total = np.zeros_like(h) if freedom % 2 == 0 else np.array([math.erfc(math.sqrt(v)) for v in h])
    for i in range(freedom // 2):
        total = total + term
        term = term * h / (i + (1 if freedom % 2 == 0 else 1.5))
    return np.clip(total, 0, 1)


def normal_scores(df: DataFrame, columns: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """``keep`` and, for each of ``columns``, the normal score of the cell's rank; NULL for missing and infinite cells.

    With ``n`` cells in a column and the rank ``r``, equal values sharing their mean
    rank, the score is the normal quantile at (r - 0.5) / n.
    """
    spark = df.sparkSession
    # The number of a row must not change when a task runs again, so it is written.
    rows = saved(spark, finite_columns(df, columns, keep).withColumn("_row", F.monotonically_increasing_id()), "numbered-rows")
    cells = feature_values(rows, columns, keys=["_row"])
    counts = cells.groupBy("position", "value").agg(F.count(F.lit(1)).alias("count"))
    ranks = banded_rank(counts, ["position"], value_band("value"), [F.col("value")], F.col("count"), "_before")
    totals = counts.groupBy("position").agg(F.sum("count").alias("_n"))
    scores = ranks.join(totals, "position").select("position", "value", F.expr("(_before + count / 2) / _n").alias("p"))
    scores = saved(spark, scores.select("position", "value", F.expr(normal_quantile_sql("p")).alias("score")), "normal-scores")
    at = {c: i for i, c in enumerate(rows.columns, 1)}
    wide = cells.join(scores, ["position", "value"]).groupBy("_row").agg(*(F.max(F.when(F.col("position") == at[c], F.col("score"))).alias(c) for c in columns))
    return rows.select("_row", *keep).join(wide, "_row", "left").drop("_row")


def unusual_rows(df: DataFrame, columns: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """``keep..., n_present, distance, p_value`` of every row.

    ``p_value`` is how often a row with as many values lies as far out if all
    columns were normal.  Distance and ``p_value`` are NULL for a row without values, or
    if its columns have no invertible covariance matrix.
    """
    columns, keep = list(columns), list(keep)
    k = len(columns)
    scores = saved(df.sparkSession, normal_scores(df, columns, keep), "row-scores")

    def matrix(batch: pa.RecordBatch) -> np.ndarray:
        return np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(float) for c in columns], 1)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k + 1, k + 1))  # products with a column of ones give sums and the number of rows
        for batch in batches:
            x = matrix(batch)
            x = x[~np.isnan(x).any(axis=1)]
            x = np.hstack([x, np.ones((len(x), 1))])
            total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["at", "product"])

    sums = scores.select(*map(ident, columns)).mapInArrow(add_up, "at long, product double").groupBy("at").agg(F.sum("product").alias("product"))
    total = np.zeros((k + 1) * (k + 1))
    for r in sums.collect():  # one row for each pair of columns
        total[r["at"]] = r["product"]
    total = total.reshape(k + 1, k + 1)
    n = max(total[k, k], 1.0)
    mean = total[k, :k] / n
    covariance = total[:k, :k] / n - np.outer(mean, mean)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch) - mean
            there = ~np.isnan(x)
            distance, p = np.full(len(x), np.nan), np.full(len(x), np.nan)
            patterns, of = np.unique(there, axis=0, return_inverse=True)
            for i, pattern in enumerate(patterns):
                part = covariance[np.ix_(pattern, pattern)]
                values = np.linalg.eigvalsh(part) if len(part) else np.zeros(1)
                if values[0] > SINGULAR * max(values[-1], SINGULAR):
                    at = np.flatnonzero(of.ravel() == i)
                    away = x[np.ix_(at, pattern)]
                    square = np.maximum((away @ np.linalg.inv(part) * away).sum(axis=1), 0)
                    distance[at], p[at] = np.sqrt(square), chi_square_tail(square, len(part))
            found = [pa.array(v, from_pandas=True) for v in (distance, p)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), pa.array(there.sum(axis=1).astype(np.int32)), *found], [*keep, "n_present", "distance", "p_value"])

    kept = ", ".join(f"{ident(c)} {scores.schema[c].dataType.simpleString()}" for c in keep)
    return scores.mapInArrow(measure, f"{kept}, n_present int, distance double, p_value double")
