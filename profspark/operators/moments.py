"""Count, mean, spread and shape moments per group, straight from the wide table.

``wide_moments`` aggregates the wide table with Spark's built-in moment
aggregates, one set per column, and returns the result in long form.  It
avoids reshaping entirely and suits grouped profiles that need no quantiles
(per batch, per stream).  Profiles that also need modes or quantiles use
``operators.distribution`` on a frequency table instead.

Conventions: ``variance`` has divisor n - 1 (NULL when n < 2); ``std`` has
divisor n; skewness m3 / m2^1.5 and excess kurtosis m4 / m2^2 - 3 are the
uncorrected forms, NULL for a constant group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profspark.functions.sqltext import clean_double, ident

MOMENT_FIELDS = ["n", "mean", "variance", "std", "skewness", "kurtosis", "min", "max"]


def wide_moments(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    fields: Sequence[str] = ("n", "n_missing", "mean", "variance", "std", "skewness", "kurtosis", "min", "max"),
) -> DataFrame:
    """Per group of ``by`` and column: the requested moment fields, long form.

    One hash aggregate computes every field of every column; NaN and NULL
    cells are skipped per column.  The one-row-per-group result is then
    unpivoted to ``(by..., feature, fields...)``.
    """
    parts = {
        "n": "count({v})",
        "n_missing": "count(1) - count({v})",
        "mean": "avg({v})",
        "variance": "var_samp({v})",
        "std": "stddev_pop({v})",
        "skewness": "skewness({v})",
        "kurtosis": "kurtosis({v})",
        "min": "min({v})",
        "max": "max({v})",
        "sum": "sum({v})",
    }
    # Clean each column once in a projection, so every aggregate buffer reads a
    # plain column instead of re-evaluating the cleaning expression.
    cleaned = df.select(
        *[F.col(ident(b)) for b in by],
        *[F.expr(clean_double(ident(c))).alias(f"_v{i}") for i, c in enumerate(columns)],
    )
    exprs = []
    for i, col in enumerate(columns):
        fields_sql = ", ".join(f"'{f}', {parts[f].format(v=f'_v{i}')}" for f in fields)
        exprs.append(F.expr(f"named_struct({fields_sql})").alias(col))
    agg = cleaned.groupBy(*by).agg(*exprs)
    long = agg.unpivot(list(by), list(columns), "feature", "_m")
    return long.select(*by, "feature", *[F.col(f"_m.{f}").alias(f) for f in fields])
