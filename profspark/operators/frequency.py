"""Frequency tables: the compact form most statistics are computed from.

``value_frequencies`` collapses a long table to one row per group and distinct
value with its row count.  The aggregation combines on the map side, so a hot
value (even one holding a third of all rows) leaves each task as a single
row.  Measurements carry few significant digits, so at scale the frequency
table is orders of magnitude smaller than the rows it summarises; moments,
quantiles, modes and histograms all read it instead of the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def value_frequencies(long: DataFrame, keys: Sequence[str], value_col: str = "value") -> DataFrame:
    """``(keys..., value, count)`` with one row per distinct non-NULL value."""
    return (
        long.where(F.col(value_col).isNotNull())
        .groupBy(*keys, F.col(value_col).alias("value"))
        .agg(F.count(F.lit(1)).alias("count"))
    )
