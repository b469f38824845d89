"""Global ranks within groups without ordering a whole group in one task.

``banded_rank`` numbers the rows of each group in a given order.  Each row
also carries a band: a value that never decreases along the order and splits
the group into many ranges (for numbers, the exponent and leading mantissa bits;
for any other type, ranges that Spark cuts from a sample).  A window keyed by ``(group, band)`` ranks
rows inside their band, and a small per-band table turns that into the rank in
the group by a running sum over bands.  No task sees more than one band.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from profspark.operators.util import join_keys
from profspark.session import saved


def banded_rank(
    df: DataFrame,
    keys: Sequence[str],
    band: Column,
    order: Sequence[Column],
    weight: Column | None = None,
    rank_col: str = "_rank",
) -> DataFrame:
    """Add ``rank_col``: the summed weight of the group's rows that come before each row.

    With no ``weight`` every row weighs 1, so the result is the zero-based
    row number in the order.  Rows must be distinct in ``order``.
    """
    keys = list(keys)
    w = weight if weight is not None else F.lit(1).cast("long")
    banded = df.withColumn("_band", band).withColumn("_w", w)
    in_band = Window.partitionBy(*keys, "_band").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = banded.withColumn("_local", F.sum("_w").over(in_band) - F.col("_w"))
    running = Window.partitionBy(*keys).orderBy("_band").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    offsets = (
        banded.groupBy(*keys, "_band")
        .agg(F.sum("_w").alias("_bw"))
        .select(*keys, "_band", (F.sum("_bw").over(running) - F.col("_bw")).alias("_start"))
    )
    out = join_keys(local, offsets, keys + ["_band"])
    return out.withColumn(rank_col, F.col("_start") + F.col("_local")).drop(
        "_band", "_w", "_local", "_start"
    )


def ordered_rank(df: DataFrame, keys: Sequence[str], order: Sequence[Column], rank_col: str = "_rank") -> DataFrame:
    """``banded_rank`` for values of any type, such as strings that all begin alike.

    Spark's range partitioning cuts the bands, so each holds about as many rows
    whatever the values look like.  The rows are written with their band:
    a task that runs again must not cut them anew.
    """
    ranges = df.repartitionByRange(*order).withColumn("_band", F.spark_partition_id())
    return banded_rank(saved(df.sparkSession, ranges, "ranges"), keys, F.col("_band"), order, rank_col=rank_col)
