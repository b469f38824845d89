"""Reproducible exact-size samples per group, independent of data layout.

A group with at most ``cap`` values keeps them all.  A larger group keeps the
``cap`` values that come first when rows are ordered by
``md5('<seed>:<key1>:<key2>...')`` (lower-case hex) and then by value.  The
hash does not involve the group, so groups over the same rows (the columns of
one table) sample the same rows; it needs row keys, because hashing the value
alone would keep or drop all copies of a value together.

The plan never orders a whole group:

1. One aggregate counts, per group, the rows whose leading 60 hash bits fall
   below each of the thresholds 2^60, 2^59, ..., 2^20.
2. Each group takes the lowest threshold that still holds at least
   ``min(cap, n)`` rows; it holds fewer than about twice that many.  Every
   row above it hashes after every row below it, so the first ``cap`` rows
   overall lie below it.
3. Rows below the threshold are collapsed to distinct ``(row keys, value)``
   with their multiplicity (so a hot duplicated row stays one row), ranked
   by ``(hash, value)`` in a window per group over those few thousand rows,
   and expanded back until ``cap`` copies are taken.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from profspark.operators.util import join_keys
from profspark.session import saved

DEFAULT_CAP = 5000
DEFAULT_SEED = 42
HASH_BITS = 60
MAX_HALVINGS = 40


def row_hash(seed: int, key_cols: Sequence[str]) -> Column:
    """Lower-case hex MD5 of ``'<seed>:<key1>:<key2>...'`` with decimal numbers."""
    parts = [F.lit(str(seed))] + [F.col(f"`{k}`").cast("string") for k in key_cols]
    return F.md5(F.concat_ws(":", *parts))


def hash_prefix(h: Column) -> Column:
    """The leading 60 bits of a hex digest as a non-negative long, in digest order."""
    return F.conv(F.substring(h, 1, HASH_BITS // 4), 16, 10).cast("long")


def capped_sample(
    values: DataFrame,
    keys: Sequence[str],
    row_keys: Sequence[str],
    cap: int = DEFAULT_CAP,
    seed: int = DEFAULT_SEED,
    hash_col: str | None = None,
    prefix_col: str | None = None,
) -> DataFrame:
    """``(keys..., row_keys..., value)``: at most ``cap`` rows per group.

    ``values`` holds ``(keys..., row_keys..., value)`` without missing values.
    ``hash_col`` names a column that already holds ``row_hash(seed,
    row_keys)`` and ``prefix_col`` one with its ``hash_prefix``; computing
    them once per wide row before reshaping saves work for every cell.
    """
    keys, row_keys = list(keys), list(row_keys)
    if cap < 1:
        raise ValueError("cap must be positive")
    if not row_keys:
        raise ValueError("a sample needs row keys to order rows reproducibly")
    h = F.col(hash_col) if hash_col else row_hash(seed, row_keys)
    hp = F.col(prefix_col) if prefix_col else hash_prefix(h)
    rows = values.select(*keys, *row_keys, "value", h.alias("_h"), hp.alias("_hp"))

    # Row counts below thresholds 2^60, 2^59, ..., 2^20 of the hash prefix.
    counts = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_c0"),
        *[
            F.expr(f"sum(CASE WHEN _hp < {1 << (HASH_BITS - k)}L THEN 1L ELSE 0L END)").alias(f"_c{k}")
            for k in range(1, MAX_HALVINGS + 1)
        ],
    )
    branches = " ".join(
        f"WHEN _c{k} >= least(_c0, {cap}) THEN {1 << (HASH_BITS - k)}L"
        for k in range(MAX_HALVINGS, 0, -1)
    )
    limits = counts.select(*keys, F.expr(f"CASE {branches} ELSE {1 << HASH_BITS}L END").alias("_limit"))
    # One row per group, with its size known before the join: the cells are filtered where they are read.
    limits = saved(values.sparkSession, limits, "sample-limits")

    kept = join_keys(rows, limits, keys).where(F.col("_hp") < F.col("_limit"))
    distinct = kept.groupBy(*keys, *row_keys, "value", "_h").agg(F.count(F.lit(1)).alias("_copies"))
    order = Window.partitionBy(*keys).orderBy("_h", "value", *row_keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranked = distinct.withColumn("_before", F.sum("_copies").over(order) - F.col("_copies"))
    take = F.least(F.col("_copies"), F.lit(cap) - F.col("_before"))
    return (
        ranked.where(F.col("_before") < cap)
        .select(*keys, *row_keys, "value", F.explode(F.sequence(F.lit(1), take.cast("long"))).alias("_k"))
        .drop("_k")
    )
