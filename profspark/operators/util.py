"""Small DataFrame helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating NULL as equal to NULL, keeping one copy of each key.

    Group keys such as an unmatched lab may be NULL, and a plain equi-join
    would drop those groups.  ``<=>`` is still an equi-join key for Spark, so
    broadcast, shuffled-hash and sort-merge strategies all stay available.
    """
    keys = list(keys)
    if not keys:
        raise ValueError("a join needs keys")
    renamed = right.select(
        *[F.col(f"`{k}`").alias(f"__rk_{k}") for k in keys],
        *[F.col(f"`{c}`") for c in right.columns if c not in keys],
    )
    cond = None
    for k in keys:
        term = left[f"`{k}`"].eqNullSafe(renamed[f"`__rk_{k}`"])
        cond = term if cond is None else cond & term
    out = left.join(renamed, cond, how)
    if how in ("right", "right_outer"):
        out = out.select(
            *[F.col(f"`__rk_{k}`").alias(k) for k in keys],
            *[F.col(f"`{c}`") for c in left.columns if c not in keys],
            *[F.col(f"`{c}`") for c in right.columns if c not in keys],
        )
        return out
    if how in ("full", "outer", "full_outer"):
        out = out.select(
            *[F.coalesce(left[f"`{k}`"], F.col(f"`__rk_{k}`")).alias(k) for k in keys],
            *[left[f"`{c}`"] for c in left.columns if c not in keys],
            *[F.col(f"`{c}`") for c in right.columns if c not in keys],
        )
        return out
    return out.drop(*[f"__rk_{k}" for k in keys])

