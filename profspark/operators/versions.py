"""Repeated records: exact duplicates, repeated ids and the current version per id.

Re-measured specimens arrive again under the same id, and whole files are
sometimes loaded twice.  These operators are aggregations keyed by the row or
by the id, so a hot id or a much-repeated row is combined on the map side
instead of being gathered in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def exact_dedup(df: DataFrame) -> DataFrame:
    """One row per distinct row over all columns (NULL equals NULL, NaN equals NaN)."""
    return df.dropDuplicates()


def repeated_ids(
    df: DataFrame, id_col: str = "id", batch_col: str = "batch_id", label_col: str = "diagnosis"
) -> DataFrame:
    """``(id, n_rows, n_distinct_rows, n_batches, labels_differ)`` for ids with two or more rows.

    ``labels_differ`` is true when the id's non-NULL labels are not all equal.
    """
    distinct_rows = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(
        F.count(F.lit(1)).alias("_copies")
    )
    per_id = distinct_rows.groupBy(id_col).agg(
        F.sum("_copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct_rows"),
        F.countDistinct(batch_col).alias("n_batches"),
        F.coalesce(F.min(label_col) != F.max(label_col), F.lit(False)).alias("labels_differ"),
    )
    return per_id.where(F.col("n_rows") >= 2)


def latest_versions(rows: DataFrame, id_col: str, order_cols: Sequence[str]) -> DataFrame:
    """Distinct rows of each id whose ``order_cols`` tuple is the greatest (ties kept).

    NULL counts as the smallest value of an order column.  The greatest tuple
    per id is an aggregate; the rows holding it are found by a join on the id
    and the tuple, so a hot id is spread over its order values.
    """
    order_cols = list(order_cols)
    distinct = rows.dropDuplicates()
    best = distinct.groupBy(id_col).agg(
        F.max(F.struct(*[F.col(c) for c in order_cols])).alias("_best")
    )
    best = best.select(
        F.col(id_col).alias("_bid"), *[F.col(f"_best.{c}").alias(f"_b_{c}") for c in order_cols]
    )
    cond = distinct[id_col] == best["_bid"]
    for c in order_cols:
        cond = cond & distinct[c].eqNullSafe(best[f"_b_{c}"])
    return distinct.join(best, cond).select(*distinct.columns)


def split_conflicts(top: DataFrame, id_col: str) -> tuple[DataFrame, DataFrame]:
    """Split latest versions into ``(current, conflicts)``.

    ``current`` has one row per id whose latest version is unique; ``conflicts``
    lists ``(id, n_versions)`` for ids where several distinct rows tie.
    """
    cols = top.columns
    agg = top.groupBy(id_col).agg(
        F.count(F.lit(1)).alias("_k"),
        F.min(F.struct(*[F.col(f"`{c}`") for c in cols])).alias("_row"),
    )
    current = agg.where(F.col("_k") == 1).select(*[F.col(f"_row.`{c}`").alias(c) for c in cols])
    conflicts = agg.where(F.col("_k") > 1).select(id_col, F.col("_k").alias("n_versions"))
    return current, conflicts
