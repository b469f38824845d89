"""Wide-to-long reshaping: one row per present cell of the profiled columns.

Every statistic in this library is univariate, so the wide observation table is
turned into a long table ``(keys..., position, value)`` once and all
per-feature work groups on the column's position.  An integer key hashes and
shuffles cheaper than the column name; names are attached to the small results
at the end (``feature_name``).  Missing values are dropped per cell, never per
row: a NULL or NaN in one column leaves the row's other columns in place.  The
reshaping runs inside the scan stage and adds no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profspark.functions.sqltext import clean_double as sql_clean_double
from profspark.functions.sqltext import ident, string_lit
from profspark.schema import positions_of


def clean_double(c: Column) -> Column:
    """Cast to double, turn NaN into NULL and -0.0 into 0.0."""
    d = c.cast("double")
    return F.when(F.isnan(d), F.lit(None).cast("double")).when(d == 0.0, F.lit(0.0)).otherwise(d)


def feature_values(
    df: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str] = (),
    keep_missing: bool = False,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Reshape ``columns`` of ``df`` into ``(keys..., extra..., position, value)``.

    ``position`` is the column's 1-based position in ``df``.  Values are cast
    to double; NaN and NULL are missing and their cells are dropped unless
    ``keep_missing`` is set, in which case they stay as NULL.  ``keys`` and
    ``extra`` columns are carried along unchanged.
    """
    columns = list(columns)
    if not columns:
        raise ValueError("no columns to profile")
    pos = positions_of(df)
    cells = ", ".join(
        f"named_struct('position', {pos[c]}, 'value', {sql_clean_double(ident(c))})" for c in columns
    )
    long = df.select(*keys, *extra, F.expr(f"inline(array({cells}))"))
    if not keep_missing:
        long = long.where(F.col("value").isNotNull())
    return long


def name_map_sql(positions: dict[str, int]) -> str:
    """SQL text of a literal map from column position to column name."""
    pairs = ", ".join(f"{p}, {string_lit(name)}" for name, p in sorted(positions.items(), key=lambda kv: kv[1]))
    return f"map({pairs})"


def feature_name(df: DataFrame, position_col: str = "position") -> Column:
    """The name of the column of ``df`` at ``position_col``."""
    return F.expr(f"element_at({name_map_sql(positions_of(df))}, {ident(position_col)})")


def finite(long: DataFrame) -> DataFrame:
    """The rows of a long table whose value is not infinite."""
    return long.where("abs(value) < double('inf')")
