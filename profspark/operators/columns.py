"""Column selection and renaming, and the shape of an observation table.

These are projections: Catalyst pushes them into the scan, so only the kept
columns are ever read.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profspark.schema import categorical_columns, numeric_columns


def select_numeric(df: DataFrame) -> DataFrame:
    """Only the integer, decimal and floating columns, in table order."""
    return df.select(*[F.col(f"`{c}`") for c in numeric_columns(df)])


def select_categorical(df: DataFrame) -> DataFrame:
    """Only the string, boolean, date and timestamp columns, in table order."""
    return df.select(*[F.col(f"`{c}`") for c in categorical_columns(df)])


def select_by_name(
    df: DataFrame, keep: Sequence[str] | None = None, exclude: Sequence[str] = ()
) -> DataFrame:
    """Keep the columns named in ``keep`` (all when None) minus those in ``exclude``.

    Names match exactly; names that are not columns are ignored; the table's
    column order is kept whatever the order of the lists.
    """
    keep_set = set(keep) if keep is not None else None
    drop_set = set(exclude)
    names = [
        c for c in df.columns if (keep_set is None or c in keep_set) and c not in drop_set
    ]
    return df.select(*[F.col(f"`{c}`") for c in names])


def rename_by_position(df: DataFrame, names: Mapping[int, str]) -> DataFrame:
    """Rename the column at each 1-based position in ``names``; others keep theirs."""
    return df.select(
        *[F.col(f"`{c}`").alias(names.get(i + 1, c)) for i, c in enumerate(df.columns)]
    )


def dataset_shape(df: DataFrame, n_features: int) -> DataFrame:
    """One row: ``n_observations`` (all rows) and ``n_features``."""
    return df.agg(F.count(F.lit(1)).alias("n_observations")).select(
        "n_observations", F.lit(n_features).cast("int").alias("n_features")
    )
