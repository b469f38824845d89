"""Column layout of specimen records and the type rules used to pick columns.

A specimen record is one wide row per image: an accession id, the lab's
benign/malignant label and 30 measurements.  The measurements are named
``<measure>_<statistic>`` with the statistic outermost, so the mean of every
measure comes first, then the standard errors, then the "worst" values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# The ten nucleus measures, in record order.
MEASURES = [
    "radius", "texture", "perimeter", "area", "smoothness",
    "compactness", "concavity", "concave_points", "symmetry", "fractal_dimension",
]

# The three per-image statistics of each measure, in record order.
STATISTICS = ["mean", "se", "worst"]

# The 30 measure columns in record order (positions 3 to 32 of a record).
MEASURE_COLUMNS = [f"{m}_{s}" for s in STATISTICS for m in MEASURES]

# The two accepted class labels.
BENIGN, MALIGNANT = "B", "M"


def is_numeric_type(dt: T.DataType) -> bool:
    """Integer, decimal and floating types are numeric."""
    return isinstance(dt, T.NumericType)


def is_categorical_type(dt: T.DataType) -> bool:
    """String, boolean, date and timestamp columns are profiled as categories.

    Interval, binary and nested columns are neither numeric nor categorical
    and are skipped by the profilers.
    """
    return isinstance(
        dt, (T.StringType, T.BooleanType, T.DateType, T.TimestampType, T.TimestampNTZType)
    )


def is_floating_type(dt: T.DataType) -> bool:
    return isinstance(dt, (T.FloatType, T.DoubleType))


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if is_numeric_type(f.dataType)]


def categorical_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if is_categorical_type(f.dataType)]


def positions_of(df: DataFrame) -> dict[str, int]:
    """1-based position of every column of ``df``."""
    return {name: i + 1 for i, name in enumerate(df.columns)}
