"""Data-quality checks that run before profiling.

* ``missing_value_report``: per column, rows, NULL cells, NaN cells, zeros and
  present values, in one aggregate over the wide table.
* ``distinct_value_counts``: exact distinct and singleton counts per column.
* ``negative_cells``: measure cells below zero, one row per cell.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from profspark.operators.long import feature_values
from profspark.schema import is_floating_type, is_numeric_type, positions_of


def missing_value_report(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``(column_name, position, n_rows, n_null, n_nan, n_zero, n_present)`` in table order.

    NaN counts only for floating columns, zeros only for numeric ones (-0.0 is
    a zero); empty strings are present values.
    """
    columns = list(columns) if columns is not None else list(df.columns)
    positions = positions_of(df)
    types = {f.name: f.dataType for f in df.schema.fields}
    zero = F.lit(0).cast("long")
    cells = []
    for c in columns:
        col, dt = F.col(f"`{c}`"), types[c]
        nan = F.sum(F.isnan(col).cast("long")) if is_floating_type(dt) else zero
        zeros = F.sum((col == 0).cast("long")) if is_numeric_type(dt) else zero
        cells.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(positions[c]).alias("position"),
                F.sum(col.isNull().cast("long")).alias("n_null"),
                nan.alias("n_nan"),
                zeros.alias("n_zero"),
            )
        )
    row = df.agg(F.count(F.lit(1)).alias("n_rows"), F.array(*cells).alias("_cells"))
    out = row.select("n_rows", F.inline("_cells"))
    out = out.select(
        "column_name",
        "position",
        "n_rows",
        F.coalesce("n_null", zero).alias("n_null"),
        F.coalesce("n_nan", zero).alias("n_nan"),
        F.coalesce("n_zero", zero).alias("n_zero"),
    )
    return out.withColumn(
        "n_present", F.col("n_rows") - F.col("n_null") - F.col("n_nan")
    ).orderBy("position")


def comparable_value(c: Column, dt: T.DataType) -> Column:
    """A struct that is equal exactly when two values count as the same.

    Doubles have -0.0 folded into 0.0 and every NaN into one NaN; other types
    compare as themselves.  Values of every column fit the same struct type,
    so all columns can be reshaped into one long table.
    """
    num = F.lit(None).cast("double")
    whole = F.lit(None).cast("long")
    text = F.lit(None).cast("string")
    if is_floating_type(dt):
        d = c.cast("double")
        num = F.when(F.isnan(d), F.lit(float("nan"))).when(d == 0.0, F.lit(0.0)).otherwise(d)
    elif isinstance(dt, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        whole = c.cast("long")
    elif isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
        whole = F.unix_micros(c.cast("timestamp"))
    elif isinstance(dt, T.DateType):
        whole = F.unix_date(c).cast("long")
    elif isinstance(dt, T.BooleanType):
        whole = c.cast("long")
    else:
        text = c.cast("string")
    return F.when(c.isNotNull(), F.struct(num.alias("d"), whole.alias("l"), text.alias("s")))


def distinct_value_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``(column_name, position, n_distinct, n_singletons)`` for every column.

    One long table of ``(position, value)`` is grouped by position and value
    (combining on the map side), then per column the distinct values and those
    seen exactly once are counted.
    """
    columns = list(columns) if columns is not None else list(df.columns)
    positions = positions_of(df)
    types = {f.name: f.dataType for f in df.schema.fields}
    cells = F.array(
        *[
            F.struct(F.lit(positions[c]).alias("position"), comparable_value(F.col(f"`{c}`"), types[c]).alias("v"))
            for c in columns
        ]
    )
    long = df.select(F.inline(cells)).where(F.col("v").isNotNull())
    counts = long.groupBy("position", "v").agg(F.count(F.lit(1)).alias("_k"))
    per_col = counts.groupBy("position").agg(
        F.count(F.lit(1)).alias("n_distinct"), F.sum((F.col("_k") == 1).cast("long")).alias("n_singletons")
    )
    feats = df.sparkSession.createDataFrame(
        [(c, positions[c]) for c in columns], "column_name string, position int"
    )
    out = feats.join(per_col, "position", "left")
    return out.select(
        "column_name",
        "position",
        F.coalesce("n_distinct", F.lit(0).cast("long")).alias("n_distinct"),
        F.coalesce("n_singletons", F.lit(0).cast("long")).alias("n_singletons"),
    ).orderBy("position")


def negative_cells(
    df: DataFrame, columns: Sequence[str], row_cols: Sequence[str] = ("id", "batch_id")
) -> DataFrame:
    """``(row_cols..., feature, value)``: one row per cell below zero.

    NULL, NaN and -0.0 are not negative.  The long form keeps only the
    negative cells, so the output is as small as the problem.
    """
    names = {p: c for c, p in positions_of(df).items()}
    long = feature_values(df, columns, keys=row_cols).where(F.col("value") < 0)
    mapping = F.create_map(*[x for p in sorted(names) for x in (F.lit(p), F.lit(names[p]))])
    return long.select(*row_cols, F.element_at(mapping, F.col("position")).alias("feature"), "value")
