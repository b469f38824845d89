"""Numeric column profiles: descriptive statistics and distribution shape.

All plans here share one pipeline: reshape the profiled columns to a long
table keyed by column position, collapse it to a frequency table per group and
value, and compute moments, modes and exact quantiles from that table in one
pass (``operators.distribution``).  ``by`` adds grouping columns (diagnosis,
lab, month...) in front of the feature.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profspark.functions import labels
from profspark.operators.distribution import DEFAULT_BAND_BITS, distribution_profile
from profspark.operators.frequency import value_frequencies
from profspark.operators.long import feature_name, feature_values
from profspark.operators.util import join_keys
from profspark.schema import numeric_columns, positions_of
from profspark.session import sized

SUMMARY_QUANTILES = {"median": 0.5, "q25": 0.25, "q50": 0.5, "q75": 0.75}
SHAPE_QUANTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75, "p05": 0.05, "p95": 0.95}


def written_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The frequency table ``(position, value, count)`` of ``columns``, written for all that read it.

    A profile reads its frequencies several times, and Spark may count all rows anew each time.
    """
    return sized(df.sparkSession, value_frequencies(feature_values(df, columns), ["position"]), "frequencies")


def numeric_profile(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    by: Sequence[str] = (),
    quantiles: Mapping[str, float] | None = None,
    band_bits: int = DEFAULT_BAND_BITS,
    freq: DataFrame | None = None,
) -> DataFrame:
    """``(by..., feature, position, n, mean, variance, std, skewness, kurtosis,
    min, max, mode, mode_count, <quantiles>)``.

    ``quantiles`` maps output column names to levels.  One row per group and
    feature with at least one value.  ``freq`` is the frequency table of the same
    columns and groups, if there is one already.
    """
    columns = list(columns) if columns is not None else numeric_columns(df)
    keys = list(by) + ["position"]
    if freq is None:
        freq = value_frequencies(feature_values(df, columns, keys=by), keys)
    prof = distribution_profile(freq, keys, quantiles, band_bits)
    rest = [c for c in prof.columns if c not in keys]
    return prof.select(*by, feature_name(df).alias("feature"), "position", *rest)


def with_all_features(df: DataFrame, profile: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Left-join a per-feature profile onto every profiled column, in column order.

    A column without values vanishes from the long table; here it comes back
    with NULL metrics and ``n = 0``.  The feature list has one row per column,
    so the join is a broadcast.
    """
    positions = positions_of(df)
    feats = df.sparkSession.createDataFrame(
        [(c, positions[c]) for c in columns], "feature string, position int"
    )
    out = join_keys(feats, profile.drop("feature"), ["position"], "left")
    return out.withColumn("n", F.coalesce(F.col("n"), F.lit(0).cast("long")))


def numeric_summary(df: DataFrame, columns: Sequence[str] | None = None, freq: DataFrame | None = None) -> DataFrame:
    """Per numeric column: n, mode, median, mean, sample variance and quartiles.

    One row per column in column order, including columns without values.
    """
    columns = list(columns) if columns is not None else numeric_columns(df)
    prof = numeric_profile(df, columns, quantiles=SUMMARY_QUANTILES, freq=freq)
    out = with_all_features(df, prof, columns)
    return out.select(
        "feature", "position", "n", "mode", "median", "mean", "variance", "q25", "q50", "q75"
    ).orderBy("position")


def add_shape_labels(df: DataFrame) -> DataFrame:
    """Append ``tail_description``, ``iqr_description`` and ``normality_description``."""
    return df.select(
        "*",
        labels.tail_label(F.col("skewness")).alias("tail_description"),
        labels.iqr_label(F.col("iqr_ratio")).alias("iqr_description"),
        labels.normality_label(F.col("skewness"), F.col("kurtosis")).alias("normality_description"),
    )


def distribution_shape(
    df: DataFrame, columns: Sequence[str] | None = None, by: Sequence[str] = (), freq: DataFrame | None = None
) -> DataFrame:
    """Per group and feature: quartiles, IQR, mean, std, moments, ratio and labels.

    ``iqr_ratio`` is the IQR over the central 90 % range (P95 - P5), NULL
    when that range is zero.  One row per group and feature with values.
    """
    columns = list(columns) if columns is not None else numeric_columns(df)
    prof = numeric_profile(df, columns, by=by, quantiles=SHAPE_QUANTILES, freq=freq)
    spread = F.col("p95") - F.col("p05")
    ratio = F.when(spread != 0, (F.col("q3") - F.col("q1")) / spread)
    out = prof.select(
        *by,
        "feature",
        "position",
        "n",
        "q1",
        "q3",
        (F.col("q3") - F.col("q1")).alias("iqr"),
        "median",
        "mean",
        "std",
        "skewness",
        "kurtosis",
        ratio.alias("iqr_ratio"),
    )
    return add_shape_labels(out)
