"""Plain-language shape labels and the normality verdict, as Column expressions.

Branches are tried in order on unrounded values and every comparison is
strict.  A NULL metric fails every test and falls to the last branch, so a
constant feature is described as left-tailed, small and not normal, and a
skewness of exactly 0.5 is labelled left-tailed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label texts, as written in distribution reports.
TAIL_SYMMETRIC = "symmetric"
TAIL_RIGHT = "right tail longer (positive skewness)"
TAIL_LEFT = "left tail longer (negative skewness)"
IQR_LARGE = "large (more than 50% of interquartile range)"
IQR_MEDIUM = "medium (30-50% of interquartile range)"
IQR_SMALL = "small (less than 30% of interquartile range)"
SHAPE_CLOSE = "close to normal"
SHAPE_MODERATE = "moderately similar to normal"
SHAPE_DIFFERS = "differs from normal"

# Thresholds of the labels and the test's significance level.
TAIL_THRESHOLD = 0.5
IQR_LARGE_THRESHOLD = 0.5
IQR_MEDIUM_THRESHOLD = 0.3
CLOSE_THRESHOLD = 0.5
MODERATE_THRESHOLD = 1.0
ALPHA = 0.05


def tail_label(skewness: Column) -> Column:
    return (
        F.when(F.abs(skewness) < TAIL_THRESHOLD, F.lit(TAIL_SYMMETRIC))
        .when(skewness > TAIL_THRESHOLD, F.lit(TAIL_RIGHT))
        .otherwise(F.lit(TAIL_LEFT))
    )


def iqr_label(iqr_ratio: Column) -> Column:
    return (
        F.when(iqr_ratio > IQR_LARGE_THRESHOLD, F.lit(IQR_LARGE))
        .when(iqr_ratio > IQR_MEDIUM_THRESHOLD, F.lit(IQR_MEDIUM))
        .otherwise(F.lit(IQR_SMALL))
    )


def normality_label(skewness: Column, kurtosis: Column) -> Column:
    s, k = F.abs(skewness), F.abs(kurtosis)
    return (
        F.when((s < CLOSE_THRESHOLD) & (k < CLOSE_THRESHOLD), F.lit(SHAPE_CLOSE))
        .when((s < MODERATE_THRESHOLD) & (k < MODERATE_THRESHOLD), F.lit(SHAPE_MODERATE))
        .otherwise(F.lit(SHAPE_DIFFERS))
    )


def is_normal(p_value: Column, alpha: float = ALPHA) -> Column:
    """True when the p-value exceeds ``alpha``; false when it is NULL."""
    return F.coalesce(p_value > F.lit(alpha), F.lit(False))


def yes_no(flag: Column) -> Column:
    return F.when(flag, F.lit("Yes")).otherwise(F.lit("No"))
