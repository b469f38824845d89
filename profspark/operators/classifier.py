"""A linear classifier for rows of measures.

Measures are clipped to the range that all but two percent of the training values
have, so a wrong sign or unit does not decide a prediction, and then scaled.  Spark's
logistic regression adds up the gradient over all rows in every step, so training
data of any size stays where it is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profspark.functions.sqltext import dbl, ident

Bounds = dict[str, tuple[float, float]]


def complete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows in which every one of ``columns`` is present."""
    return df.where(" AND ".join(f"{ident(c)} IS NOT NULL AND NOT isnan({ident(c)})" for c in columns))


def _clipped(df: DataFrame, bounds: Bounds) -> DataFrame:
    return df.select("*", *(F.expr(f"greatest({dbl(low)}, least({dbl(high)}, {ident(c)}))").alias(f"clipped_{c}") for c, (low, high) in bounds.items()))


def fit_classifier(train: DataFrame, columns: Sequence[str], positive: Column, strength: float = 1e-3) -> tuple[Bounds, PipelineModel] | None:
    """Learn to tell ``positive`` rows from the others; None without rows of both kinds."""
    labelled = train.withColumn("label", positive.cast("double"))
    ends = labelled.agg(F.min("label"), F.max("label"), *(F.percentile_approx(ident(c), [0.01, 0.99], 1000) for c in columns)).first()
    if ends[0] is None or ends[0] == ends[1]:
        return None
    bounds = {c: tuple(e) for c, e in zip(columns, ends[2:])}
    inputs = [f"clipped_{c}" for c in columns]
    steps = [
        VectorAssembler(inputCols=inputs, outputCol="measures"),
        StandardScaler(inputCol="measures", outputCol="scaled", withMean=True),
        LogisticRegression(featuresCol="scaled", labelCol="label", regParam=strength, maxIter=50, standardization=False),
    ]
    return bounds, Pipeline(stages=steps).fit(_clipped(labelled.select("label", *columns), bounds))


def chances(df: DataFrame, model: tuple[Bounds, PipelineModel] | None) -> DataFrame:
    """All columns of ``df`` with ``chance``, the probability of the positive kind; one half without a model."""
    if model is None:
        return df.withColumn("chance", F.lit(0.5))
    bounds, fitted = model
    scored = fitted.transform(_clipped(df, bounds))
    return scored.select(*(F.col(ident(c)) for c in df.columns), vector_to_array("probability")[1].alias("chance"))
