"""Running per-measure profile built batch by batch from partial profiles.

Each delivery batch is profiled on its own: per measure ``n``, missing
cells, mean, the sum of squared deviations ``m2``, minimum and maximum.
Partial profiles merge exactly (Chan et al.'s pairwise update generalised to
many parts): ``n = sum n_i``, ``mean = sum n_i mean_i / n`` and
``m2 = sum m2_i + sum n_i (mean_i - mean)^2``.  The running profile therefore
equals the profile of all rows, whatever the order or grouping of batches.

``apply_batches`` writes a partial profile for each pending batch, merges them
into the running profile and records the applied batches (see
``plans.ledger``), so a re-run skips work already done and a stopped run starts
from the last committed version.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profspark.operators.moments import wide_moments
from profspark.plans.ledger import Ledger

PARTIAL_FIELDS = ["n", "n_missing", "mean", "m2", "min", "max"]


def batch_partials(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ("batch_id",)) -> DataFrame:
    """``(by..., feature, n, n_missing, mean, m2, min, max)``: one partial profile per group."""
    m = wide_moments(df, columns, by=by, fields=["n", "n_missing", "mean", "variance", "min", "max"])
    m2 = F.when(F.col("n") >= 2, F.col("variance") * (F.col("n") - 1)).when(F.col("n") == 1, F.lit(0.0))
    return m.select(*by, "feature", "n", "n_missing", "mean", m2.alias("m2"), "min", "max")


def merge_partials(partials: DataFrame, keys: Sequence[str] = ("feature",)) -> DataFrame:
    """Merge any number of partial profiles per ``keys`` into one."""
    keys = list(keys)
    totals = partials.groupBy(*keys).agg(
        F.sum("n").alias("_n"),
        F.sum("n_missing").alias("_missing"),
        F.sum(F.col("n") * F.col("mean")).alias("_sx"),
        F.min("min").alias("_min"),
        F.max("max").alias("_max"),
    ).withColumn("_mean", F.col("_sx") / F.col("_n"))
    joined = partials.join(totals.select(*keys, "_mean"), keys)
    spread = joined.groupBy(*keys).agg(
        F.sum(F.coalesce(F.col("m2"), F.lit(0.0))).alias("_within"),
        F.sum(F.when(F.col("n") > 0, F.col("n") * (F.col("mean") - F.col("_mean")) ** 2).otherwise(0.0)).alias("_between"),
    )
    out = totals.join(spread, keys)
    return out.select(
        *keys,
        F.col("_n").alias("n"),
        F.col("_missing").alias("n_missing"),
        F.col("_mean").alias("mean"),
        F.when(F.col("_n") > 0, F.col("_within") + F.col("_between")).alias("m2"),
        F.col("_min").alias("min"),
        F.col("_max").alias("max"),
    )


def profile_view(profile: DataFrame) -> DataFrame:
    """``(feature, n, n_missing, mean, variance, min, max)`` with divisor n - 1."""
    return profile.select(
        "feature",
        "n",
        "n_missing",
        "mean",
        F.when(F.col("n") >= 2, F.col("m2") / (F.col("n") - 1)).alias("variance"),
        "min",
        "max",
    )


def apply_batches(spark: SparkSession, specimens: DataFrame, columns: Sequence[str], folder: str) -> Ledger:
    """Profile each pending batch in one pass over their rows and merge them into the running profile."""
    ledger = Ledger(spark, folder)
    pending = ledger.pending(specimens)
    latest = ledger.latest()
    if latest is not None and pending.isEmpty():
        return ledger
    path = ledger.next_path()
    batch_partials(specimens.join(pending, "batch_id", "left_semi"), columns).write.mode("error").parquet(f"{path}/partials")
    parts = spark.read.parquet(f"{path}/partials").drop("batch_id")
    if latest is not None:
        parts = parts.unionByName(spark.read.parquet(f"{latest.path}/profile"))
    merge_partials(parts).write.mode("error").parquet(f"{path}/profile")
    ledger.commit(path, pending)
    return ledger


def running_profile(spark: SparkSession, folder: str) -> DataFrame:
    """The newest committed running profile under ``folder``."""
    latest = Ledger(spark, folder).latest()
    if latest is None:
        raise FileNotFoundError(f"no committed profile at {folder}")
    return profile_view(spark.read.parquet(f"{latest.path}/profile"))
