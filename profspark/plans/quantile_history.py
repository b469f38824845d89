"""How quartiles move with every delivery, kept from small sketches of each batch.

Every batch leaves one quantile sketch per measure in the job's folder.  The state as
of a batch is the sketches of all batches up to it, merged in the order of arrival, so
earlier rows are never read again, and a late batch finds its place in the history.
Merging sketches involves chance, so the history is written, and entries that no new
batch precedes stay as they were.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from profspark.operators.long import feature_name, feature_values
from profspark.plans.ledger import Ledger

SKETCH_SIZE = 1000  # values on a sketch's lowest level; a rank is off by about 0.3 percent
QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def follow_batches(spark: SparkSession, specimens: DataFrame, batches: DataFrame, columns: Sequence[str], folder: str) -> Ledger:
    """Add all batches that the job in ``folder`` has not seen yet to its sketches and its history."""
    ledger = Ledger(spark, folder)
    pending = ledger.pending(specimens)
    latest = ledger.latest()
    if latest is not None and pending.isEmpty():
        return ledger
    new = specimens.join(pending, "batch_id", "left_semi").select(specimens.columns)
    long = feature_values(new, columns, keys=["batch_id"], keep_missing=True).withColumn("feature", feature_name(new))
    sketches = long.groupBy("batch_id", "feature").agg(F.count("value").alias("n"), F.expr(f"kll_sketch_agg_double(value, {SKETCH_SIZE})").alias("sketch"))
    # A batch without values of a measure has a row, too, but no sketch.
    sketches = sketches.withColumn("sketch", F.when(F.col("n") > 0, F.col("sketch")))
    if latest is not None:
        sketches = sketches.unionByName(spark.read.parquet(f"{latest.path}/sketches"))
    path = ledger.next_path()
    sketches.write.mode("error").parquet(f"{path}/sketches")
    history = _history(spark.read.parquet(f"{path}/sketches"), batches)
    if latest is not None:
        before = spark.read.parquet(f"{latest.path}/history").withColumnsRenamed({q: f"old_{q}" for q in QUARTILES})
        history = history.join(before, ["batch_id", "feature", "n"], "left")
        history = history.select("batch_id", "feature", "n", *(F.coalesce(f"old_{q}", q).alias(q) for q in QUARTILES))
    history.write.mode("error").parquet(f"{path}/history")
    ledger.commit(path, pending)
    return ledger


def _history(sketches: DataFrame, batches: DataFrame) -> DataFrame:
    # One row for each batch and measure, whatever the number of specimens.
    order = Window.partitionBy("feature").orderBy(F.col("received_at").asc_nulls_last(), "batch_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    arrivals = sketches.join(batches.select("batch_id", "received_at"), "batch_id", "left")
    running = arrivals.select("batch_id", "feature", F.sum("n").over(order).alias("n"), F.expr("kll_merge_agg_double(sketch)").over(order).alias("sketch"))
    quartiles = [F.expr(f"kll_sketch_get_quantile_double(sketch, {p}D)").alias(q) for q, p in QUARTILES.items()]
    return running.where("n > 0").select("batch_id", "feature", "n", *quartiles)


def quantile_history(spark: SparkSession, folder: str) -> DataFrame:
    """``batch_id, feature, n, q25, q50, q75`` as of the arrival of every batch.

    Batches arrive by ``received_at``, ties by ``batch_id``; those without an arrival
    come last.  A measure has rows from its first value on.
    """
    return spark.read.parquet(f"{Ledger(spark, folder).latest().path}/history")
