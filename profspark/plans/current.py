"""Current specimen versions: one row per id after repeats and re-measurements.

Per id, exact repeats count once; the current version is the row of the
latest-arriving batch (NULL arrival earliest), then the largest batch id,
then the latest scan (NULL earliest).  When several distinct rows still tie,
the id is a conflict and is set aside instead of guessed.

``current_versions`` computes this in one pass.  ``upsert_batches`` reaches
the same table incrementally, merging the delivery batches that are new and
keeping, per id, every row that ties for the top.  Merging is idempotent and
does not depend on the order of batches, so restarts, repeated batches and late
ones leave the result unchanged.

The table is kept in buckets of ids.  A step reads and rewrites only the buckets
that its rows fall into; a small table of places tells where each bucket was
written last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profspark.operators import versions
from profspark.plans.ledger import Ledger
from profspark.session import saved

ORDER_COLS = ["received_at", "batch_id", "scanned_at"]
BUCKETS = 32  # of a new table; more suit a table whose buckets outgrow a task


def with_arrival(specimens: DataFrame, batches: DataFrame) -> DataFrame:
    """Specimen rows with ``received_at`` of their batch (NULL when the batch is unknown)."""
    arrivals = batches.select(F.col("batch_id").alias("_bid"), "received_at")
    joined = specimens.join(arrivals, specimens["batch_id"] == arrivals["_bid"], "left")
    return joined.drop("_bid")


def current_versions(specimens: DataFrame, batches: DataFrame, write: bool = False) -> tuple[DataFrame, DataFrame]:
    """``(current, conflicts)`` over all rows at once.

    With ``write``, the latest versions are written first, so that they are not
    looked for twice where both tables are used.
    """
    top = versions.latest_versions(with_arrival(specimens, batches), "id", ORDER_COLS)
    if write:
        top = saved(top.sparkSession, top, "latest-versions")
    return versions.split_conflicts(top, "id")


def merge_into_buckets(
    spark: SparkSession, incoming: DataFrame, places: DataFrame | None, conflicts: DataFrame | None, path: str, buckets: int
) -> tuple[DataFrame, DataFrame]:
    """Merge rows into the buckets that they touch, which are written anew below ``path``.

    ``places`` has ``bucket, buckets, path`` of the table so far, and ``conflicts`` its
    ids in conflict; both are None for a new table.  Returns both as they are
    now.  The number of buckets stays as it was first.
    """
    known = places.collect() if places is not None else []  # one row for each bucket
    buckets = known[0].buckets if known else buckets
    bucket = F.pmod(F.xxhash64("id"), F.lit(buckets)).cast("int")
    incoming = saved(spark, incoming, "incoming-versions")
    touched = {r[0] for r in incoming.select(bucket).distinct().collect()}
    before = [r.path for r in known if r.bucket in touched]
    if before:
        incoming = incoming.unionByName(spark.read.schema(incoming.schema).parquet(*before))
    if touched:
        top = versions.latest_versions(incoming, "id", ORDER_COLS).withColumn("bucket", bucket)
        top.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{path}/top")
    elif not known:  # a table without rows still has its columns
        touched = {0}
        incoming.write.mode("overwrite").parquet(f"{path}/top/bucket=0")
    now = [(b, buckets, f"{path}/top/bucket={b}") for b in sorted(touched)]
    found = versions.split_conflicts(read_buckets(spark, [r[2] for r in now]), "id")[1] if now else None
    if conflicts is not None:
        others = conflicts.where(~bucket.isin(touched)) if touched else conflicts
        found = others if found is None else found.unionByName(others)
    kept = [(r.bucket, r.buckets, r.path) for r in known if r.bucket not in touched]
    return spark.createDataFrame(kept + now, "bucket int, buckets int, path string"), found


def read_buckets(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The rows of some buckets, with the ids that tie."""
    return spark.read.parquet(*paths)


def upsert_batches(spark: SparkSession, specimens: DataFrame, batches: DataFrame, folder: str, buckets: int = BUCKETS) -> Ledger:
    """Merge the specimen rows of all pending batches into the current table under ``folder``.

    The pending rows are merged in one step, which commits a new version with the
    rows tying for the top of each id and the conflicting ids.  Batches already
    recorded as applied are skipped.
    """
    ledger = Ledger(spark, folder)
    pending = ledger.pending(specimens)
    latest = ledger.latest()
    if latest is not None and pending.isEmpty():
        return ledger
    new = specimens.join(pending, "batch_id", "left_semi").select(specimens.columns)  # the join puts its key first
    path = ledger.next_path()
    before = [spark.read.parquet(f"{latest.path}/{name}") if latest else None for name in ("places", "conflicts")]
    places, conflicts = merge_into_buckets(spark, with_arrival(new, batches), *before, path, buckets)
    places.coalesce(1).write.mode("error").parquet(f"{path}/places")
    conflicts.write.mode("error").parquet(f"{path}/conflicts")
    ledger.commit(path, pending)
    return ledger


def current_table(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """``(current, conflicts)`` of the newest committed version under ``folder``."""
    latest = Ledger(spark, folder).latest()
    if latest is None:
        raise FileNotFoundError(f"no committed current table at {folder}")
    places = spark.read.parquet(f"{latest.path}/places").collect()
    current, _ = versions.split_conflicts(read_buckets(spark, [r.path for r in places]), "id")
    return current, spark.read.parquet(f"{latest.path}/conflicts")
