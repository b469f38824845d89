"""Structured Streaming jobs over the specimen stream.

Specimen rows arrive as Parquet files.  Every job here reads them with a
file-stream source, keeps its progress and aggregation state in a checkpoint
folder, and publishes its result through ``foreachBatch`` into an output
table of epoch folders.  Spark re-runs an epoch after a failure with the same
epoch id, and the epoch's folder is rewritten as a whole, so a restart neither
loses nor double-counts rows.

* ``numeric_moments``: running count, mean, variances, skewness, kurtosis,
  minimum and maximum per measure (complete output of a streaming aggregate).
* ``value_counts``: running row count per diagnosis value, NULL included.
* ``quantiles_approx``: running approximate quartiles per measure from a
  mergeable quantile sketch.
* ``daily_feature_means``: per UTC scan day and measure, count and mean of
  rows that arrive at most 30 days after their scan; each micro-batch's totals
  are merged into the table.
* ``current_specimens``: each micro-batch is merged into a current table
  keyed by id (see ``plans.current``), conflicts in a side table.  Only the buckets
  of ids that it touches are rewritten.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from profspark.functions.dates import utc_date
from profspark.operators import versions
from profspark.operators.long import feature_name, feature_values
from profspark.plans.current import BUCKETS, merge_into_buckets, read_buckets

EPOCH_DIR = re.compile(r"^epoch-(\d{12})$")
LATE_LIMIT = "INTERVAL 30 DAYS"
BATCH_BYTES = 64 << 30


def file_stream(spark: SparkSession, path: str, schema: StructType, bytes_per_batch: int = BATCH_BYTES, files_per_batch: int | None = None) -> DataFrame:
    """A stream of the rows of a Parquet table, be it one file or a folder of part files.

    A micro-batch takes new files up to ``bytes_per_batch``, so many small files
    need few steps; ``files_per_batch`` counts files instead.
    A stream reads a plain path as a folder; a pattern that matches only this
    name works for both.
    """
    pattern = path if path.endswith(("*", "]", "}")) else f"{path[:-1]}[{path[-1]}]"
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", bytes_per_batch)
    return spark.readStream.schema(schema).option(*limit).parquet(pattern)


class EpochTable:
    """An output table written one epoch folder at a time; readers take the newest."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def _epochs(self, below: int | None = None) -> list[int]:
        jvm = self.spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.folder)
        fs = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(root):
            return []
        out = []
        for status in fs.listStatus(root):
            m = EPOCH_DIR.match(status.getPath().getName())
            if m and fs.exists(jvm.org.apache.hadoop.fs.Path(f"{status.getPath().toString()}/_SUCCESS")):
                e = int(m.group(1))
                if below is None or e < below:
                    out.append(e)
        return sorted(out)

    def path(self, epoch: int) -> str:
        return f"{self.folder}/epoch-{epoch:012d}"

    def write(self, df: DataFrame, epoch: int) -> None:
        """Write the table as of ``epoch``; a re-run of the same epoch rewrites its own folder."""
        df.write.mode("overwrite").parquet(self.path(epoch))

    def previous(self, epoch: int) -> DataFrame | None:
        """The table as of the newest committed epoch before ``epoch``."""
        found = self._epochs(below=epoch)
        return None if not found else self.spark.read.parquet(self.path(found[-1]))

    def read(self) -> DataFrame:
        found = self._epochs()
        if not found:
            raise FileNotFoundError(f"no committed output at {self.folder}")
        return self.spark.read.parquet(self.path(found[-1]))


def run_until_caught_up(
    stream: DataFrame, output_mode: str, sink: Callable[[DataFrame, int], None], checkpoint: str
) -> None:
    """Process everything available now, then stop; progress lives in ``checkpoint``."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _measure_long(stream: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    return feature_values(stream, columns, keys=keys)


def numeric_moments(stream: DataFrame, columns: Sequence[str], table: EpochTable, checkpoint: str) -> None:
    long = _measure_long(stream, columns)
    agg = long.groupBy("position").agg(
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        F.var_samp("value").alias("variance"),
        F.stddev_pop("value").alias("std"),
        F.skewness("value").alias("skewness"),
        F.kurtosis("value").alias("kurtosis"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    agg = agg.select(feature_name(stream).alias("feature"), *[c for c in agg.columns if c != "position"])
    run_until_caught_up(agg, "complete", lambda df, epoch: table.write(df, epoch), checkpoint)


def value_counts(stream: DataFrame, column: str, table: EpochTable, checkpoint: str) -> None:
    agg = stream.groupBy(F.col(column).alias("category")).agg(F.count(F.lit(1)).alias("count"))
    run_until_caught_up(agg, "complete", lambda df, epoch: table.write(df, epoch), checkpoint)


def quantiles_approx(
    stream: DataFrame,
    columns: Sequence[str],
    table: EpochTable,
    checkpoint: str,
    probs: Sequence[float] = (0.25, 0.5, 0.75),
    accuracy: int = 1000,
) -> None:
    """Quartiles within rank error ``1 / accuracy`` of each measure's values so far."""
    long = _measure_long(stream, columns)
    probs = [float(p) for p in probs]
    agg = long.groupBy("position").agg(F.percentile_approx("value", probs, accuracy).alias("_q"))
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("_q").alias("value"))
    out = agg.select(feature_name(stream).alias("feature"), F.inline(pairs))
    run_until_caught_up(out, "complete", lambda df, epoch: table.write(df, epoch), checkpoint)


def daily_feature_means(
    stream: DataFrame, arrivals: DataFrame, columns: Sequence[str], table: EpochTable, checkpoint: str
) -> None:
    """Per UTC scan day and measure: count and total of rows at most 30 days late.

    ``arrivals`` is the static ``(batch_id, received_at)`` table; a row whose
    batch is unknown is kept.  Each micro-batch is added up by day and measure
    and merged into the table of totals, so no order or split of the rows
    changes the result and the state grows with days and measures only.
    ``daily_means`` reads the table.
    """
    a = arrivals.select(F.col("batch_id").alias("_bid"), "received_at")
    rows = stream.join(a, stream["batch_id"] == a["_bid"], "left").where(
        F.col("scanned_at").isNotNull()
        & ~F.coalesce(F.col("received_at") > F.col("scanned_at") + F.expr(LATE_LIMIT), F.lit(False))
    )
    rows = rows.select(utc_date(F.col("scanned_at")).alias("day"), *[c for c in stream.columns if c != "scanned_at"])

    def merge(batch: DataFrame, epoch: int) -> None:
        long = _measure_long(batch, columns, keys=["day"])
        totals = long.groupBy("day", "position").agg(F.count("value").alias("n"), F.sum("value").alias("total"))
        totals = totals.select("day", feature_name(batch).alias("feature"), "n", "total")
        before = table.previous(epoch)
        if before is not None:
            both = before.unionByName(totals)
            totals = both.groupBy("day", "feature").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
        table.write(totals, epoch)

    run_until_caught_up(rows, "append", merge, checkpoint)


def daily_means(table: EpochTable) -> DataFrame:
    """``day, feature, n, mean`` from the published totals."""
    return table.read().select("day", "feature", "n", (F.col("total") / F.col("n")).alias("mean"))


def current_specimens(
    stream: DataFrame, arrivals: DataFrame, table: EpochTable, conflicts: EpochTable, checkpoint: str
) -> None:
    """Merge each micro-batch into the current table keyed by id.

    ``table`` gets the places of the table's buckets; ``current_rows`` reads them.
    """
    a = arrivals.select(F.col("batch_id").alias("_bid"), "received_at")
    rows = stream.join(a, stream["batch_id"] == a["_bid"], "left").drop("_bid")

    def merge(batch: DataFrame, epoch: int) -> None:
        places, found = merge_into_buckets(table.spark, batch, table.previous(epoch), conflicts.previous(epoch), f"{table.path(epoch)}-rows", BUCKETS)
        conflicts.write(found, epoch)
        table.write(places, epoch)

    run_until_caught_up(rows, "append", merge, checkpoint)


def current_rows(table: EpochTable) -> DataFrame:
    """The current table: ids whose latest version is unique."""
    places = table.read().collect()
    return versions.split_conflicts(read_buckets(table.spark, [r.path for r in places]), "id")[0]
