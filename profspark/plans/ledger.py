"""Versioned job state with a log of applied delivery batches.

Incremental jobs (the current-version table, the running profile) apply
new delivery batches whenever they run.  Each run writes a new version folder under
the job's folder: the new state first, then the list of every batch applied
so far.  Spark writes ``_SUCCESS`` only when a write commits, so a version
counts once its batch list carries that marker.  A run that stopped half way
leaves a folder without it, which is never read; the next run simply writes a
newer version.  Nothing is deleted, and re-applying a batch is harmless
because every merge here is idempotent.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from profspark.session import saved

VERSION_DIR = re.compile(r"^v(\d{8})-[0-9a-f]+$")


@dataclass
class Version:
    number: int
    path: str


class Ledger:
    """The version folders of one incremental job."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.folder)
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _committed(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        marker = jvm.org.apache.hadoop.fs.Path(f"{path}/applied/_SUCCESS")
        _, fs = self._fs()
        return bool(fs.exists(marker))

    def latest(self) -> Version | None:
        """The newest committed version, or None before the first step."""
        root, fs = self._fs()
        if not fs.exists(root):
            return None
        found = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            m = VERSION_DIR.match(name)
            if m and status.isDirectory():
                found.append(Version(int(m.group(1)), f"{self.folder}/{name}"))
        for v in sorted(found, key=lambda v: v.number, reverse=True):
            if self._committed(v.path):
                return v
        return None

    def applied(self) -> DataFrame | None:
        """``(batch_id)`` of every batch applied up to the newest committed version."""
        v = self.latest()
        return None if v is None else self.spark.read.parquet(f"{v.path}/applied")

    def pending(self, rows: DataFrame) -> DataFrame:
        """``(batch_id)`` of the batches in ``rows`` that are not applied yet, written so that the list stays fixed."""
        found, done = rows.select("batch_id").distinct(), self.applied()
        if done is not None:
            found = found.join(done, "batch_id", "left_anti")
        return saved(self.spark, found, "pending-batches")

    def next_path(self) -> str:
        """The folder of a new version."""
        v = self.latest()
        number = 1 if v is None else v.number + 1
        return f"{self.folder}/v{number:08d}-{uuid.uuid4().hex[:8]}"

    def commit(self, path: str, added: DataFrame) -> None:
        """Write the list of all applied batches last; its commit makes the version visible."""
        before = self.applied()
        applied = added if before is None else added.unionByName(before)
        applied.select("batch_id").distinct().write.mode("error").parquet(f"{path}/applied")
