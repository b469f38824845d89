"""Incremental jobs: step-wise results equal one-pass results, re-runs and restarts change nothing."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from compare import assert_same_rows
from profspark import reports
from profspark.operators.moments import wide_moments
from profspark.plans import current, incremental
from profspark.schema import MEASURE_COLUMNS
from profspark.session import work_dir
from profspark.sources.tables import read_table


def test_upsert_steps_restart_and_rerun(spark, odd):
    specimens = read_table(spark, odd, "specimens")
    batches = read_table(spark, odd, "batches")
    expected, expected_conflicts = current.current_versions(specimens, batches)
    folder = work_dir(spark, "test-upsert")
    # The last batches first, then a run that stops before it commits, a full run and a repeated run.
    last = specimens.where(F.col("batch_id") % 3 == 2)
    current.upsert_batches(spark, last, batches, folder)
    last.limit(5).write.parquet(f"{current.Ledger(spark, folder).next_path()}/top")
    current.upsert_batches(spark, specimens, batches, folder)
    version = current.Ledger(spark, folder).latest()
    current.upsert_batches(spark, specimens, batches, folder)
    assert current.Ledger(spark, folder).latest() == version and version.number == 2
    got, conflicts = current.current_table(spark, folder)
    cols = expected.columns
    assert_same_rows(got.select(*cols).toPandas(), expected.toPandas(), name="current")
    assert_same_rows(conflicts.toPandas(), expected_conflicts.toPandas(), name="conflicts")
    applied = current.Ledger(spark, folder).applied().count()
    assert applied == specimens.select("batch_id").distinct().count()


def test_small_delivery_rewrites_few_buckets(spark, odd):
    specimens, batches, folder = read_table(spark, odd, "specimens"), read_table(spark, odd, "batches"), work_dir(spark, "test-buckets")
    last = specimens.agg(F.max("batch_id")).first()[0]
    few = specimens.where(F.col("batch_id") == last).limit(3)
    places = []
    for rows in (specimens.where(F.col("batch_id") < last), few):
        latest = current.upsert_batches(spark, rows, batches, folder).latest()
        places.append({r.bucket: r.path for r in spark.read.parquet(f"{latest.path}/places").collect()})
    changed = [b for b in places[1] if places[1][b] != places[0].get(b)]
    assert len(places[1]) == current.BUCKETS and 1 <= len(changed) <= 3
    none = current.upsert_batches(spark, specimens.limit(0), batches, work_dir(spark, "test-buckets"))
    assert current.current_table(spark, none.folder)[0].columns == [*specimens.columns, "received_at"]


def test_running_profile_equals_full_profile(spark, odd):
    specimens = read_table(spark, odd, "specimens")
    folder = work_dir(spark, "test-profile")
    incremental.apply_batches(spark, specimens.where(F.col("batch_id") % 3 == 0), MEASURE_COLUMNS, folder)
    incremental.apply_batches(spark, specimens, MEASURE_COLUMNS, folder)
    incremental.apply_batches(spark, specimens, MEASURE_COLUMNS, folder)
    got = incremental.running_profile(spark, folder).toPandas()
    full = wide_moments(specimens, MEASURE_COLUMNS, fields=["n", "n_missing", "mean", "variance", "min", "max"])
    assert_same_rows(got, full.toPandas(), rel=1e-9, name="profile")


def test_merge_of_partials_is_exact(spark):
    # Made-up values in three groups; merging the groups' partials equals the direct result.
    rows = [(g, float(v)) for g, vals in enumerate([[1, 2, 3], [10], [4, 4, 8, 15]]) for v in vals]
    df = spark.createDataFrame(rows, "batch_id long, x double")
    merged = incremental.profile_view(incremental.merge_partials(incremental.batch_partials(df, ["x"]).drop("batch_id")))
    r = merged.collect()[0]
    values = pd.Series([v for _, v in rows])
    assert r.n == 8 and abs(r.mean - values.mean()) < 1e-12
    assert abs(r.variance - values.var(ddof=1)) < 1e-9


def test_reports_go_on_from_their_state(spark, odd, tmp_path):
    """A report that is given its folder again returns the same table and applies nothing twice."""
    for report in (reports.current_specimens_upsert, reports.incremental_profile_merge):
        state = str(tmp_path / report.__name__)
        first = report(spark, odd, state).toPandas()
        assert_same_rows(report(spark, odd, state).toPandas(), first, name=report.__name__)
        assert current.Ledger(spark, state).latest().number == 1
