"""Streaming jobs: after several micro-batches and a restart, results equal the batch computation."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from profspark.operators.moments import wide_moments
from profspark.plans import current
from profspark.schema import MEASURE_COLUMNS
from profspark.session import work_dir
from profspark.sources.tables import read_table
from profspark.sql import load_reference_sql
from profspark.streaming import specimen_stream as ss


@pytest.fixture(scope="module")
def split_stream(spark, odd):
    """The odd specimen rows as four files in batch arrival order: four micro-batches."""
    folder = work_dir(spark, "test-stream-input")
    df = read_table(spark, odd, "specimens")
    arrivals = current.with_arrival(df.select("batch_id").distinct(), read_table(spark, odd, "batches"))
    order = [r.batch_id for r in arrivals.orderBy(F.col("received_at").asc_nulls_last(), "batch_id").collect()]
    size = -(-len(order) // 4)
    for k in range(4):
        chunk = order[k * size : (k + 1) * size]
        df.where(F.col("batch_id").isin(chunk)).coalesce(1).write.parquet(f"{folder}/chunk-{k}")
    return f"{folder}/*", df


def _run(spark, split_stream, job, *args):
    folder, df = split_stream
    base = work_dir(spark, "test-stream")
    table = ss.EpochTable(spark, f"{base}/out")
    for _ in range(2):  # the second run restarts from the checkpoint and finds nothing new
        job(ss.file_stream(spark, folder, df.schema, files_per_batch=1), *args, table, f"{base}/ckpt")
    return table


def test_moments_match_batch(spark, split_stream):
    _, df = split_stream
    table = _run(spark, split_stream, lambda s, t, c: ss.numeric_moments(s, MEASURE_COLUMNS, t, c))
    expected = wide_moments(df, MEASURE_COLUMNS, fields=["n", "mean", "variance", "std", "skewness", "kurtosis", "min", "max"])
    assert_same_rows(table.read().toPandas(), expected.where("n > 0").toPandas(), rel=1e-9, name="moments")


def test_value_counts_match_batch(spark, split_stream):
    _, df = split_stream
    table = _run(spark, split_stream, lambda s, t, c: ss.value_counts(s, "diagnosis", t, c))
    expected = df.groupBy(F.col("diagnosis").alias("category")).agg(F.count(F.lit(1)).alias("count"))
    assert_same_rows(table.read().toPandas(), expected.toPandas(), name="value counts")


def test_current_specimens_match_batch(spark, split_stream, odd):
    folder, df = split_stream
    batches = read_table(spark, odd, "batches")
    base = work_dir(spark, "test-stream-current")
    top = ss.EpochTable(spark, f"{base}/top")
    conflicts = ss.EpochTable(spark, f"{base}/conflicts")
    for _ in range(2):
        ss.current_specimens(ss.file_stream(spark, folder, df.schema, files_per_batch=1), batches, top, conflicts, f"{base}/ckpt")
    expected, _ = current.current_versions(df, batches)
    assert_same_rows(ss.current_rows(top).toPandas(), expected.toPandas(), name="current")


def _daily_sql(spark, specimens_path: str, batches_path: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW specimens AS SELECT * FROM read_parquet('{specimens_path}')")
    con.execute(f"CREATE VIEW batches AS SELECT * FROM read_parquet('{batches_path}')")
    return con.execute(load_reference_sql()["streaming_daily_feature_means"]).df()


def test_daily_means_one_batch_match_sql(spark, odd):
    from profspark import reports

    got = reports.streaming_daily_feature_means(spark, odd).toPandas()
    expected = _daily_sql(spark, f"{odd}/specimens.parquet", f"{odd}/batches.parquet")
    assert_same_rows(got, expected, name="daily means")


@pytest.mark.parametrize("files", [1, 6])
def test_daily_means_for_any_split_match_sql(spark, odd, tmp_path, files):
    """All rows, also those scanned after their batch arrived, in shuffled files and with a restart."""
    df = read_table(spark, odd, "specimens")
    df.orderBy(F.xxhash64("id", "batch_id")).repartition(files).write.parquet(f"{tmp_path}/specimens.parquet")
    table = ss.EpochTable(spark, f"{tmp_path}/out")
    for _ in range(2):
        stream = ss.file_stream(spark, f"{tmp_path}/specimens.parquet", df.schema, files_per_batch=2)
        ss.daily_feature_means(stream, read_table(spark, odd, "batches"), MEASURE_COLUMNS, table, f"{tmp_path}/checkpoint")
    expected = _daily_sql(spark, f"{odd}/specimens.parquet", f"{odd}/batches.parquet")
    assert_same_rows(ss.daily_means(table).toPandas(), expected, name="daily means")


def test_stream_reports_read_a_folder_table(spark, odd, tmp_path):
    from profspark import reports

    df = read_table(spark, odd, "specimens")
    df.repartition(3).write.parquet(f"{tmp_path}/specimens.parquet")
    counts = reports.streaming_value_counts(spark, str(tmp_path))
    assert_same_rows(counts.toPandas(), df.groupBy(F.col("diagnosis").alias("category")).count().toPandas(), name="folder table")


def test_quantiles_within_rank_error(spark, split_stream):
    _, df = split_stream
    table = _run(spark, split_stream, lambda s, t, c: ss.quantiles_approx(s, MEASURE_COLUMNS, t, c))
    pdf = df.toPandas()
    for r in table.read().collect():
        x = pdf[r.feature].dropna()
        n = len(x)
        lt, le = (x < r.value).sum(), (x <= r.value).sum()
        assert lt <= r.p * n + 0.01 * n and le >= r.p * n - 0.01 * n, (r.feature, r.p)


def test_many_files_take_few_steps(spark, tmp_path):
    spark.range(2000).selectExpr("CAST(id % 7 AS STRING) AS diagnosis").repartition(200).write.parquet(f"{tmp_path}/rows")
    table = ss.EpochTable(spark, f"{tmp_path}/out")
    ss.value_counts(ss.file_stream(spark, f"{tmp_path}/rows", spark.read.parquet(f"{tmp_path}/rows").schema), "diagnosis", table, f"{tmp_path}/ckpt")
    assert len(table._epochs()) <= 3 and table.read().agg(F.sum("count")).first()[0] == 2000
