"""Hot keys: one value, one id and one repeated row holding a third of all rows."""

from __future__ import annotations

import datetime as dt
import sys
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from profspark import reports
from profspark.operators import versions
from profspark.operators.distribution import distribution_profile, split_crowded, value_band
from profspark.plans.numeric import numeric_profile
from profspark.plans import current

LEVELS = {"p05": 0.05, "q25": 0.25, "q50": 0.5, "q75": 0.75, "p95": 0.95}


def skewed_rows(n=9000):
    # Made-up specimen-like rows: a third share value 4.2, id 77 and batch 1.
    rng = np.random.default_rng(11)
    rows = []
    for i in range(n):
        hot = i % 3 == 0
        x = 4.2 if hot else float(np.round(rng.normal(5, 2), 3))
        ident = 77 if hot else 1000 + i
        scan = dt.datetime(2025, 1, 1) + dt.timedelta(days=int(i % 40))
        rows.append((ident, "B" if i % 2 else "M", x, 1 if hot else 2 + i % 5, scan))
    return rows


def frame(spark):
    return spark.createDataFrame(skewed_rows(), "id long, diagnosis string, x double, batch_id long, scanned_at timestamp")


def test_quantiles_and_mode_with_hot_value(spark):
    df = frame(spark).repartition(6)
    r = numeric_profile(df, ["x"], quantiles=LEVELS).collect()[0]
    values = np.array([row[2] for row in skewed_rows()])
    assert (values == 4.2).sum() >= 3000
    assert r.mode == 4.2 and r.mode_count == int((values == 4.2).sum()) and r.n == 9000
    for name, p in LEVELS.items():
        assert np.isclose(getattr(r, name), np.percentile(values, p * 100), rtol=1e-12)
    assert np.isclose(r.variance, values.var(ddof=1), rtol=1e-9)


def test_hot_id_versions(spark):
    df = frame(spark)
    batches = spark.createDataFrame(
        [(b, dt.datetime(2025, 3, b)) for b in range(1, 7)], "batch_id long, received_at timestamp"
    )
    cur, conflicts = current.current_versions(df, batches)
    hot = cur.where(F.col("id") == 77).collect() + conflicts.where(F.col("id") == 77).collect()
    assert len(hot) == 1
    rep = versions.repeated_ids(df).where(F.col("id") == 77).collect()[0]
    assert rep.n_rows == 3000 and rep.n_batches == 1


def test_dense_ids_far_from_zero_share_no_band(spark):
    """Ids in a narrow range far from zero spread over many bands, and the results stay the same."""
    ids = [10**9 + i * 7 % 5000 for i in range(5000)] + [3, 10**12]
    freq = spark.createDataFrame([("a", float(i), 1) for i in ids], "key string, value double, count long")
    banded = freq.withColumn("_band", value_band("value"))
    assert banded.select("_band").distinct().count() == 3
    split = split_crowded(banded, ["key"], 100).orderBy("value").collect()
    rows = Counter(r._band for r in split)
    assert len(rows) >= 50 and max(rows.values()) <= 110 and [r._band for r in split] == sorted(r._band for r in split)
    coarse, fine = (distribution_profile(freq, ["key"], LEVELS, band_rows=n).drop("kurtosis").first() for n in (10**9, 100))
    assert coarse == fine and fine.q50 == np.median(ids)


def test_labs_are_matched_where_specimens_are_read(spark, tmp_path, capsys):
    """The table of labs by batch is short, so no specimen is moved to find its lab."""
    spark.range(50).selectExpr("id AS batch_id", "' lab-1 ' AS lab_code").write.parquet(f"{tmp_path}/batches.parquet")
    spark.createDataFrame([("LAB-1", "One")], "lab_code string, lab_name string").write.parquet(f"{tmp_path}/labs.parquet")
    spark.range(100).selectExpr("id", "id AS batch_id").write.parquet(f"{tmp_path}/specimens.parquet")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100000")
    try:
        found = reports._with_lab(spark, str(tmp_path))
        assert found.where("lab_name = 'One'").count() == 50
        found.explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" not in capsys.readouterr().out


def test_moments_of_close_values_far_from_zero(spark):
    """Nothing cancels when values differ in their last digits only."""
    x = 1e9 + np.arange(2000) ** 2 % 997 / 8
    got = distribution_profile(spark.createDataFrame([("a", float(v), 1) for v in x], "key string, value double, count long").groupBy("key", "value").agg(F.sum("count").alias("count")), ["key"], LEVELS).first()
    d = x - x.mean()
    assert np.isclose(got.variance, x.var(ddof=1), rtol=1e-6) and np.isclose(got.skewness, (d**3).mean() / x.std() ** 3, rtol=1e-5)
    assert np.isclose(got.kurtosis, (d**4).mean() / x.var() ** 2 - 3, rtol=1e-5) and got.q75 == np.quantile(x, 0.75)


def test_change_points_write_no_single_cells(spark, monkeypatch):
    """What is written along the way holds values and days, far fewer than cells."""
    module = sys.modules["profspark.operators.change_points"]
    written, save = [], module.saved

    def counted(spark, df, name):
        written.append(save(spark, df, name))
        return written[-1]

    monkeypatch.setattr(module, "saved", counted)
    long = spark.range(3000).selectExpr("'a' AS key", "CAST(id % 7 + if(id >= 1000, 3, 0) AS DOUBLE) AS value", "timestamp_seconds(1700000000 + id * 60) AS time")
    found = module.change_points(long, ["key"], "time").first()
    assert found.n == 3000 and (found.median_before, found.median_after) == (3.0, 6.0)
    assert max(table.count() for table in written) <= 10
