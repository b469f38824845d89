"""Edge cases of the profiling operators on small tables built here."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from profspark.functions import labels
from profspark.functions.formatting import fixed, percent
from profspark.operators import categorical
from profspark.operators.frequency import value_frequencies
from profspark.operators.histogram import histogram
from profspark.operators.long import feature_values
from profspark.operators.sampling import capped_sample
from profspark.plans.numeric import numeric_profile

LEVELS = {"p05": 0.05, "q25": 0.25, "q50": 0.5, "q75": 0.75, "p95": 0.95}


def numeric(spark, values, extra=None):
    rows = [(i, None if v is None else float(v)) + ((extra[i],) if extra else ()) for i, v in enumerate(values)]
    schema = "id long, x double" + (", y double" if extra else "")
    return spark.createDataFrame(rows, schema)


def profile(spark, values):
    df = numeric(spark, values)
    rows = numeric_profile(df, ["x"], quantiles=LEVELS).collect()
    return rows[0] if rows else None


def bins(spark, values, n=30):
    df = numeric(spark, values)
    freq = value_frequencies(feature_values(df, ["x"]), ["position"])
    return {r.bin: r for r in histogram(freq, ["position"], n).collect()}


def test_ties(spark):
    r = profile(spark, [3, 3, 1, 1, 2, 10])
    assert r.mode == 1 and math.isclose(r.mean, 10 / 3)
    assert math.isclose(r.variance, 11.466666666666667)
    assert math.isclose(r.std, 3.0912061651652345)
    assert [r.p05, r.q25, r.q50, r.q75, r.p95] == pytest.approx([1, 1.25, 2.5, 3, 8.25])
    assert math.isclose(r.skewness, 1.514674, rel_tol=1e-6)
    assert math.isclose(r.kurtosis, 0.719578, rel_tol=1e-5)
    counts = {b: x["count"] for b, x in bins(spark, [3, 3, 1, 1, 2, 10]).items() if x["count"]}
    assert counts == {0: 2, 3: 1, 6: 2, 29: 1}


def test_left_and_uniform(spark):
    assert math.isclose(profile(spark, [-3, -3, -1, -1, -2, -10]).skewness, -1.514674, rel_tol=1e-6)
    u = profile(spark, list(range(21)))
    assert abs(u.skewness) < 1e-12 and math.isclose(u.kurtosis, -1.205455, rel_tol=1e-6)


def test_missing_cells_drop_per_feature(spark):
    df = numeric(spark, [1, 2, float("nan"), None], extra=[1.0, 2.0, 3.0, 4.0])
    prof = {r.feature: r for r in numeric_profile(df, ["x", "y"], quantiles={"median": 0.5}).collect()}
    assert prof["x"].n == 2 and prof["x"].mean == 1.5 and prof["x"].median == 1.5
    assert prof["y"].n == 4


def test_all_missing_and_single(spark):
    assert profile(spark, [None, float("nan")]) is None
    s = profile(spark, [7])
    assert s.variance is None and s.std == 0 and s.skewness is None


def test_constant(spark):
    c = profile(spark, [7, 7, 7, 7])
    assert c.skewness is None and c.kurtosis is None and c.variance == 0
    b = bins(spark, [7, 7, 7, 7])
    assert b[15]["count"] == 4 and b[0].lower == 6.5 and b[29].upper == 7.5


def test_spike_ratio_is_null_without_error(spark):
    r = profile(spark, [0] * 39 + [1])
    assert r.p95 == r.p05 and math.isclose(r.skewness, 6.084870, rel_tol=1e-6)


def test_bin_edges_like_numpy(spark):
    values = [i / 100 for i in range(11)]
    got = {b: x["count"] for b, x in bins(spark, values).items() if x["count"]}
    counts, _ = np.histogram(values, bins=30)
    assert got == {i: int(c) for i, c in enumerate(counts) if c}
    assert set(got) == {0, 3, 6, 8, 12, 15, 17, 21, 24, 26, 29}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_histogram_matches_numpy_on_random_values(spark, seed):
    rng = np.random.default_rng(seed)
    values = list(np.round(rng.gamma(2.0, 3.0, 3000), 2))
    got = {b: x["count"] for b, x in bins(spark, values).items()}
    counts, edges = np.histogram(values, bins=30)
    assert [got[i] for i in range(30)] == [int(c) for c in counts]


def test_quantiles_match_numpy_on_skewed_values(spark):
    rng = np.random.default_rng(7)
    values = list(np.round(rng.lognormal(0, 2, 5000), 3)) + [0.0] * 50 + [-1e-300, 1e300, -5.5]
    r = profile(spark, values)
    for name, p in LEVELS.items():
        assert math.isclose(getattr(r, name), np.percentile(values, p * 100), rel_tol=1e-12, abs_tol=1e-300)


def test_sample_cap_is_exact_and_layout_independent(spark):
    rows = [(i, i % 7, float(i % 13)) for i in range(5001)]
    df = spark.createDataFrame(rows, "id long, batch_id long, x double")
    long = feature_values(df, ["x"], extra=["id", "batch_id"])
    a = capped_sample(long, ["position"], ["id", "batch_id"]).collect()
    b = capped_sample(feature_values(df.repartition(7), ["x"], extra=["id", "batch_id"]), ["position"], ["id", "batch_id"]).collect()
    assert len(a) == 5000
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_sample_keeps_hot_duplicates_whole(spark):
    # One made-up row repeated 3000 times next to 4000 distinct rows.
    rows = [(1, 1, 5.0)] * 3000 + [(i, 2, float(i)) for i in range(2, 4002)]
    df = spark.createDataFrame(rows, "id long, batch_id long, x double")
    got = capped_sample(feature_values(df, ["x"], extra=["id", "batch_id"]), ["position"], ["id", "batch_id"])
    import hashlib

    def h(r):
        return (hashlib.md5(f"42:{r[0]}:{r[1]}".encode()).hexdigest(), r[2])

    expected = sorted(sorted(rows, key=h)[:5000])
    assert sorted((r.id, r.batch_id, r.value) for r in got.collect()) == expected


def test_categories_and_collation(spark):
    # Made-up category values.
    df = spark.createDataFrame([(v,) for v in ["z", "a", "a", "z", "m", None]], "c string")
    d = {r.category: r.code for r in categorical.category_dictionary(df, ["c"]).collect()}
    assert d == {"a": 0, "m": 1, "z": 2}
    s = categorical.categorical_summary(df, ["c"]).collect()[0]
    assert s["mode"] == "a" and s.mean_code == 1 and s.variance_code == 1
    assert (s.q25_code, s.q50_code, s.q75_code) == (0, 1, 2)
    df2 = spark.createDataFrame([(v,) for v in ["b", "B", "é", "10", "9"]], "c string")
    order = [r.category for r in categorical.category_dictionary(df2, ["c"]).orderBy("code").collect()]
    assert order == ["10", "9", "B", "b", "é"]


def test_label_thresholds(spark):
    df = spark.createDataFrame(
        [(0.5, 0.5, 0.05), (-0.5, 0.3, 0.0500001), (None, None, None)], "s double, r double, p double"
    )
    out = df.select(
        labels.tail_label(F.col("s")).alias("t"), labels.iqr_label(F.col("r")).alias("i"),
        labels.is_normal(F.col("p")).alias("n"), labels.normality_label(F.col("s"), F.col("s")).alias("shape"),
    ).collect()
    assert out[0].t == labels.TAIL_LEFT and out[1].t == labels.TAIL_LEFT
    assert out[0].i == labels.IQR_MEDIUM and out[1].i == labels.IQR_SMALL
    assert [o.n for o in out] == [False, True, False]
    assert out[2].t == labels.TAIL_LEFT and out[2].i == labels.IQR_SMALL and out[2].shape == labels.SHAPE_DIFFERS


def test_formatting(spark):
    df = spark.createDataFrame([(0.9401, 0.36931, 8.6e-05), (None, None, None)], "s double, r double, p double")
    out = df.select(fixed(F.col("s"), 3).alias("s"), percent(F.col("r")).alias("r"), fixed(F.col("p"), 6).alias("p")).collect()
    assert (out[0].s, out[0].r, out[0].p) == ("0.940", "36.93%", "0.000086")
    assert (out[1].s, out[1].r, out[1].p) == (None, None, None)
