"""Measures with few or no values, normality values from publications, and unit errors."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from profspark import reports
from profspark.operators.shapiro import shapiro_wilk, shapiro_wilk_all
from profspark.sources.tables import read_table


def test_one_and_two_values_have_no_statistic(spark):
    rows = [("one", 1.0), ("two", 1.0), ("two", 2.0), *(("five", float(x)) for x in (1, 2, 3, 4, 9))]
    got = {r.k: r for r in shapiro_wilk(spark.createDataFrame(rows, "k string, value double"), ["k"]).collect()}
    assert (got["one"].n, got["one"].w, got["one"].p_value) == (1, None, None)
    assert (got["two"].n, got["two"].w, got["two"].p_value) == (2, None, None)
    assert 0 < got["five"].w < 1 and 0 < got["five"].p_value < 1


def test_published_example(spark):
    """Weights of eleven men, the example of the test's first publication: W = 0.79, p below 0.01."""
    weights = [148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236]
    got = shapiro_wilk(spark.createDataFrame([(1, float(w)) for w in weights], "k int, value double"), ["k"]).first()
    assert got.w == pytest.approx(0.7888, abs=5e-5) and got.p_value == pytest.approx(0.0067, abs=5e-5)


def test_all_values_agree_with_ranking_each_group(spark, monkeypatch):
    """Ranks found in bands and stretches give what one window over the whole group gives."""
    import numpy as np

    from profspark.operators import shapiro

    monkeypatch.setattr(shapiro, "STRETCH", 7)
    rng = np.random.default_rng(3)
    rows = [(k, float(v)) for k, n in ((None, 300), ("a", 1), ("b", 3), ("c", 4), ("d", 5), ("e", 6), ("f", 12), ("g", 4000)) for v in np.round(rng.gamma(3, 2, n), 1)]
    rows += [("same", 2.0)] * 50
    df = spark.createDataFrame(rows, "k string, value double")
    got = {r.k: r for r in shapiro_wilk_all(df.groupBy("k", "value").count(), ["k"]).collect()}
    expected = {r.k: r for r in shapiro_wilk(df, ["k"]).collect()}
    assert got.keys() == expected.keys() and got["same"].w is None and got["a"].w is None
    for k, e in expected.items():
        assert got[k].n == e.n and (got[k].w is None) == (e.w is None) == (e.n < 3 or k == "same")
        if e.w is not None:
            assert got[k].w == pytest.approx(e.w, rel=1e-10) and got[k].p_value == pytest.approx(e.p_value, abs=1e-9)


@pytest.fixture(scope="module")
def sparse(spark, sf0001, tmp_path_factory):
    """Specimens with one measure that has no value and one that has a single value."""
    folder = tmp_path_factory.mktemp("sparse")
    df = read_table(spark, sf0001, "specimens")
    first = df.where("radius_mean > 0").agg(F.min(F.struct("id", "batch_id"))).first()[0]
    single = F.when((F.col("id") == first[0]) & (F.col("batch_id") == first[1]), F.lit(3.0))
    df.withColumns({"area_se": F.lit(None).cast("double"), "texture_mean": single}).dropDuplicates(["id", "batch_id"]).write.parquet(f"{folder}/specimens.parquet")
    return str(folder)


@pytest.mark.parametrize("name", ["tail_label", "iqr_label", "normality_label"])
def test_labels_cover_all_measures(spark, sparse, name):
    rows = {r.feature: r for r in getattr(reports, name)(spark, sparse).collect()}
    assert len(rows) == 30 and rows["area_se"][1] is None and rows["area_se"][-1]


def test_normality_reports_with_a_single_value(spark, sparse):
    rows = {r.feature: r for r in reports.shapiro_statistic(spark, sparse).collect()}
    assert len(rows) == 29 and rows["texture_mean"].n == 1 and rows["texture_mean"].w is None
    report = {r.feature: r for r in reports.feature_report(spark, sparse).collect()}
    assert len(report) == 30 and report["texture_mean"].is_normal is False


def test_unit_errors_match_a_plain_scan(spark, odd):
    import numpy as np

    from profspark.schema import MEASURE_COLUMNS

    table = read_table(spark, odd, "specimens").toPandas()
    expected = []
    for c in MEASURE_COLUMNS:
        values, median = table[c].to_numpy(float), float(np.nanmedian(table[c].to_numpy(float)))
        hit = (values >= 50 * median) & (values <= 200 * median) if median > 0 else np.zeros(len(values), bool)
        expected += [(int(i), int(b), c, float(v)) for i, b, v in zip(table["id"][hit], table["batch_id"][hit], values[hit])]
    got = reports.unit_error_cells(spark, odd).collect()
    assert expected and sorted(tuple(r)[:4] for r in got) == sorted(expected)
