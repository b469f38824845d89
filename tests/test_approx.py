"""Approximate statistics stay within their stated error bounds."""

from __future__ import annotations

from profspark import reports
from profspark.schema import MEASURE_COLUMNS


def test_approx_quantiles_rank_error(spark, odd):
    pdf = reports.specimens(spark, odd).toPandas()
    for r in reports.approx_quantiles(spark, odd).collect():
        x = pdf[r.feature].dropna()
        n = len(x)
        assert r.value in set(x)
        assert (x < r.value).sum() <= r.p * n + 0.001 * n
        assert (x <= r.value).sum() >= r.p * n - 0.001 * n


def test_approx_distinct_within_five_percent(spark, odd):
    exact = {r.column_name: r.n_distinct for r in reports.distinct_value_counts(spark, odd).collect()}
    for r in reports.approx_distinct_counts(spark, odd).collect():
        e = exact[r.column_name]
        if e <= 100:
            assert r.n_distinct_estimate == e, r.column_name
        else:
            assert abs(r.n_distinct_estimate - e) <= 0.05 * e, r.column_name


def test_frequent_values(spark, odd):
    pdf = reports.specimens(spark, odd).toPandas()
    got = {(r.feature, r.value): r.est_count for r in reports.frequent_values_approx(spark, odd).collect()}
    for c in MEASURE_COLUMNS:
        x = (pdf[c].dropna() + 0.0)
        n = len(x)
        counts = x.value_counts()
        for v, k in counts.items():
            if k > 0.01 * n:
                assert abs(got[(c, v)] - k) <= 0.005 * n
            if k < 0.005 * n:
                assert (c, v) not in got
