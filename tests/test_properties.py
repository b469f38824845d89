"""Properties that hold for any input: layout independence, totals, order and invariances."""

from __future__ import annotations

import math

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from profspark.operators.frequency import value_frequencies
from profspark.operators.histogram import histogram
from profspark.operators.long import feature_values
from profspark.operators.shapiro import shapiro_wilk
from profspark.plans.numeric import numeric_profile

LEVELS = {"p05": 0.05, "q25": 0.25, "q50": 0.5, "q75": 0.75, "p95": 0.95}
SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
values_strategy = st.lists(
    st.one_of(
        st.floats(min_value=-1e6, max_value=1e6, allow_nan=False, allow_infinity=False),
        st.sampled_from([0.0, -0.0, 1.5, 1.5, 2.0]),
    ),
    min_size=3,
    max_size=60,
)


def frame(spark, values, parts):
    return spark.createDataFrame([(i, float(v)) for i, v in enumerate(values)], "id long, x double").repartition(parts)


@SETTINGS
@given(values=values_strategy, parts=st.integers(min_value=1, max_value=5))
def test_profile_is_layout_independent_and_matches_numpy(spark, values, parts):
    a = numeric_profile(frame(spark, values, parts), ["x"], quantiles=LEVELS).collect()[0]
    b = numeric_profile(frame(spark, values[::-1], 1), ["x"], quantiles=LEVELS).collect()[0]
    qs = [getattr(a, k) for k in LEVELS]
    assert qs == sorted(qs)
    for k, p in LEVELS.items():
        assert getattr(a, k) == getattr(b, k)
        assert math.isclose(getattr(a, k), np.percentile(values, p * 100), rel_tol=1e-12, abs_tol=1e-9)
    assert a.mode == b.mode and a.n == len(values)


@SETTINGS
@given(values=values_strategy, bins=st.integers(min_value=1, max_value=40))
def test_histogram_counts_sum_to_n(spark, values, bins):
    freq = value_frequencies(feature_values(frame(spark, values, 3), ["x"]), ["position"])
    rows = histogram(freq, ["position"], bins).collect()
    assert len(rows) == bins
    assert sum(r["count"] for r in rows) == len(values)
    assert all(r.lower <= r.upper for r in rows)


@SETTINGS
@given(
    values=st.lists(st.floats(min_value=-1e3, max_value=1e3, allow_nan=False), min_size=3, max_size=80),
    shift=st.floats(min_value=-1e3, max_value=1e3),
    scale=st.floats(min_value=0.01, max_value=100),
)
def test_shapiro_w_is_shift_and_scale_invariant(spark, values, shift, scale):
    rows = [("a", float(v)) for v in values] + [("b", float(v) * scale + shift) for v in values]
    df = spark.createDataFrame(rows, "g string, value double")
    res = {r.g: r for r in shapiro_wilk(df, ["g"]).collect()}
    a, b = res["a"], res["b"]
    if a.w is None or b.w is None:
        return
    assert 0 < a.w <= 1 and 0 <= a.p_value <= 1
    assert math.isclose(a.w, b.w, rel_tol=1e-6, abs_tol=1e-9)
