"""Data-quality reports against plain Python counts over the Arrow columns."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from profspark import reports
from profspark.operators.association import correlations


def columns(path):
    table = pq.read_table(path)
    return [(name, table.column(name).type, table.column(name).to_pylist()) for name in table.column_names]


def test_missing_value_report(spark, odd):
    got = {r.column_name: r for r in reports.missing_value_report(spark, odd).collect()}
    for pos, (name, typ, values) in enumerate(columns(f"{odd}/specimens.parquet"), start=1):
        floating = pa.types.is_floating(typ)
        numeric = floating or pa.types.is_integer(typ)
        null = sum(v is None for v in values)
        nan = sum(1 for v in values if floating and v is not None and math.isnan(v))
        zero = sum(1 for v in values if numeric and v is not None and v == 0)
        r = got[name]
        assert (r.position, r.n_rows, r.n_null, r.n_nan, r.n_zero) == (pos, len(values), null, nan, zero), name
        assert r.n_present == len(values) - null - nan


def test_distinct_value_counts(spark, odd):
    got = {r.column_name: r for r in reports.distinct_value_counts(spark, odd).collect()}
    for name, typ, values in columns(f"{odd}/specimens.parquet"):
        keys = []
        for v in values:
            if v is None:
                continue
            if isinstance(v, float):
                keys.append("nan" if math.isnan(v) else v + 0.0)
            else:
                keys.append(v)
        counts = Counter(keys)
        assert got[name].n_distinct == len(counts), name
        assert got[name].n_singletons == sum(1 for c in counts.values() if c == 1), name


def test_correlations_keep_their_digits(spark):
    """An outlier whose partner is missing, values far from zero, constants and columns without common rows."""
    none = None
    rows = [(1e15, none, 0.1, 1.0, none), (1.0, 1.0, 0.1, none, 1e9 + 1), (2.0, 2.0, 0.1, none, 1e9 + 2), (3.0, 3.5, 0.1, none, 1e9 + 3.5), (4.0, 4.0, 0.1, none, 1e9 + 4)]
    table = spark.createDataFrame(rows, "a double, b double, c double, d double, e double")
    expected = np.corrcoef([1, 2, 3, 4], [1, 2, 3.5, 4])[0, 1]
    for parts in (1, 3, 5):
        got = {(r.feature_a, r.feature_b): (r.n, r.correlation) for r in correlations(table.repartition(parts), table.columns).collect()}
        assert got["a", "b"] == (4, pytest.approx(expected, rel=1e-12)) and got["a", "e"] == (4, pytest.approx(expected, rel=1e-9))
        assert got["b", "e"] == (4, pytest.approx(1, rel=1e-9)) and got["a", "c"] == (5, none) and got["b", "d"] == (0, none) and got["a", "d"] == (1, none)
        assert len(got) == 10
    assert all(r.n == 0 and r.correlation is None for r in correlations(table.limit(0), table.columns).collect())
