"""Type-driven table profile against pandas on the delivery batches table."""

from __future__ import annotations

import math

import numpy as np
import pyarrow.parquet as pq

from profspark import reports


def test_generic_profile_of_batches(spark, odd):
    got = {r.column_name: r for r in reports.generic_table_profile(spark, odd).collect()}
    table = pq.read_table(f"{odd}/batches.parquet")
    assert [got[c].position for c in table.column_names] == list(range(1, len(table.column_names) + 1))
    for name in table.column_names:
        values = table.column(name).to_pylist()
        r = got[name]
        present = [v for v in values if v is not None]
        assert (r.n_rows, r.n_null, r.n_present) == (len(values), len(values) - len(present), len(present))
        assert r.n_distinct == len(set(present))
        if r.kind == "numeric":
            x = np.array(present, dtype=float)
            assert math.isclose(r.mean, x.mean(), rel_tol=1e-12)
            assert math.isclose(r.median, np.median(x), rel_tol=1e-12)
        else:
            assert r.kind == "categorical"
            codes = {v: i for i, v in enumerate(sorted(set(present)))}
            c = np.array([codes[v] for v in present], dtype=float)
            assert math.isclose(r.mean, c.mean(), rel_tol=1e-12)
            assert math.isclose(r.q75, np.percentile(c, 75), rel_tol=1e-12)
