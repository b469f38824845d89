"""Classifier, change points, median intervals, inclusions and quantile history against plain Python."""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict
from itertools import combinations
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from profspark import reports
from profspark.operators import candidate_keys, median_interval
from profspark.operators.change_points import change_points
from profspark.operators.outliers import chi_square_tail, unusual_rows
from profspark.plans.clean import clean_rows
from profspark.schema import MEASURE_COLUMNS

TABLES = reports.SPECIMEN_TABLES


def table(root, name):
    return pd.read_parquet(f"{root}/{name}.parquet")


def test_classifier_is_right_on_held_out_specimens(spark, odd, sf001):
    for root in (odd, sf001):
        rows = table(root, "specimens")
        rows = rows[rows.diagnosis.isin(["B", "M"]) & rows[MEASURE_COLUMNS].notna().all(axis=1) & (rows.id % 5 == 0)]
        got = reports.diagnosis_classifier(spark, root).toPandas()
        assert sorted(zip(got.id, got.batch_id, got.label)) == sorted(zip(rows.id, rows.batch_id, rows.diagnosis))
        assert (got.predicted == got.label).mean() >= 0.9 and got.p_malignant.between(0, 1).all()
        assert ((got.p_malignant >= 0.5) == (got.predicted == "M")).all()


def test_change_points_equal_all_pairs(spark):
    """Made-up series: a step, ties in value and time, a constant and a single value."""
    rng = np.random.default_rng(5)
    series = {"step": [(i // 2, float(round(x, 1))) for i, x in enumerate([*rng.normal(0, 1, 40), *rng.normal(1.5, 1, 30)])]}
    series |= {"noise": [(int(rng.integers(30)), float(rng.integers(5))) for _ in range(60)], "constant": [(i, 1.0) for i in range(5)], "one": [(3, 2.0)], None: [(1, 1.0), (2, 2.0)]}
    rows = [(k, dt.datetime(2024, 1, 1) + dt.timedelta(hours=7 * t), v) for k, s in series.items() for t, v in s]
    frame = spark.createDataFrame(rows, "key string, time timestamp, value double").repartition(4)
    got = {r.key: r for r in change_points(frame, ["key"], "time").collect()}
    assert set(got) == set(series) and change_points(frame.limit(0), ["key"], "time").count() == 0
    for key, s in series.items():
        n, best = len(s), (0, None)
        for t in sorted({t for t, _ in s})[1:]:
            before, after = ([v for u, v in s if (u >= t) == later] for later in (False, True))
            strength = abs(sum(np.sign(b - a) for a in before for b in after))
            if strength > best[0]:
                best = strength, t, np.median(before), np.median(after)
        r = got[key]
        assert r.n == n and r.p_value == pytest.approx(min(1, 2 * np.exp(-6 * best[0] ** 2 / (n**3 + n**2))) if best[0] else 1)
        if best[0]:
            assert (r.median_before, r.median_after) == best[2:]
            assert r.changed_at == dt.datetime(2024, 1, 1) + dt.timedelta(hours=7 * best[1])
        else:
            assert (r.changed_at, r.median_before, r.median_after) == (None, None, None)


def test_candidate_keys_send_few_hashes(spark, monkeypatch):
    """However many column sets are left, a row sends only a few hashes while they are compared."""
    rng = np.random.default_rng(3)
    df = spark.createDataFrame(pd.DataFrame({f"c{i}": rng.integers(0, 150, 300) for i in range(10)}))
    sent, repeated = [], candidate_keys._repeated
    monkeypatch.setattr(candidate_keys, "_repeated", lambda codes, sets, share: sent.append((share, len(sets) / share)) or repeated(codes, sets, share))
    assert candidate_keys.candidate_keys(df)
    compared = [hashes for share, hashes in sent if share > 1]
    assert compared and max(compared) <= 2 * candidate_keys.HASHES


def test_lab_change_points(spark, odd):
    got = reports.lab_change_points(spark, odd).toPandas()
    assert not got.duplicated(["lab_code", "feature"]).any() and set(got.feature) <= set(MEASURE_COLUMNS)
    assert (got.changed == (got.p_value <= 0.05)).all() and got.p_value.between(0, 1).all()


def test_median_intervals_hold_resampled_medians(spark, odd):
    rows, rng = table(odd, "specimens"), np.random.default_rng(1)
    got = reports.median_confidence(spark, odd).toPandas().set_index("feature")
    assert list(got.index) == MEASURE_COLUMNS
    for c in ("radius_mean", "concavity_mean", "area_se"):
        cells = rows[["id", c]].replace([np.inf, -np.inf], np.nan).dropna().sort_values(c)
        ids, group = np.unique(cells.id, return_inverse=True)
        values, medians = cells[c].to_numpy(), []
        for _ in range(3000):
            weight = np.cumsum(np.bincount(rng.integers(len(ids), size=len(ids)), minlength=len(ids))[group])
            medians.append((values[np.searchsorted(weight, weight[-1] / 2)] + values[np.searchsorted(weight, weight[-1] / 2, "right")]) / 2)
        r = got.loc[c]
        assert r.n_ids == len(ids) and r["median"] == np.median(values)
        low, high = np.quantile(medians, [0.007, 0.06]), np.quantile(medians, [0.94, 0.993])
        assert low[0] <= r.lower <= low[1] and high[0] <= r.upper <= high[1], (c, r, low, high)


def test_median_intervals_keep_no_values_by_group(spark, monkeypatch):
    """What is written on the way grows with the different values, not with the groups."""
    df = spark.createDataFrame([(i % 150, float(i % 5), float(i % 3)) for i in range(400)], "id long, x double, y double")
    written, saved = [], median_interval.saved

    def counted(*args):
        written.append(saved(*args))
        return written[-1]

    monkeypatch.setattr(median_interval, "saved", counted)
    found = {r.position: (r.n_ids, r["median"]) for r in median_interval.median_intervals(df, ["x", "y"], "id").collect()}
    assert found == {2: (150, 2.0), 3: (150, 1.0)}
    assert sum(t.count() for t in written) == 5 + 3 + 2


def test_inclusions_equal_plain_sets(spark, odd):
    values, kinds = {}, defaultdict(list)
    for name in TABLES:
        df = table(odd, name)
        for field in spark.read.parquet(f"{odd}/{name}.parquet").schema:
            kind = {"bigint": "whole", "int": "whole", "double": "double", "string": "text", "timestamp": "time"}.get(field.dataType.simpleString())
            if kind:
                values[name, field.name] = {x + 0 if kind == "double" else x for x in df[field.name].dropna()}
                kinds[kind].append((name, field.name))
    expected = set()
    for group in kinds.values():
        for a in group:
            for b in group:
                found = len(values[a] & values[b])
                if a != b and found:
                    expected.add((*a, *b, len(values[a]), found, found == len(values[a])))
    assert {tuple(r) for r in reports.column_inclusions(spark, odd).collect()} == expected


def test_quantile_history_follows_deliveries(spark, odd, tmp_path):
    rows, batches = table(odd, "specimens"), table(odd, "batches").drop_duplicates("batch_id")
    order = pd.DataFrame({"batch_id": rows.batch_id.unique()}).merge(batches[["batch_id", "received_at"]], how="left").sort_values(["received_at", "batch_id"])
    state = str(tmp_path / "state")
    part = spark.read.parquet(f"{odd}/specimens.parquet").where(F.col("batch_id") % 2 == 0)
    reports.quantile_history.follow_batches(spark, part, spark.read.parquet(f"{odd}/batches.parquet"), MEASURE_COLUMNS, state)  # half of them come first
    got = reports.incremental_quantiles(spark, odd, state).toPandas()
    again = reports.incremental_quantiles(spark, odd, state).toPandas()
    assert got.sort_values(["batch_id", "feature"]).reset_index(drop=True).equals(again.sort_values(["batch_id", "feature"]).reset_index(drop=True))
    got = {(r.batch_id, r.feature): r for r in got.itertuples()}
    count = 0
    for c in ("radius_mean", "area_worst"):
        seen = np.zeros(0)
        for batch in order.batch_id:
            seen = np.append(seen, rows.loc[rows.batch_id == batch, c].dropna())
            if len(seen):
                r, n = got[batch, c], len(seen)
                count += 1
                assert r.n == n and r.q25 <= r.q50 <= r.q75
                for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
                    assert q in seen and (seen < q).sum() <= p * n + 0.01 * n and (seen <= q).sum() >= p * n - 0.01 * n
    assert count == sum(feature in ("radius_mean", "area_worst") for _, feature in got)


def test_chi_square_tail():
    """The values that a twentieth of all draws exceed, from statistical tables."""
    for freedom, x in ((1, 3.841), (2, 5.991), (3, 7.815), (9, 16.919), (10, 18.307), (30, 43.773)):
        assert chi_square_tail(np.array([x]), freedom)[0] == pytest.approx(0.05, abs=2e-5)
        assert chi_square_tail(np.array([0.0, 1e4]), freedom).tolist() == [1, 0]


def test_unusual_specimens_equal_plain_numpy(spark, odd):
    rows = table(odd, "specimens")
    cells = rows[MEASURE_COLUMNS].replace([np.inf, -np.inf], np.nan)
    scores = ((cells.rank() - 0.5) / cells.notna().sum()).map(NormalDist().inv_cdf, na_action="ignore").to_numpy(float)
    complete = scores[~np.isnan(scores).any(axis=1)]
    mean, covariance = complete.mean(axis=0), np.cov(complete.T, bias=True)
    expected = []
    for i, b, z in zip(rows.id, rows.batch_id, scores):
        there = ~np.isnan(z)
        away = (z - mean)[there]
        expected.append((i, b, int(there.sum()), float(np.sqrt(away @ np.linalg.solve(covariance[np.ix_(there, there)], away))) if there.any() else None))
    got = sorted((r.id, r.batch_id, r.n_present, r.distance) for r in reports.unusual_specimens(spark, odd).collect())
    for a, b in zip(got, sorted(expected), strict=True):
        assert a[:3] == b[:3] and a[3] == pytest.approx(b[3], rel=1e-6)


def test_rows_without_an_answer(spark):
    """A missing row and two columns that are one have no distance."""
    frame = spark.createDataFrame([(i, float(i), float(i)) for i in range(9)] + [(9, None, None)], "id long, a double, b double")
    got = {r.id: (r.n_present, r.distance, r.p_value) for r in unusual_rows(frame, ["a", "b"], ["id"]).collect()}
    assert got[9] == (0, None, None) and got[4] == (2, None, None)


def test_clean_specimens(spark, odd):
    """Cleaned cells against the rules, over the current versions that the job found."""
    got = reports.clean_specimens_job(spark, odd).toPandas()
    loaded, records = table(odd, "specimens"), reports.csv_scan(spark, odd).drop("line_id").toPandas()
    rows = pd.concat([loaded, records]).drop_duplicates().merge(table(odd, "batches")[["batch_id", "received_at"]].drop_duplicates("batch_id"), how="left")
    rows["at"] = rows.received_at.fillna(pd.Timestamp(0, tz=rows.received_at.dt.tz))
    rows["scan"] = rows.scanned_at.fillna(pd.Timestamp(0, tz=rows.scanned_at.dt.tz))
    order = ["at", "batch_id", "scan"]
    best = rows.sort_values(order).groupby("id")[order].last().reset_index()
    top = rows.merge(best, on=["id", *order])
    current = top[~top.id.duplicated(keep=False)].set_index("id").sort_index()
    got = got.set_index("id").sort_index()
    assert list(got.index) == list(current.index)
    labels = {"b": "B", "benign": "B", "m": "M", "malignant": "M", "\u043c": "M"}
    assert [x or None for x in got.diagnosis] == [labels.get(x.strip(" \t").lower()) if isinstance(x, str) else None for x in current.diagnosis]
    cleared = 0
    for c in MEASURE_COLUMNS:
        x = current[c]
        wrong = x.notna() & ((x < 0) | np.isinf(x) | (x / x.median()).between(50, 200))
        assert got[c].equals(x.mask(wrong)), c
        cleared += wrong.sum()
    assert got.n_cleared.sum() >= cleared > 0


def test_cleaning_code_is_small_enough_to_compile(spark, capsys):
    """Java never compiles methods of over 8,000 bytes, which makes every row slow."""
    rows = spark.range(5).selectExpr("id", "'b' AS diagnosis", *(f"id + 1.5D AS {c}" for c in MEASURE_COLUMNS))
    clean_rows(rows).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000


def test_candidate_keys_equal_counting(spark, odd):
    expected = set()
    for name in TABLES:
        df = table(odd, name).drop_duplicates()
        codes = np.stack([pd.factorize(df[c], use_na_sentinel=False)[0] for c in df], 1)
        keys = []
        for size in (1, 2, 3) if len(df) > 1 else ():
            for s in combinations(range(codes.shape[1]), size):
                if not any(set(k) <= set(s) for k in keys):
                    packed = codes[:, s[0]].astype(np.int64)
                    for c in s[1:]:
                        packed = packed * 2**20 + codes[:, c]
                    if len(np.unique(packed)) == len(df):
                        keys.append(s)
        expected |= {(name, ",".join(df.columns[i] for i in k), len(k)) for k in keys}
    got = [tuple(r) for r in reports.candidate_keys(spark, odd).collect()]
    assert len(got) == len(set(got)) and set(got) == expected and expected
