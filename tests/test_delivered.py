"""Delivered CSV lines: Spark classification and parsing against a plain-Python parser."""

from __future__ import annotations

import math
import re
import time

import pandas as pd
import pytest

from profspark.schema import MEASURE_COLUMNS
from profspark.session import work_dir

TOKENS = {"", "NA", "N/A", "?", "NULL", "null", "nan", "NaN", "-"}
NUMBER = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
INTEGER = re.compile(r"^[+-]?[0-9]+$")


def parse(line: str):
    """(status, reason, record) for one line, written independently of the library."""
    text = line[1:] if line.startswith("﻿") else line
    text = text[:-1] if text.endswith("\r") else text
    fields = [f.strip(" \t") for f in text.split(",")]
    if text == "" or fields[0].lower() == "id":
        return "skipped", None, None
    if len(fields) != 32:
        return "rejected", "field_count", None
    if not INTEGER.match(fields[0]) or abs(int(fields[0])) >= 2**63:
        return "rejected", "bad_id", None
    if any(not (f in TOKENS or NUMBER.match(f)) for f in fields[2:]):
        return "rejected", "bad_number", None
    values = [None if f in TOKENS else float(f) for f in fields[2:]]
    return "valid", None, (int(fields[0]), fields[1] or None, *values)


def test_audit_adds_up(spark, sf001):
    from profspark import reports

    audit = reports.batch_ingest_audit(spark, sf001).toPandas()
    assert (audit.n_lines == audit.n_skipped + audit.n_valid + audit.n_rejected).all()
    lines = pd.read_parquet(f"{sf001}/case_lines.parquet")
    assert audit.n_lines.sum() == len(lines)


def test_jobs_write_every_table(spark, odd, monkeypatch, tmp_path):
    """Records and quarantine hold every line that is not skipped; both jobs leave their summaries beside them."""
    from profspark import reports

    monkeypatch.setattr(reports, "work_dir", lambda spark, name: str(tmp_path / name))
    summary = reports.descriptive_statistics_job(spark, odd).toPandas()
    base = tmp_path / "delivered"
    lines = pd.read_parquet(f"{odd}/case_lines.parquet")
    kept = {i for i, line in zip(lines.line_id, lines.line) if parse(line)[0] != "skipped"}
    records = pd.read_parquet(base / "records")
    assert kept == set(records.line_id) | set(pd.read_parquet(base / "quarantine").line_id)
    assert list(summary.feature) == ["id", *MEASURE_COLUMNS]
    for c in ("radius_mean", "area_worst"):
        row = summary.set_index("feature").loc[c]
        assert row["mean"] == pytest.approx(records[c].mean()) and row["median"] == pytest.approx(records[c].median())
        assert row["mode"] == records[c].mode().min() and row["variance"] == pytest.approx(records[c].var())
    text = [p.read_text().splitlines() for p in (base / "numeric_summary").glob("*.csv")]
    assert len(text) == 1 and len(text[0]) == 32 and text[0][1].startswith("id,")
    assert list((base / "categorical_summary").glob("*.csv"))

    monkeypatch.setattr(reports, "work_dir", lambda spark, name: str(tmp_path / f"second-{name}"))
    report = reports.distribution_analysis_job(spark, odd).toPandas()
    assert list(report.feature) == MEASURE_COLUMNS and list(report.n) == [records[c].count() for c in MEASURE_COLUMNS]
    assert len(pd.read_parquet(tmp_path / "second-delivered" / "histograms")) == 30 * (report.n > 0).sum()
    text = [p.read_text().splitlines() for p in (tmp_path / "second-delivered" / "distribution_summary").glob("*.csv")]
    assert len(text) == 1 and [line.split(",")[0] for line in text[0]] == ["Feature", *MEASURE_COLUMNS]


def test_columns_are_renamed_by_position(spark, odd):
    from profspark import reports

    got, before = reports.name_columns(spark, odd).toPandas(), pd.read_parquet(f"{odd}/specimens.parquet")
    names = [f"{c.rsplit('_', 1)[1]}_{c.rsplit('_', 1)[0]}" for c in MEASURE_COLUMNS]
    assert list(got.columns) == ["ID", "diagnosis", *names, "batch_id", "scanned_at"]
    assert got["mean_radius"].equals(before["radius_mean"]) and got["worst_area"].equals(before["area_worst"])


def test_jobs_count_values_once(spark, monkeypatch, tmp_path):
    """Both jobs read the records once for all statistics of the measures; labels and samples are read beside them."""
    from profspark import reports
    from profspark.operators import categorical

    seen, n = spark.sparkContext.accumulator(0), 50

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    measures = ", ".join(f"CAST(id % {i + 3} AS DOUBLE) AS {c}" for i, c in enumerate(MEASURE_COLUMNS))
    plain = spark.sql(f"SELECT id, 'B' AS diagnosis, {measures}, id % 2 AS batch_id FROM range({n})")
    records = plain.mapInArrow(counted, plain.schema)

    def read_by(run):
        before = seen.value
        run()
        return seen.value - before

    for name, beside in (
        ("descriptive_statistics_job", lambda: categorical.categorical_summary(records, ["diagnosis"]).collect()),
        ("distribution_analysis_job", lambda: reports._shapiro(records).collect()),
    ):
        monkeypatch.setattr(reports, "_load", lambda spark, root, name=name: (str(tmp_path / name), records, None))
        assert read_by(lambda: getattr(reports, name)(spark, "").collect()) == read_by(beside) + n, name
