"""Boundary rules of the batch reports on small made-up tables."""

from __future__ import annotations

import datetime as dt

from profspark import reports

DAY = dt.timedelta(days=1)


def test_late_scan_boundary_and_unknown_batch(spark, tmp_path):
    arrival = dt.datetime(2025, 5, 31, 12, 0)
    # Made-up rows: exactly 30 days before arrival, one second more, no scan time,
    # and a batch that the batches table does not know.
    specimens = [
        (1, arrival - 30 * DAY),
        (1, arrival - 30 * DAY - dt.timedelta(seconds=1)),
        (1, None),
        (2, arrival - 400 * DAY),
    ]
    spark.createDataFrame(specimens, "batch_id long, scanned_at timestamp").write.parquet(
        str(tmp_path / "specimens.parquet")
    )
    spark.createDataFrame([(1, arrival)], "batch_id long, received_at timestamp").write.parquet(
        str(tmp_path / "batches.parquet")
    )
    got = {r.batch_id: r for r in reports.late_scan_report(spark, str(tmp_path)).collect()}
    assert (got[1].n_late, got[1].n_no_scan) == (1, 1)
    assert got[1].min_scanned_at == arrival - 30 * DAY - dt.timedelta(seconds=1)
    assert got[2].received_at is None and got[2].n_late == 0


def test_lab_codes_match_after_trim_and_upper(spark, tmp_path):
    # Made-up lab codes with blanks, lower case and a NULL.
    batches = [(1, " lab-001 ", "received"), (2, "LAB-002", "loaded"), (3, None, "loaded"), (4, "LAB-999", "received")]
    spark.createDataFrame(batches, "batch_id long, lab_code string, status string").write.parquet(
        str(tmp_path / "batches.parquet")
    )
    spark.createDataFrame([("LAB-001",), ("LAB-002",)], "lab_code string").write.parquet(
        str(tmp_path / "labs.parquet")
    )
    got = sorted((r.batch_id, r.lab_code) for r in reports.unknown_lab_batches(spark, str(tmp_path)).collect())
    assert got == [(3, None), (4, "LAB-999")]
