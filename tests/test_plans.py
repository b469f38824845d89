"""Physical plans: no Python evaluation, pruned scans and no window without a partition key."""

from __future__ import annotations

import pytest

from profspark import reports

CHECKED = [
    "numeric_summary", "distribution_shape", "histogram", "capped_sample", "shapiro_statistic",
    "categorical_summary", "value_counts", "missing_value_report", "lab_feature_profile",
    "percentile_table", "repeated_specimen_ids",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", CHECKED)
def test_plan_stays_in_the_jvm(spark, sf0001, name):
    text = plan_text(getattr(reports, name)(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text
    # A window without partition key may only run over a per-band table, never over rows.
    for line in text.splitlines():
        if "Window [" in line and "windowspecdefinition(specifiedwindowframe" in line:
            assert "_bn" in line or "_bw" in line, line


def test_scan_reads_only_needed_columns(spark, sf0001):
    text = plan_text(reports.numeric_mean(spark, sf0001))
    assert "diagnosis" not in text.split("ReadSchema")[1].split("\n")[0]
    text = plan_text(reports.late_scan_report(spark, sf0001))
    schema = text.split("ReadSchema: ")[1].split("\n")[0]
    assert "radius_mean" not in schema


def test_core_profile_scans_once_and_reuses_the_frequency_table(spark, sf0001):
    df = reports.numeric_summary(spark, sf0001)
    df.collect()
    final = plan_text(df).split("== Initial Plan ==")[0]
    assert final.count("FileScan parquet") == 1
    assert "ReusedExchange" in final
    assert "CartesianProduct" not in final and "BroadcastNestedLoopJoin" not in final
