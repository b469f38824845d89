"""Every report with reference SQL returns what DuckDB computes over the same tables."""

from __future__ import annotations

import duckdb
import pytest

from compare import assert_same_rows
from profspark import reports
from profspark.sql import load_reference_sql

TABLES = ["specimens", "case_lines", "batches", "labs", "feature_dictionary"]
REPORT_FOR = {"feature_values": reports.feature_values_report}
SQL = load_reference_sql()


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_report_matches_sql(spark, request, folder, name):
    root = request.getfixturevalue(folder)
    fn = REPORT_FOR.get(name) or getattr(reports, name)
    got = fn(spark, root).toPandas()
    expected = duck(root).execute(SQL[name]).df()
    assert_same_rows(got, expected, name=name)
