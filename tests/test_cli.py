"""The command-line runner lists every report and rejects unknown names."""

from __future__ import annotations

import pytest

from profspark.__main__ import available, main


def test_lists_every_report(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    names = {line.split()[0] for line in out.splitlines() if line.strip()}
    assert names == set(available())
    assert {"numeric_summary", "feature_report", "csv_scan", "streaming_value_counts"} <= names


def test_unknown_report_is_an_error():
    with pytest.raises(SystemExit):
        main(["no_such_report", "/nowhere"])
