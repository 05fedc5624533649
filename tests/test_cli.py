"""Every command-line job parses its arguments and calls its job function."""

from __future__ import annotations

import pytest

import airtrail.__main__ as cli
from airtrail.plans import imports as I
from airtrail.plans import jobs as J
from airtrail.plans import revisions as R

CASES = [
    (["import", "in", "t", "b1", "4", "--quarantine", "q", "--format", "text"], I,
     "import_reading_files", ("in", "t", "b1", 4, "q", "text")),
    (["bulk-load", "in", "s", "123", "2"], I, "bulk_load_cells", ("in", "s", 123, 2, None)),
    (["report", "s", "h", "r"], J, "rolling_report_job", ("s", "h", "r")),
    (["hourly", "s", "h"], J, "hourly_job", ("s", "h")),
    (["rolling", "h", "r"], J, "rolling_stage", ("h", "r")),
    (["lines-report", "in", "t", "b", "3", "h", "r"], J, "lines_report_job",
     ("in", "t", "b", 3, "h", "r", None)),
    (["export-wide", "s", "o", "5"], J, "export_wide_table", ("s", "o", 5)),
    (["upsert", "in", "t"], I, "upsert_readings", ("in", "t", 8)),
    (["correct-store", "in", "s"], R, "apply_corrections", ("in", "s")),
    (["retire-store", "in", "s", "h", "q", "4"], R, "retire_store", ("in", "s", "h", "q", 4)),
    (["keep-state", "t", "h", "r"], J, "keep_report_state", ("t", "h", "r")),
    (["refresh", "t", "b", "hi", "ri", "ho", "ro"], J, "refresh_outputs",
     ("t", "b", "hi", "ri", "ho", "ro", None)),
    (["resume", "in", "log", "t", "runs", "b", "2"], J, "resume_import",
     ("in", "log", "t", "runs", "b", 2, None)),
]


@pytest.mark.parametrize("argv,module,name,expected", CASES)
def test_cli_dispatch(spark, monkeypatch, argv, module, name, expected):
    calls = []
    monkeypatch.setattr(module, name, lambda spark, *args: calls.append(args))
    cli.main(argv)
    assert calls == [expected]
