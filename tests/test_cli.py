"""The command line runs a job and a refresh on the session it finds."""

from __future__ import annotations

import tempfile

from memberpulse.__main__ import main
from tests.golden import write_tables


def test_job_command_prints_rows(spark, tiny_dir, capsys):
    assert main(["job", "total_members", "--sources", tiny_dir]) == 0
    assert "total_ay_members" in capsys.readouterr().out


def test_refresh_command_publishes_and_reports(spark, capsys):
    source = write_tables(spark, tempfile.mkdtemp(prefix="golden-"))
    warehouse = tempfile.mkdtemp(prefix="warehouse-")
    args = ["refresh", "--sources", source, "--warehouse", warehouse, "--init", "--as-of", "2026-06-30 12:00:00"]
    assert main(args) == 0
    out = capsys.readouterr().out
    assert "== activation_by_cohort" in out and "total_ay_members" in out
