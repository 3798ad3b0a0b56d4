"""The command line shows a job's rows and reports unknown jobs."""

from __future__ import annotations

import os

from basketlake.__main__ import main


def test_query_command(spark, data_dir, capsys):
    assert main(["query", "department_leaderboard", os.path.join(data_dir, "sf0.001")]) == 0
    assert "reorder_performance" in capsys.readouterr().out


def test_unknown_job(spark, data_dir):
    assert main(["query", "no_such_job", os.path.join(data_dir, "sf0.001")]) == 2
