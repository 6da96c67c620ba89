"""The command line lists and runs jobs."""

from __future__ import annotations

import os
import tempfile

from salesight.__main__ import jobs, main


def test_list_and_run(spark, small_dir, capsys):
    assert main(["--list"]) == 0
    assert "monthly_volume" in capsys.readouterr().out
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "top")
    assert main(["top_selling", small_dir, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 10
