"""The command-line entry point lists and runs jobs."""

from __future__ import annotations

import os
import tempfile

from tests.conftest import data_dir
from textlab.__main__ import jobs, main


def test_lists_every_plan_job(capsys):
    table = jobs()
    assert {"title_word_cloud", "vote_tally_from_events", "popularity_classifier"} <= set(table)
    assert main(["--list"]) == 0
    assert "title_word_cloud" in capsys.readouterr().out


def test_runs_a_job_to_parquet(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "cloud")
    assert main(["title_word_cloud", data_dir("sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
