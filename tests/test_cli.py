"""Tests for the command-line interface."""

import re
from pathlib import Path

import pytest

from tests.compare import assert_results_equal, run_expected_sql
from tickerloom import cli
from tickerloom.jobs import all_jobs
from tickerloom.sources.table import Table


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "get_session", lambda: spark)


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(all_jobs()) <= set(capsys.readouterr().out.split())


def test_docs_list_every_job():
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert sorted(re.findall(r"^### `(\w+)`", jobs_doc, re.MULTILINE)) == list(
        all_jobs()
    )


def test_options_are_passed_to_job(tiny_dir, capsys):
    cli.main(
        [
            "rolling_fold_metrics",
            "--data-dir",
            tiny_dir,
            "--folds",
            "2025-02-04:2025-02-20",
        ]
    )
    assert "|2025-02-04|2025-02-05|2025-02-20|" in capsys.readouterr().out


def test_save_to_writes_result_table(spark, tiny_dir, out_dir):
    options = ["--data-dir", tiny_dir, "--out-dir", out_dir, "--files-per-batch", "5"]
    cli.main(["stream_weekly_vote", *options, "--save-to", f"{out_dir}/result"])
    assert_results_equal(
        Table(spark, f"{out_dir}/result").read(),
        run_expected_sql(tiny_dir, "stream_weekly_vote"),
    )
