"""Tests for the corpus CLI."""

import pytest

from tests.compare import assert_results_equal
from tickerloom.llm import cli, queries


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(queries.__all__) <= set(capsys.readouterr().out.split())


def test_save_to_writes_result_as_parquet(spark, tiny_dir, out_dir, monkeypatch):
    monkeypatch.setattr(cli, "get_session", lambda: spark)
    cli.main(["document_token_counts", "--data-dir", tiny_dir, "--save-to", out_dir])
    assert_results_equal(
        spark.read.parquet(out_dir), queries.document_token_counts(spark, tiny_dir)
    )
