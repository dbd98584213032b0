"""Compare each job whose result can be expressed in SQL with its expected SQL result."""

import pytest

from tests.compare import assert_results_equal, run_expected_sql
from tickerloom.expected import sql_files
from tickerloom.jobs import all_jobs
from tickerloom.operators import joins

JOBS = all_jobs()
JOBS_WITH_EXPECTED_SQL = [name for name in JOBS if name in sql_files()]
SALTED_JOBS = (
    "union_symbol_tables",
    "watch_list_freshness",
    "watch_list_signal_screen",
    "threshold_forward_check",
)
JOBS_REQUIRING_OBSERVATIONS = ("monthly_macro_ingest", "macro_history_backfill")


@pytest.mark.parametrize("data", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name", JOBS_WITH_EXPECTED_SQL)
def test_job_matches_expected_sql(spark, request, name, data):
    data_dir = request.getfixturevalue(data)
    expected = run_expected_sql(data_dir, name)
    assert expected.num_rows > 0
    assert_results_equal(JOBS[name](spark, data_dir), expected)


@pytest.mark.parametrize("name", SALTED_JOBS)
def test_job_matches_expected_sql_when_most_symbols_are_salted(
    spark, odd_dir, monkeypatch, name
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 3)
    monkeypatch.setattr(joins, "HOT_KEYS", 5)
    assert_results_equal(JOBS[name](spark, odd_dir), run_expected_sql(odd_dir, name))


@pytest.mark.parametrize(
    "name", [name for name in JOBS if name not in JOBS_REQUIRING_OBSERVATIONS]
)
def test_job_returns_no_rows_for_empty_input(spark, empty_dir, name):
    assert JOBS[name](spark, empty_dir).collect() == []


@pytest.mark.parametrize("name", JOBS_REQUIRING_OBSERVATIONS)
def test_macro_loads_raise_without_observations(spark, empty_dir, name):
    with pytest.raises(ValueError, match="observation"):
        JOBS[name](spark, empty_dir)
