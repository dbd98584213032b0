"""Tests for row operators and joins."""

from datetime import timedelta
from itertools import product

import pytest

from tests.builders import day, create_df
from tests.compare import assert_results_equal, rows
from tickerloom.operators import joins
from tickerloom.operators import rows as row_operators
from tickerloom.operators.versions import earliest_per_key, latest_per_key
from tickerloom.operators.voting import weekly_vote
from tickerloom.operators.windows import latest_rows, next_week_close

JANUARY_DATES = [day(f"2025-01-{day_of_month:02}") for day_of_month in range(1, 11)]


def test_normalizes_column_names_with_dots_and_spaces(spark):
    df = create_df(spark, "`1. open` double, `MACD Signal` double", [(1.0, 2.0)])
    renamed_df = row_operators.rename_feed_columns(df, {"1. open": "Open"})
    assert row_operators.normalize_names(renamed_df).columns == ["open", "macd_signal"]


def test_date_and_symbol_filters(spark):
    df = create_df(
        spark,
        "symbol string, date date",
        [(symbol, date) for symbol in "Aa" for date in JANUARY_DATES],
    )
    period_df = row_operators.filter_period(df, JANUARY_DATES[1], JANUARY_DATES[3])
    assert rows(row_operators.filter_symbols(period_df, ["A"])) == [
        ("A", JANUARY_DATES[2]),
        ("A", JANUARY_DATES[3]),
    ]
    previous_day_df = row_operators.filter_run_date(df, JANUARY_DATES[5], lag_days=1)
    assert {row.date for row in previous_day_df.collect()} == {JANUARY_DATES[4]}


def test_deduplication_keeps_entire_row_including_nulls(spark):
    df = create_df(
        spark,
        "key int, id int, value double",
        [(1, 1, 5.0), (1, 2, None), (1, 2, None)],
    )
    assert rows(latest_per_key(df, ["key"], "id")) == [(1, 2, None)]
    assert rows(earliest_per_key(df, ["key"], "id")) == [(1, 1, 5.0)]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salting_splits_only_skewed_symbols_and_preserves_join_results(
    spark, monkeypatch, how
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 20)
    skewed = [
        (row_id, "HOT" if row_id % 3 else f"S{row_id % 7}") for row_id in range(300)
    ]
    skewed = create_df(spark, "id int, symbol string", skewed)
    lookup_df = create_df(
        spark, "symbol string, fact int", [("HOT", 1), ("S1", 2), ("ABSENT", 3)]
    )
    joined_df = joins.salted_join_by_symbol(skewed, lookup_df, how)
    assert_results_equal(joined_df, skewed.join(lookup_df, "symbol", how))
    salt_counts = (
        joins.salt_skewed_symbols(skewed).toPandas().groupby("symbol").salt.nunique()
    )
    assert salt_counts.pop("HOT") == 10 and set(salt_counts) == {1}


def test_asof_join_selects_highest_version_known_on_each_date(spark):
    dates_df = create_df(
        spark, "symbol string, date date", [("A", date) for date in JANUARY_DATES[:5]]
    )
    versions = [
        ("A", JANUARY_DATES[1], 5),
        ("A", JANUARY_DATES[1], 4),
        ("A", JANUARY_DATES[2], 3),
        ("A", JANUARY_DATES[4], 6),
    ]
    versions = create_df(
        spark,
        "symbol string, known_from date, version int",
        [*versions, ("B", JANUARY_DATES[0], 9)],
    )
    joined_df = joins.asof_join(dates_df, versions, "symbol", ["version"]).orderBy(
        "date"
    )
    assert [row.version for row in joined_df.collect()] == [None, 5, 5, 5, 6]


def test_weekly_vote_handles_short_histories_and_breaks_ties_as_down(spark):
    votes = {"TIED": [1, -1] * 3, "SHORT": [1], "LONG": [-1] * 6 + [1] * 4}
    records = [
        (symbol, date, vote)
        for symbol in votes
        for date, vote in zip(JANUARY_DATES, votes[symbol], strict=False)
    ]
    predictions = create_df(
        spark, "symbol string, date date, predicted_price_direction int", records
    )
    calls = weekly_vote(latest_rows(predictions, 7)).select(
        "symbol", "votes", "direction_label"
    )
    assert rows(calls) == [("LONG", 7, "up"), ("SHORT", 1, "up"), ("TIED", 6, "down")]


def test_next_week_close_skips_weekends_gaps_and_null_closes(spark):
    calendar = [day("2024-12-23") + timedelta(offset) for offset in range(35)]
    histories = {
        f"S{step}-{first_null_weekday}": {
            date: None if date.weekday() >= first_null_weekday else 100.0 - i
            for i, date in enumerate(calendar[::step])
        }
        for step, first_null_weekday in product((1, 2, 3, 8, 15), range(8))
    }

    def get_expected_close(closes, date):
        next_week = [
            closes.get(date + timedelta(7 - date.weekday() + offset))
            for offset in range(5)
        ]
        return next((close for close in reversed(next_week) if close is not None), None)

    expected = [
        (symbol, date, close, get_expected_close(closes, date))
        for symbol, closes in histories.items()
        for date, close in closes.items()
    ]
    prices_df = create_df(
        spark, "symbol string, date date, close double", [row[:3] for row in expected]
    )
    actual_df = prices_df.withColumn("end_close", next_week_close())
    assert sorted(map(tuple, actual_df.collect())) == sorted(expected)
