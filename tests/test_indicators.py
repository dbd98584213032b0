"""Test indicator values on hand-computed cases, and incremental indicator updates."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import (
    at,
    day,
    create_df,
    append_input_rows,
    stopped_while_writing,
    weekdays,
)
from tests.compare import assert_results_equal, run_expected_sql
from tickerloom.operators import indicators, recurrences
from tickerloom.operators.rows import with_constant_columns
from tickerloom.plans.indicators.tables import (
    incremental_indicator_update,
    indicator_history,
    price_table_from_bars,
)
from tickerloom.sources.warehouse import Warehouse

BAR_SCHEMA = "symbol string, date date, high double, low double, close double"


def bars(spark, closes, reach=1.0):
    daily_closes = zip(weekdays("2024-01-01", len(closes)), closes, strict=True)
    bar_rows = [
        ("A", bar_date, close + reach, close - reach, close)
        for bar_date, close in daily_closes
    ]
    return create_df(spark, BAR_SCHEMA, reversed(bar_rows))


def collect_column(df, name):
    return [row[name] for row in df.orderBy("date").collect()]


@pytest.mark.parametrize(
    ("name", "wanted"),
    [
        ("sma", [None, None, 11, 35 / 3, 11]),
        ("ema", [None, None, 11, 11.5, 10.25]),
        ("rsi", [None, None, None, 100, 400 / 13]),
        ("atr", [None, None, None, 2, 8 / 3]),
    ],
)
def test_indicator_overwrites_existing_column_with_expected_values(spark, name, wanted):
    stale_df = with_constant_columns(
        bars(spark, [10.0, 11.0, 12.0, 12.0, 9.0]), **{name: 99.0}
    )
    assert collect_column(
        getattr(indicators, name)(stale_df, 3), name
    ) == pytest.approx(wanted)


@pytest.mark.parametrize(
    ("name", "spans", "wanted"),
    [
        (
            "macd",
            (2, 3, 2),
            {
                "macd": [None, None, 1 / 2, 1 / 3, -11 / 36],
                "macd_signal": [None, None, None, 5 / 12, -7 / 108],
                "macd_histogram": [None, None, None, -1 / 12, -13 / 54],
            },
        ),
        (
            "stochastic",
            (2, 2, 2),
            {
                "stochastic_k": [None, None, 200 / 3, 175 / 3, 35],
                "stochastic_d": [None, None, None, 62.5, 140 / 3],
            },
        ),
        (
            "bollinger_bands",
            2,
            {
                "lower_band": [None, 9.5, 10.5, 12, 7.5],
                "upper_band": [None, 11.5, 12.5, 12, 13.5],
            },
        ),
    ],
)
def test_multi_column_indicators_match_hand_computed_values(spark, name, spans, wanted):
    result = getattr(indicators, name)(
        bars(spark, [10.0, 11.0, 12.0, 12.0, 9.0]), spans
    )
    for column, expected in wanted.items():
        assert collect_column(result, column) == pytest.approx(expected)


def test_indicators_for_constant_price(spark):
    result = indicators.with_indicators(bars(spark, [172794.17] * 60, reach=0.0))
    last = result.orderBy("date").collect()[-1]
    assert last.lower_band == last.middle_band == last.upper_band
    assert (last.rsi, last.stochastic_k, last.stochastic_d, last.atr) == (50, 50, 50, 0)
    assert last.macd == pytest.approx(0, abs=1e-9)


@settings(deadline=None, database=None)
@given(st.lists(st.floats(0, 1e4), min_size=1, max_size=40), st.integers(0, 40))
def test_recurrence_can_resume_from_any_bar(closes, resume_index):
    close = np.array(closes)
    prices = {"high": close + 1, "low": close - 1, "close": close}
    spans_by_recurrence = {
        recurrences.ema: (5,),
        recurrences.rsi: (4,),
        recurrences.atr: (4,),
        recurrences.macd: (3, 6, 4),
    }
    for recurrence, spans in spans_by_recurrence.items():
        expected = recurrence(prices, *spans)
        prior_state = {
            name: np.where(np.arange(len(close)) < resume_index, expected[name], np.nan)
            for name in expected
        }
        for name, values in recurrence(prices | prior_state, *spans).items():
            np.testing.assert_array_equal(values, expected[name])


def test_indicators_are_independent_of_future_bars_and_other_symbols(
    spark, odd_dir, tmp_path
):
    cutoff = day("2025-01-31")
    filters = [("symbol", "=", "HOT"), ("date", "<=", cutoff)]
    subset_bars = pq.read_table(f"{odd_dir}/price_bars.parquet", filters=filters)
    subset_df = price_table_from_bars(
        spark, append_input_rows(tmp_path, "price_bars", subset_bars)
    )
    full_df = price_table_from_bars(spark, odd_dir)
    assert not subset_df.isEmpty()
    assert_results_equal(
        subset_df, full_df.filter(f"symbol = 'HOT' AND date <= '{cutoff}'")
    )


@pytest.fixture
def corrected_dir(spark, tmp_path):
    """Write long histories plus an update that adds, corrects and invalidates one bar each."""
    days = weekdays("2023-12-01", 326)

    def build_bar(row_id, symbol, day_index, close, loaded_at):
        return (
            row_id,
            symbol,
            days[day_index],
            50.0,
            60.0,
            40.0,
            close,
            100,
            at(loaded_at),
        )

    symbols = ("NEW_DAY", "OLD_FIX", "VOIDED", "UNTOUCHED")
    history = [
        build_bar(n, symbol, n, 45.0 + n * 7 % 11, "2025-02-28")
        for symbol in symbols
        for n in range(325)
    ]
    update = [
        build_bar(1001, "NEW_DAY", 325, 51.0, "2025-03-01"),
        build_bar(1002, "OLD_FIX", 60, 41.0, "2025-03-01"),
        build_bar(1003, "VOIDED", 320, None, "2025-03-01"),
    ]
    return append_input_rows(tmp_path, "price_bars", history + update)


def test_incremental_update_rewrites_only_affected_rows(spark, corrected_dir, out_dir):
    result = incremental_indicator_update(spark, corrected_dir, out_dir)
    assert_results_equal(
        result, run_expected_sql(corrected_dir, "incremental_indicator_update")
    )
    rewritten = (
        indicator_history(Warehouse(spark, out_dir)).versions().filter("batch > 0")
    )
    assert dict(rewritten.groupBy("symbol").count().collect()) == {
        "NEW_DAY": 1,
        "OLD_FIX": 265,
        "VOIDED": 5,
    }


def test_incremental_update_is_resumable_and_idempotent(spark, corrected_dir, out_dir):
    with stopped_while_writing("indicator_history", after=1):
        incremental_indicator_update(spark, corrected_dir, out_dir)
    for _ in range(2):
        result = incremental_indicator_update(spark, corrected_dir, out_dir)
        assert_results_equal(
            result, run_expected_sql(corrected_dir, "incremental_indicator_update")
        )
