"""Test column expressions on boundary values and edge cases."""

import math

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.builders import at, day, create_df
from tickerloom.functions import dates, json_values, numbers, probabilities, signals
from tickerloom.functions.symbols import ticker_to_symbol


@pytest.fixture
def check(spark):
    """Return a helper that checks a column function against ``(*inputs, expected)`` cases."""

    def assert_cases(function, types, cases):
        schema = ", ".join(
            f"c{index} {data_type}" for index, data_type in enumerate(types)
        )
        df = create_df(spark, schema, [case[:-1] for case in cases])
        results = df.select(function(*(df[name] for name in df.columns))).collect()
        assert [
            (*case[:-1], row[0]) for case, row in zip(cases, results, strict=True)
        ] == cases

    return assert_cases


def test_safe_number_parses_only_finite_decimal_strings(check):
    valid_cases = [("0.5", 0.5), (" -1e-2 ", -0.01), ("+.5", 0.5), ("3.", 3.0)]
    invalid_inputs = [
        "",
        "None",
        "nan",
        "inf",
        "1e999",
        "0,4",
        "1d",
        "0x1p3",
        ".",
        "1\n",
        None,
    ]
    check(
        numbers.safe_number,
        ["string"],
        valid_cases + [(text, None) for text in invalid_inputs],
    )


def test_non_finite_numbers_become_null(check):
    check(
        numbers.nan_to_null,
        ["double"],
        [(1.5, 1.5), (math.nan, None), (-math.inf, None)],
    )


def test_strict_double_casts_or_raises(check):
    check(numbers.strict_double, ["string"], [("2.5", 2.5), (None, None)])
    with pytest.raises(PySparkException, match="not a number"):
        check(numbers.strict_double, ["string"], [("many", None)])


def test_exact_product_does_not_overflow(check):
    check(numbers.exact_product, ["bigint"] * 2, [(10**12 + 1, 10**12 - 1, 10**24 - 1)])


def test_feed_keys_are_parsed_as_utc_dates(check):
    cases = [
        ("1735776000000", day("2025-01-02")),
        ("1735862399999", day("2025-01-02")),
        ("-1", day("1969-12-31")),
        ("2024-02-29", day("2024-02-29")),
        *(
            (key, None)
            for key in ("2025-02-29", "2025-1-2", "2025-01-02 ", "latest", "9" * 20, "")
        ),
    ]
    check(dates.feed_day, ["string"], cases)


def test_dates_ignore_session_time_zone(check):
    cases = [
        (at("2025-03-30T00:00"), day("2025-03-30")),
        (at("1969-12-31T23:59"), day("1969-12-31")),
    ]
    check(dates.utc_date, ["timestamp"], cases)
    check(dates.iso_date, ["date"], [(day("2025-03-02"), "2025-03-02")])


def test_next_week_bounds_are_monday_and_friday(check):
    sunday = day("2025-03-02")
    monday = day("2025-03-03")
    cases = [
        (sunday, [monday, day("2025-03-07")]),
        (monday, [day("2025-03-10"), day("2025-03-14")]),
    ]
    check(lambda date_col: F.array(*dates.next_week_bounds(date_col)), ["date"], cases)


def test_ticker_to_symbol_removes_only_literal_us_substring(check):
    cases = [
        ("A.US", "A"),
        ("A.US.US", "A"),
        ("A.USD", "AD"),
        ("AxUS", "AxUS"),
        ("a.us", "a.us"),
    ]
    check(ticker_to_symbol, ["string"], cases)


def test_parse_json_strict_rejects_malformed_json_and_schema_mismatches(check):
    # Synthetic documents that are deliberately invalid.
    invalid_inputs = [
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}}',
        '{"a": "x"}',
        "{'a': 1}",
        "[]",
        "",
        None,
    ]
    cases = [(' {"a": 1} ', {"a": 1}), ("{}", {})] + [
        (text, None) for text in invalid_inputs
    ]
    check(
        lambda text: json_values.parse_json_strict(text, "map<string, int>"),
        ["string"],
        cases,
    )


def test_band_signal_and_position(check):
    cases = [
        (12.0, 8.0, 12.0, 0),
        (12.5, 8.0, 12.0, 1),
        (7.0, 8.0, 12.0, -1),
        (None, 8.0, 12.0, 0),
    ]
    check(signals.band_signal, ["double"] * 3, [*cases, (10.0, 12.0, 8.0, 1)])
    cases = [(11.0, 8.0, 10.0, 12.0, 0.25), (11.0, 10.0, 10.0, 10.0, None)]
    check(signals.band_position, ["double"] * 4, cases)


def test_oscillator_thresholds_are_exclusive(check):
    check(
        signals.rsi_signal,
        ["double"],
        [(70.0, 0), (70.1, 1), (30.0, 0), (29.9, -1), (None, 0)],
    )
    cases = [(81.0, 80.0, 0), (81.0, 81.0, 1), (19.0, 19.0, -1), (19.0, None, 0)]
    check(signals.stoch_signal, ["double"] * 2, cases)


def test_macd_signals(check):
    check(
        signals.macd_trend,
        ["double"] * 2,
        [(1.0, 2.0, 1), (-1.0, -2.0, -1), (1.0, 0.0, 0)],
    )
    cases = [(0.2, "1.0"), (-3.0, "-1.0"), (-0.0, "0.0"), (None, None)]
    check(
        lambda value: signals.macd_signal_direction(value).cast("string"),
        ["double"],
        cases,
    )


def test_crossover_is_also_detected_when_previous_gap_is_zero(check):
    cases = [
        (1.0, 0.0, 1),
        (1.0, -1.0, 1),
        (-1.0, 0.0, -1),
        (1.0, 1.0, 0),
        (1.0, None, 0),
    ]
    check(signals.crossover, ["double"] * 2, cases)


def test_values_within_tolerance_are_treated_as_zero(check):
    cases = [(1e-9, -1.0, 0), (1.0, 1e-9, 1)]
    check(
        lambda gap, previous: signals.crossover(gap, previous, 1e-7),
        ["double"] * 2,
        cases,
    )
    cases = [(1.0, 1e-9, None), (1.0, 4.0, 0.25)]
    check(
        lambda atr, close: signals.relative_volatility(atr, close, 1e-7),
        ["double"] * 2,
        cases,
    )


def test_unchanged_price_counts_as_up(check):
    check(
        signals.price_direction,
        ["double"] * 2,
        [(5.0, 5.0, 1), (4.0, 5.0, -1), (5.0, None, -1)],
    )
    check(
        signals.later_direction,
        ["double"] * 2,
        [(5.0, 5.0, 1), (5.0, 4.0, -1), (5.0, None, None)],
    )


def test_prob_up_uses_first_entry_with_positive_label(check):
    cases = [
        ([(-1, 0.3), (1, 0.7), (1, 0.1)], 0.7),
        ([(-1, 0.3)], None),
        ([], None),
        (None, None),
    ]
    check(probabilities.prob_up, ["array<struct<label: int, prob: double>>"], cases)


def test_predicted_direction_and_label(check):
    check(probabilities.predicted_direction, ["double"], [(0.5, 1), (0.499, -1)])
    check(
        probabilities.direction_label,
        ["int"],
        [(1, "up"), (-1, "down"), (None, "down")],
    )
