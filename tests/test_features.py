"""Test the market panel and model features against one week of hand-computed values."""

import pytest

from tests.builders import at, day, append_input_rows, weekdays
from tests.compare import rows
from tickerloom.plans.features.model_inputs import (
    build_model_features,
    label_leak_audit,
)
from tickerloom.plans.features.panel import (
    macro_asof_join,
    merge_market_panel,
    sentiment_to_next_bar,
)

LOADED_AT = at("2025-02-10")
DAYS = weekdays("2025-01-28", 5)
SATURDAY = day("2025-02-01")


@pytest.fixture(scope="module")
def week_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("week")
    closes = zip(DAYS, (10.0, 11.0, 12.0, 12.0, 9.0), strict=True)
    prices = [
        {"symbol": "A", "date": bar_date, "close": close} for bar_date, close in closes
    ]
    append_input_rows(
        data_dir,
        "daily_prices",
        [{"row_id": n, "loaded_at": LOADED_AT, **row} for n, row in enumerate(prices)],
    )
    news = [
        (DAYS[1], 9, "0.9"),
        (DAYS[1], 2, "0.5"),
        (DAYS[2], 1, ""),
        (DAYS[3], None, "None"),
    ]
    news += [(SATURDAY, 3, "1"), (DAYS[4], 1, "-0.25")]
    append_input_rows(
        data_dir,
        "news_sentiment",
        [(n, "A.US", *row, LOADED_AT) for n, row in enumerate(news)],
    )
    macro = [
        (1, DAYS[1], 300.0, None, None, LOADED_AT),
        (2, SATURDAY, 301.0, 4.0, None, LOADED_AT),
    ]
    return append_input_rows(data_dir, "macro_indicators", macro)


def collect_by_date(df):
    return df.orderBy("date").toArrow().to_pydict()


def test_features_match_hand_computed_values(spark, week_dir):
    features = collect_by_date(build_model_features(spark, week_dir))
    assert features["sentiment_score"] == [0, 0.5, 0.5, 0.5, -0.25]
    assert features["news_count"] == [0, 2, 1, 0, 1]
    assert features["moving_avg_7_day"] == [10, 10.5, 11, 11.25, 10.8]
    assert features["price_diff_1_day"] == [None, 1, 1, 0, -3]
    assert features["trend_3_day"] == [-1, -1, -1, 1, -1]
    assert features["price_direction"] == [-1, 1, 1, 1, -1]


def test_macro_values_are_forward_filled_only_by_asof_join(spark, week_dir):
    exact_join = collect_by_date(merge_market_panel(spark, week_dir))
    asof_join = collect_by_date(macro_asof_join(spark, week_dir))
    assert exact_join["consumer_price_index"] == [None, 300, None, None, None]
    assert asof_join["consumer_price_index"] == [None, 300, 300, 300, 301]
    assert asof_join["unemployment_rate"] == [None, None, None, None, 4]


def test_weekend_sentiment_rolls_forward_to_monday(spark, week_dir):
    monday_df = sentiment_to_next_bar(spark, week_dir).filter(f"date = '{DAYS[4]}'")
    assert rows(monday_df) == [("A", DAYS[4], 2, 4, (3 * 1 - 0.25) / 4)]


def test_daily_price_diff_leaks_same_day_label(spark, tiny_dir):
    audit = label_leak_audit(spark, tiny_dir).filter("feature = 'price_diff_1_day'")
    auc_by_target = dict(rows(audit.select("target", "roc_auc")))
    assert auc_by_target["same_day"] == 1 and auc_by_target["next_day"] < 0.7
