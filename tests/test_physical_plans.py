"""Tests for physical plan properties that determine performance at scale."""

import re
from pathlib import Path

import pytest

from tests.builders import day, create_df, weekdays
from tickerloom.defaults import WEEKLY_FOLDS
from tickerloom.jobs import all_jobs
from tickerloom.operators import joins
from tickerloom.operators.evaluation import rolling_evaluation
from tickerloom.operators.indicators import with_indicators
from tickerloom.operators.ranking import single_slice
from tickerloom.operators.training import train_direction_models
from tickerloom.operators.windows import is_among_latest, next_week_close
from tickerloom.plans.inputs import read_bars, read_features, read_scores
from tickerloom.session import default_settings
from tickerloom.sources import macro_feed, price_feed, sentiment_feed, updates
from tickerloom.sources.layout import BUCKET, YEARLY_BUCKETED_LAYOUT
from tickerloom.sources.warehouse import Warehouse, scan_table

JOBS = all_jobs()


@pytest.fixture
def plan(spark):
    """Return a function that renders a physical plan as if tables were too large to broadcast."""

    def get_plan_text(df):
        large_table_conf = {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
        with default_settings(spark, large_table_conf):
            return df._jdf.queryExecution().executedPlan().toString()

    return get_plan_text


def get_shuffle_keys(plan_text):
    """Return the partitioning keys of each shuffle, in reverse execution order."""
    exchanges = re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan_text)
    return [re.sub(r"#\d+L?", "", keys) for keys in exchanges]


def get_window_specs(plan_text):
    """Return the distinct window specs (partition and ordering columns) in the plan."""
    matches = re.findall(r"- Window \[.*?\], (\[.*\])$", plan_text, re.MULTILINE)
    return {re.sub(r"#\d+L?| ASC NULLS FIRST|[\[\]]", "", keys) for keys in matches}


def test_features_and_training_share_one_shuffle_by_symbol(spark, tiny_dir, plan):
    plan_text = plan(train_direction_models(read_features(spark, tiny_dir)))
    assert get_shuffle_keys(plan_text) == ["symbol", "symbol, date", "symbol, date"]
    assert "partial_max_by" in plan_text and "SortAggregate" not in plan_text


def test_flagging_latest_rows_adds_no_shuffle_or_sort(spark, tiny_dir, plan):
    features = read_features(spark, tiny_dir)
    base_plan = plan(features)
    flagged_plan = plan(features.withColumn("latest", is_among_latest(7)))
    assert get_shuffle_keys(flagged_plan) == get_shuffle_keys(base_plan)
    assert flagged_plan.count("Sort [") == base_plan.count("Sort [")


def test_next_week_close_adds_no_shuffle_or_sort(spark, tiny_dir, plan):
    features = read_features(spark, tiny_dir)
    base_plan = plan(features)
    labelled_plan = plan(features.withColumn("end_close", next_week_close()))
    assert get_shuffle_keys(labelled_plan) == get_shuffle_keys(base_plan)
    assert labelled_plan.count("Sort [") == base_plan.count("Sort [")


def test_backtest_windows_all_partition_by_symbol_and_order_by_date(
    spark, tiny_dir, plan
):
    assert get_window_specs(plan(JOBS["weekly_call_backtest"](spark, tiny_dir))) == {
        "symbol, date"
    }


def test_strategy_returns_apply_global_window_only_to_weekly_aggregates(
    spark, tiny_dir, plan
):
    plan_text = plan(JOBS["weekly_strategy_returns"](spark, tiny_dir))
    compounding_plan, weekly_plan = plan_text.split("Exchange SinglePartition")
    assert get_window_specs(compounding_plan) == {"run_date"}
    assert "HashAggregate(keys=[run_date#" in weekly_plan.split("Exchange")[0]
    assert get_window_specs(weekly_plan) == {"symbol, date"}


def test_all_indicators_share_one_shuffle_and_one_python_pass(spark, tiny_dir, plan):
    plan_text = plan(with_indicators(read_bars(spark, tiny_dir)))
    assert get_shuffle_keys(plan_text) == ["symbol", "symbol, date"]
    assert plan_text.count("FlatMapGroupsInArrow") == plan_text.count("Sort [") == 1


def test_scans_prune_columns_and_push_down_date_filters(spark, tiny_dir, plan):
    labels_plan = plan(JOBS["forward_direction_labels"](spark, tiny_dir))
    assert (
        "ReadSchema: struct<row_id:bigint,symbol:string,date:date,close:double>"
        in labels_plan
    )
    scores = read_scores(spark, tiny_dir, keep=["symbol", "date"])
    folds_plan = plan(rolling_evaluation(scores, WEEKLY_FOLDS, 0.5, single_slice))
    assert (
        "GreaterThan(date,2025-01-31), LessThanOrEqual(date,2025-02-28)" in folds_plan
    )
    search_plan = plan(JOBS["penalty_search"](spark, tiny_dir))
    assert search_plan.count("LessThanOrEqual(date,2025-02-28)") == 2


def test_scores_are_aggregated_by_slice_before_shuffle_by_symbol(spark, tiny_dir, plan):
    shuffle_keys = get_shuffle_keys(plan(JOBS["holdout_metrics"](spark, tiny_dir)))
    assert shuffle_keys == ["symbol", "symbol, slice"]


def test_payload_feeds_are_joined_before_the_only_shuffle(spark, tiny_dir, plan):
    decoded_df = price_feed.decode_feeds(scan_table(spark, tiny_dir, "price_payloads"))
    assert get_shuffle_keys(plan(price_feed.join_indicators(decoded_df))) == [
        "symbol, date"
    ]


def test_single_day_load_prunes_compacted_store_to_one_monthly_partition(
    spark, tiny_dir, out_dir, plan
):
    JOBS["compact_price_store"](spark, tiny_dir, out_dir)
    incoming_df = create_df(
        spark, "symbol string, date date", [("A", day("2025-02-12"))]
    )
    plan_text = plan(Warehouse(spark, out_dir).store("daily_prices").near(incoming_df))
    assert re.search(
        r"PartitionFilters: \[[^\]]*date_period#\d+ = 2025-02-01", plan_text
    )
    assert (
        "BroadcastHashJoin" in plan_text
        and "Exchange hashpartitioning" not in plan_text
    )


def test_filters_do_not_duplicate_json_parsing(spark, tiny_dir, plan):
    prices = price_feed.decode_feeds(scan_table(spark, tiny_dir, "price_payloads"))
    responses = sentiment_feed.decode_responses(
        scan_table(spark, tiny_dir, "sentiment_payloads")
    )
    series = macro_feed.decode_series(scan_table(spark, tiny_dir, "macro_payloads"))
    for parsed_df in (
        price_feed.join_indicators(prices),
        sentiment_feed.parse_sentiment_payload(responses),
        macro_feed.parse_macro_payload(series),
    ):
        # One primary parse, plus a fallback that runs only when the primary parse fails.
        assert plan(parsed_df).count("from_json(") == 2


@pytest.mark.parametrize("limit", [0, 10])
def test_historical_correction_reads_only_its_own_bucket(
    spark, out_dir, monkeypatch, limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", limit)
    monkeypatch.setattr(updates, "NAMED_SYMBOLS", limit)
    dates = weekdays("2020-01-01", 1000)
    schema = "symbol string, date date"
    table = Warehouse(spark, out_dir).table(
        "history", schema, layout=YEARLY_BUCKETED_LAYOUT
    )
    table.replace(
        create_df(
            spark, schema, [(symbol, date) for symbol in "ABCD" for date in dates]
        )
    )
    incoming_df = create_df(
        spark, schema, [("A", dates[-1]), ("B", dates[-1]), ("C", dates[50])]
    )

    # Corrupt the files that should be pruned so that reading any of them fails the test.
    bucket = (
        incoming_df.filter("symbol = 'C'")
        .select(YEARLY_BUCKETED_LAYOUT.partitions()[BUCKET])
        .first()[0]
    )
    required_pattern = re.compile(f"=2023-01-01/|{BUCKET}={bucket}/")
    pruned_files = [
        path
        for path in Path(out_dir).rglob("part-*")
        if not required_pattern.search(str(path))
    ]
    assert pruned_files
    for path in pruned_files:
        path.write_bytes(b"not Parquet")

    lookback_condition = "count_if(date < changed_from) > 9"
    history_df = updates.read_affected_history(
        table, lambda df: df, incoming_df, lookback_condition
    )
    counts = dict(history_df.groupBy("symbol").count().collect())
    assert counts.pop("C") == 1000
    assert set(counts) == {"A", "B"} and max(counts.values()) < 100
