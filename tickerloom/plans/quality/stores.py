"""Completeness checks for the price and sentiment tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.operators.merging import SENTIMENT_RECORD_VALUES
from tickerloom.operators.panel import outer_join_days
from tickerloom.operators.rows import drop_null_rows, nullify_non_finite, union_by_name
from tickerloom.operators.windows import history
from tickerloom.schemas import DAY_KEY, PRICE_VALUES
from tickerloom.sources.warehouse import scan_table

__all__ = [
    "duplicate_load_audit",
    "approx_feed_coverage",
    "missing_trading_days",
    "sentiment_join_coverage",
]

# Base-2 logarithm of the number of HyperLogLog buckets; the standard error is 0.8%.
SKETCH_SIZE = 14


def duplicate_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate price and sentiment keys; ``variants`` above 1 means their values conflict.

    Values are compared by a 128-bit fingerprint, so that only narrow rows are shuffled.
    """
    prices, sentiment = _read_stores(spark, data_dir)
    key_cols = ("feed", "name", "date")
    fingerprints = union_by_name(
        df.selectExpr(*key_cols, "row_id", *_fingerprint_exprs(value_cols))
        for df, value_cols in (
            (nullify_non_finite(prices), PRICE_VALUES),
            (sentiment, SENTIMENT_RECORD_VALUES),
        )
    )
    variant_counts = fingerprints.groupBy(*key_cols, "forwards", "backwards").agg(
        F.count("*").alias("stored_rows"),
        F.count_distinct("row_id").alias("loads"),
        F.max("row_id").alias("latest_row_id"),
    )
    key_counts = variant_counts.groupBy(*key_cols).agg(
        F.sum("stored_rows").alias("stored_rows"),
        F.sum("loads").alias("loads"),
        F.count("*").alias("variants"),
        F.max("latest_row_id").alias("latest_row_id"),
    )
    return key_counts.filter("stored_rows > 1")


def approx_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact row counts and approximate distinct name and key counts per feed and month."""

    def approx_distinct(*columns: str) -> Column:
        return F.hll_sketch_estimate(
            F.hll_sketch_agg(F.xxhash64(*columns), SKETCH_SIZE)
        )

    feed_keys = union_by_name(
        df.select("feed", "name", "date") for df in _read_stores(spark, data_dir)
    )
    return feed_keys.groupBy("feed", F.trunc("date", "month").alias("month_start")).agg(
        F.count("*").alias("stored_rows"),
        approx_distinct("name").alias("distinct_names"),
        approx_distinct("name", "date").alias("distinct_keys"),
    )


def missing_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each gap of consecutive missing trading days between a symbol's first and last row.

    A trading day is any date on which at least one symbol has a row. Gaps are detected as jumps
    in the trading day index, which avoids cross joining symbols with the calendar.
    """
    prices = scan_table(spark, data_dir, "daily_prices")
    # One entry per date, so the calendar length bounds both the array and the broadcast size.
    dates = prices.agg(F.sort_array(F.collect_set("date")).alias("dates"))
    calendar = dates.selectExpr(
        "dates", "posexplode(dates) AS (number, date)"
    ).selectExpr(
        "date",
        "bigint(number) AS number",
        "get(dates, number - 1) AS day_before",
        "get(dates, number + 1) AS day_after",
    )
    indexed_days = (
        prices.select(*DAY_KEY).distinct().join(F.broadcast(calendar), "date")
    )
    gaps = indexed_days.select(
        "symbol",
        indexed_days.day_after.alias("gap_start"),
        F.lead("day_before").over(history()).alias("gap_end"),
        (F.lead("number").over(history()) - indexed_days.number - 1).alias(
            "missing_days"
        ),
    )
    return gaps.filter("missing_days > 0")


def sentiment_join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per symbol, the sentiment days that match a price row and the unmatched stories."""
    prices = scan_table(spark, data_dir, "daily_prices")
    joined = outer_join_days(prices, scan_table(spark, data_dir, "news_sentiment"))
    return joined.groupBy("symbol").agg(
        F.expr("count_if(traded) AS price_days"),
        F.expr("count_if(has_news) AS sentiment_days"),
        F.expr("count_if(traded AND has_news) AS matched_days"),
        F.expr("nvl(sum(news_count) FILTER (WHERE NOT traded), 0) AS lost_news"),
    )


def _read_stores(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the dated rows of both tables, adding ``feed`` and the symbol or ticker as ``name``."""
    prices = scan_table(spark, data_dir, "daily_prices")
    sentiment = drop_null_rows(scan_table(spark, data_dir, "news_sentiment"), "date")
    return (
        prices.selectExpr("'prices' AS feed", "symbol AS name", "*"),
        sentiment.selectExpr("'sentiment' AS feed", "ticker AS name", "*"),
    )


def _fingerprint_exprs(value_cols: Sequence[str]) -> tuple[str, str]:
    # xxhash64 skips nulls, so hash a null flag along with each value.
    hash_args = [f"{name} IS NULL, {name}" for name in value_cols]
    return (
        f"xxhash64({', '.join(hash_args)}) AS forwards",
        f"xxhash64({', '.join(reversed(hash_args))}) AS backwards",
    )
