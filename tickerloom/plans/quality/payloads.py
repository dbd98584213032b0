"""Data quality checks on landed payloads.

Each payload is summarized in the task that parses it, so only counts are shuffled.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.functions.dates import try_parse_date
from tickerloom.sources.price_feed import (
    FEEDS,
    decode_feeds,
    with_feed_days,
    count_shared_days,
)
from tickerloom.sources.quarantine import screened, screened_sentiment
from tickerloom.sources.warehouse import Warehouse, scan_payloads

__all__ = [
    "validate_price_payloads",
    "validate_sentiment_payloads",
    "indicator_join_losses",
]


def validate_price_payloads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Classify price payloads as ``ok``, ``empty`` or ``invalid`` and quarantine invalid ones.

    ``complete_days`` counts the days present in all eight feeds; only these days can be loaded.
    """
    warehouse = Warehouse(spark, out_dir)
    decoded = with_feed_days(
        decode_feeds(scan_payloads(spark, data_dir, "price_payloads"))
    )
    with_day_counts = decoded.withColumn(
        "complete_days", count_shared_days(decoded.feed_days)
    ).drop("feed_days")
    with screened(with_day_counts, warehouse, "price_payloads", FEEDS) as payloads:
        report = payloads.selectExpr(
            "fetch_id",
            "symbol",
            "CASE WHEN bad_feeds != '' THEN 'invalid' WHEN complete_days = 0 THEN 'empty' "
            "ELSE 'ok' END AS status",
            "bad_feeds",
            "bigint(complete_days) AS complete_days",
        )
        return warehouse.table("price_payload_checks").replace(report.distinct())


def validate_sentiment_payloads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report each sentiment response's status and record counts and quarantine failed ones."""
    warehouse = Warehouse(spark, out_dir)
    record_dates = F.expr("nvl(flatten(map_values(answer)).date, array())")
    invalid_dates = F.filter(record_dates, lambda day: F.isnull(try_parse_date(day)))
    payloads = scan_payloads(spark, data_dir, "sentiment_payloads")
    with screened_sentiment(payloads, warehouse) as responses:
        report = responses.select(
            "fetch_id",
            "status",
            F.size(record_dates).cast("bigint").alias("records"),
            F.size(invalid_dates).cast("bigint").alias("undated_records"),
        )
        return warehouse.table("sentiment_payload_checks").replace(report.distinct())


def indicator_join_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per symbol and feed, the days the join drops from valid payloads due to that feed.

    ``days_missing`` counts days absent from the feed but present in at least one other.
    ``days_sole_cause`` counts those present in all seven others.
    """
    decoded = with_feed_days(
        decode_feeds(scan_payloads(spark, data_dir, "price_payloads"))
    )
    days_by_feed = decoded.feed_days
    totals = decoded.withColumns(
        {
            "in_any": F.size(F.array_distinct(F.flatten(days_by_feed))),
            "in_all": count_shared_days(days_by_feed),
        }
    )

    def count_losses(feed_days: Column, feed_index: Column) -> Column:
        in_all_others = count_shared_days(
            F.filter(days_by_feed, lambda _, index: index != feed_index)
        )
        return F.struct(
            F.lit(list(FEEDS))[feed_index].alias("feed"),
            F.size(feed_days).alias("days_listed"),
            (totals.in_any - F.size(feed_days)).alias("days_missing"),
            (in_all_others - totals.in_all).alias("days_sole_cause"),
        )

    losses_by_feed = F.when(
        totals.bad_feeds == "", F.transform(days_by_feed, count_losses)
    )
    counts = totals.select("fetch_id", "symbol", F.inline(losses_by_feed)).distinct()
    sums = (
        F.sum(name).alias(name)
        for name in ("days_listed", "days_missing", "days_sole_cause")
    )
    return counts.groupBy("symbol", "feed").agg(*sums)
