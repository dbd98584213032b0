"""Data quality checks on stored prices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.functions.reshaping import stack_columns
from tickerloom.operators.indicators import MOVING_AVERAGE_SPAN, BAND_SPAN
from tickerloom.operators.versions import current_bars
from tickerloom.operators.windows import strict_moving_average
from tickerloom.plans.inputs import read_prices
from tickerloom.schemas import DAY_KEY, PRICE_VALUES
from tickerloom.session import cached
from tickerloom.sources.price_feed import decode_feeds, join_indicators
from tickerloom.sources.warehouse import Warehouse, scan_payloads, scan_table

__all__ = ["quarantine_bad_bars", "vendor_indicator_check", "price_restatements"]

FIRST_FAILED_RULE_EXPR = """
    CASE WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL THEN 'missing_price'
         WHEN least(open, high, low, close) <= 0 THEN 'non_positive_price'
         WHEN greatest(open, close) > high OR least(open, close) < low THEN 'bad_range'
         WHEN volume IS NULL OR volume < 0 THEN 'bad_volume' END
"""

# Window sizes of the vendor's simple moving averages, and the relative tolerance for a match.
VENDOR_AVERAGE_SPANS = {"sma": MOVING_AVERAGE_SPAN, "middle_band": BAND_SPAN}
VENDOR_TOLERANCE = 0.001


def quarantine_bad_bars(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split the current bars into clean and rejected tables and return the rejected bars."""
    warehouse = Warehouse(spark, out_dir)
    bars = current_bars(scan_table(spark, data_dir, "price_bars"))
    with cached(bars.withColumn("reason", F.expr(FIRST_FAILED_RULE_EXPR))) as checked:
        rejected = warehouse.table("rejected_bars").replace(
            checked.filter("reason IS NOT NULL")
        )
        warehouse.table("clean_bars").replace(
            checked.filter("reason IS NULL").drop("reason")
        )
    return rejected.select(*DAY_KEY, "row_id", "reason")


def vendor_indicator_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each symbol's vendor moving averages with those recomputed from stored closes.

    The vendor uses its own complete history, so a difference indicates missing days, bad prints
    or restatements in the store.
    """
    prices = read_prices(spark, data_dir, ["close", *VENDOR_AVERAGE_SPANS])
    recomputed = prices.withColumns(
        {
            f"own_{name}": strict_moving_average("close", span)
            for name, span in VENDOR_AVERAGE_SPANS.items()
        }
    )
    column_pairs = {
        name: (name, f"abs({name} - own_{name})") for name in VENDOR_AVERAGE_SPANS
    }
    compared = recomputed.select(
        "symbol", stack_columns(column_pairs, "indicator", "vendor", "difference")
    )
    return compared.groupBy("symbol", "indicator").agg(
        F.count("difference").alias("rows_checked"),
        F.count_if(compared.difference > VENDOR_TOLERANCE * F.abs("vendor")).alias(
            "rows_off"
        ),
        F.max("difference").alias("max_difference"),
    )


def price_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored and fetched values of each field that the latest payload restates.

    This is a dry run that shows what merging the payloads would overwrite.
    """
    fetched = join_indicators(
        decode_feeds(scan_payloads(spark, data_dir, "price_payloads"))
    )
    joined = (
        read_prices(spark, data_dir)
        .alias("old")
        .join(fetched.alias("new"), list(DAY_KEY))
    )
    column_pairs = {
        name: (f"double(old.{name})", f"double(new.{name})") for name in PRICE_VALUES
    }
    unpivoted = joined.select(
        *DAY_KEY, stack_columns(column_pairs, "field", "stored_value", "fetched_value")
    )
    return unpivoted.filter("stored_value IS DISTINCT FROM fetched_value")
