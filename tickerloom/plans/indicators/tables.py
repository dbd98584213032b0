"""Jobs that fully rebuild or incrementally update the tables of all twelve indicators."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickerloom.defaults import UPDATE_FROM
from tickerloom.functions.dates import utc_midnight
from tickerloom.operators.indicators import (
    MOVING_AVERAGE_SPAN,
    HISTORY_SCHEMA,
    USABLE_BAR_CONDITION,
    to_price_table,
    refresh_history,
    with_indicators,
)
from tickerloom.operators.rows import union_by_name, with_constant_columns
from tickerloom.operators.versions import current_bars, latest_per_key
from tickerloom.plans.inputs import read_bars
from tickerloom.schemas import DAY_KEY, INDICATORS
from tickerloom.sources.layout import YEARLY_BUCKETED_LAYOUT
from tickerloom.sources.table import Table
from tickerloom.sources.updates import merge_arrivals_with_history
from tickerloom.sources.warehouse import Warehouse, scan_table

__all__ = ["price_table_from_bars", "incremental_indicator_update"]

# The longest window needs a lookback of this many usable bars before the first changed row.
ENOUGH_BARS_CONDITION = f"count_if(date < changed_from AND {USABLE_BAR_CONDITION}) >= {MOVING_AVERAGE_SPAN - 1}"


def price_table_from_bars(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute all twelve indicators, then write and return the bars that have all of them."""
    prices = to_price_table(with_indicators(read_bars(spark, data_dir)))
    return Warehouse(spark, out_dir).table("computed_prices").replace(prices)


def incremental_indicator_update(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    loaded_from: date = UPDATE_FROM,
) -> DataFrame:
    """Update the indicators with bars loaded since ``loaded_from`` (UTC) and return all of them.

    If the table does not exist, it is first built from the bars loaded earlier. New, late and
    corrected bars then rewrite only the rows from their date onward, which are flagged as
    ``affected``. The update is a single, idempotent write.
    """
    bars = scan_table(spark, data_dir, "price_bars")
    is_incremental = bars.loaded_at >= utc_midnight(loaded_from)
    table = indicator_history(Warehouse(spark, out_dir))
    if not table.exists():
        table.replace(recompute_affected_history(table, bars.filter(~is_incremental)))
    existing = table.current()
    upserted = table.upsert(
        recompute_affected_history(table, bars.filter(is_incremental)).filter(
            "affected"
        )
    )
    combined = union_by_name(
        [
            with_constant_columns(existing, affected=False),
            with_constant_columns(upserted, affected=True),
        ]
    )
    updated = to_price_table(latest_per_key(combined, DAY_KEY, "affected"), "affected")
    return updated.select(*DAY_KEY, "close", *INDICATORS, "affected")


def indicator_history(warehouse: Warehouse) -> Table:
    """Return the table of current bars and indicators, including warm-up and unusable bars."""
    return warehouse.table(
        "indicator_history", HISTORY_SCHEMA, DAY_KEY, layout=YEARLY_BUCKETED_LAYOUT
    )


def recompute_affected_history(table: Table, bars: DataFrame) -> DataFrame:
    """Recompute the rows affected by new bars and return them with the stored lookback rows."""
    return refresh_history(
        merge_arrivals_with_history(table, current_bars(bars), ENOUGH_BARS_CONDITION)
    )
