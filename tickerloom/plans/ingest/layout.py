"""Jobs that compact the price store or split it into per-symbol tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.operators.rows import nullify_non_finite
from tickerloom.schemas import DAY_KEY, PRICE_VALUES
from tickerloom.sources.symbol_tables import append_by_symbol, read_symbol_tables
from tickerloom.sources.warehouse import Warehouse, scan_table

__all__ = ["compact_price_store", "union_symbol_tables"]


def compact_price_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compact the price store to one row per symbol and day.

    ``rows_removed`` counts the older versions and duplicates of each row. The output is partitioned
    by month, with files sorted by symbol and date. If ``out_dir`` equals ``data_dir``, the store is
    compacted in place: readers switch over on completion, and streaming readers see no new rows.
    """
    warehouse = Warehouse(spark, out_dir)
    store = warehouse.store("daily_prices")
    if warehouse.is_at(data_dir):
        compacted = store.compact(_deduplicate_days)
    else:
        compacted = store.replace(
            _deduplicate_days(scan_table(spark, data_dir, "daily_prices"))
        )
    return compacted.select(*DAY_KEY, *PRICE_VALUES, "row_id", "rows_removed")


def union_symbol_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append each price row to its symbol's table and return the union of those tables."""
    root = f"{Warehouse(spark, out_dir).root}/symbol_tables"
    append_by_symbol(
        nullify_non_finite(scan_table(spark, data_dir, "daily_prices")), root
    )
    return read_symbol_tables(spark, root)


def _deduplicate_days(stored: DataFrame) -> DataFrame:
    value_columns = [
        name for name in stored.columns if name not in (*DAY_KEY, "rows_removed")
    ]
    return (
        nullify_non_finite(stored)
        .groupBy(*DAY_KEY)
        .agg(
            *(F.expr(f"max_by({name}, row_id) AS {name}") for name in value_columns),
            F.expr("count(*) - 1 AS rows_removed"),
        )
    )
