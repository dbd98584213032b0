"""Incremental reads of per-symbol history tables, limited to the rows that an update needs."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.operators.joins import broadcast_if_small
from tickerloom.operators.rows import union_by_name, with_constant_columns
from tickerloom.schemas import DAY_KEY
from tickerloom.session import checkpoint_to_shared_dir
from tickerloom.sources.layout import BUCKET
from tickerloom.sources.table import Table

# History to read before the median symbol's earliest incoming date: about 80 trading days.
LOOKBACK = timedelta(days=120)

# Maximum number of symbols to push down as an IN filter, so the scan can skip other row groups.
NAMED_SYMBOLS = 1_000


def merge_arrivals_with_history(
    table: Table, incoming_df: DataFrame, coverage_condition: str
) -> DataFrame:
    """Merge incoming rows, one per symbol and day, with the surrounding stored history.

    Each day keeps the row with the highest ``row_id``, and ``arrived`` flags days with an incoming
    row. See ``read_affected_history`` for ``coverage_condition``.
    """
    if not table.exists():
        return with_constant_columns(incoming_df, arrived=True)
    incoming_df = checkpoint_to_shared_dir(incoming_df)
    stored_df = read_affected_history(
        table, table.resolve, incoming_df, coverage_condition
    )
    combined_df = union_by_name(
        [
            with_constant_columns(stored_df, arrived=False),
            with_constant_columns(incoming_df, arrived=True),
        ]
    )
    value_columns = [
        name for name in combined_df.columns if name not in (*DAY_KEY, "arrived")
    ]
    return combined_df.groupBy(*DAY_KEY).agg(
        *(F.expr(f"max_by({name}, row_id) AS {name}") for name in value_columns),
        F.bool_or("arrived").alias("arrived"),
    )


def read_affected_history(
    table: Table,
    deduplicate: Callable[[DataFrame], DataFrame],
    incoming_df: DataFrame,
    coverage_condition: str,
) -> DataFrame:
    """Read the current stored rows for the symbols in ``incoming_df``, as far back as each needs.

    Most incoming rows are new days, which need only the latest partitions. Older partitions are
    read only for the buckets of symbols with a backdated correction or a sparse history.

    Args:
        table: A table with a bucketed layout.
        deduplicate: Reduces stored rows to one per symbol and day.
        incoming_df: The new rows, which are evaluated more than once.
        coverage_condition: A SQL aggregate that is true if a symbol's recent rows are sufficient.
            It may reference ``changed_from``, the symbol's earliest incoming date.
    """

    def read_symbol_history(symbols_df: DataFrame, period_filter: Column) -> DataFrame:
        buckets_agg = F.collect_set(table.layout.partitions()[BUCKET])
        count, buckets = symbols_df.agg(F.count("*"), buckets_agg).first()
        stored_df = table.versions(period_filter & F.col(BUCKET).isin(buckets))
        if count <= NAMED_SYMBOLS:
            stored_df = stored_df.filter(
                stored_df.symbol.isin([row.symbol for row in symbols_df.collect()])
            )
        return deduplicate(
            stored_df.join(broadcast_if_small(symbols_df, count), "symbol", "left_semi")
        )

    affected_df = checkpoint_to_shared_dir(
        incoming_df.groupBy("symbol").agg(F.min("date").alias("changed_from"))
    )
    median_date = affected_df.agg(F.percentile_approx("changed_from", 0.5)).first()[0]
    if median_date is None:
        return deduplicate(table.versions(F.lit(False)))
    recent_df = checkpoint_to_shared_dir(
        read_symbol_history(
            affected_df, table.layout.between(median_date - LOOKBACK, None)
        )
    )
    by_symbol = recent_df.join(affected_df, "symbol").groupBy("symbol")
    covered_df = by_symbol.agg(F.expr(coverage_condition).alias("enough")).filter(
        "enough"
    )
    uncovered_df = checkpoint_to_shared_dir(
        affected_df.join(covered_df, "symbol", "left_anti")
    )
    older_period_filter = table.layout.between(
        None, median_date - LOOKBACK - timedelta(days=1)
    )
    return recent_df.unionByName(read_symbol_history(uncovered_df, older_period_filter))
