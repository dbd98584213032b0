"""Upsert fetched rows into an append-only store.

The current version of a key is the row with the highest ``row_id``, so a merge only appends new or
changed rows, with a higher ``row_id`` than those they supersede. Stored rows are never modified.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.functions.symbols import ticker_to_symbol
from tickerloom.operators.rows import drop_null_rows, nullify_non_finite, union_by_name
from tickerloom.operators.versions import latest_per_key
from tickerloom.schemas import DAY_KEY, PRICE_VALUES, TICKER_KEY

SENTIMENT_RECORD_VALUES = ("news_count", "sentiment_score")
NEXT_ROW_ID_EXPR = "greatest(row_id, stored_id + 1)"


def to_store_rows(fetched: DataFrame) -> DataFrame:
    """Derive ``row_id`` and ``loaded_at`` from the fetch metadata, so reloads are deterministic."""
    return fetched.withColumns(
        {"row_id": F.col("fetch_id"), "loaded_at": F.col("fetched_at")}
    )


def filter_newer_fetches(
    incoming: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the incoming rows newer than every stored fetch of their key, ready to append.

    Stored rows without a ``fetch_id`` count as older than any fetch, regardless of ``row_id``.
    """
    max_ids = stored.groupBy(*keys).agg(
        F.max("row_id").alias("stored_id"), F.max("fetch_id").alias("stored_fetch")
    )
    newer = incoming.join(max_ids, list(keys), "left").filter(
        "nvl(fetch_id > stored_fetch, true)"
    )
    return newer.withColumn("row_id", F.expr(NEXT_ROW_ID_EXPR))


def detect_price_changes(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the incoming price rows that are new or changed, ready to append."""
    changes = _classify_changes(incoming, stored, DAY_KEY, PRICE_VALUES).filter(
        "action != 'unchanged'"
    )
    return changes.withColumn("row_id", F.expr(NEXT_ROW_ID_EXPR))


def detect_sentiment_changes(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the sentiment rows to append, with row IDs that keep the panel's deduplication right.

    Several ticker aliases can map to one symbol, and the panel keeps the highest ``row_id`` among
    them. Incoming rows therefore get IDs above all stored rows for their symbol and date, ordered
    by fetch and then ticker. The last one is appended even when unchanged if it would otherwise
    not have the highest ID.
    """
    symbol = ticker_to_symbol("ticker").alias("symbol")
    incoming_keys = incoming.select(symbol, "date")
    stored = stored.select("*", symbol).join(incoming_keys, list(DAY_KEY), "left_semi")
    max_stored_ids = stored.groupBy(*DAY_KEY).agg(
        F.max("row_id").alias("top_stored_id")
    )
    fetch_window = Window.partitionBy(*DAY_KEY).orderBy("row_id", "ticker")
    full_window = fetch_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_changed = F.expr("action != 'unchanged'")
    is_superseded = F.expr("stored_id < top_stored_id") | F.bool_or(is_changed).over(
        full_window
    )
    base_row_id = F.greatest(F.max("row_id").over(full_window), F.col("top_stored_id"))
    return (
        _classify_changes(incoming, stored, TICKER_KEY, SENTIMENT_RECORD_VALUES)
        .withColumn("symbol", symbol)
        .join(max_stored_ids, list(DAY_KEY), "left")
        .withColumns(
            {
                "needed": is_changed
                | (F.isnull(F.lead("ticker").over(fetch_window)) & is_superseded),
                "row_id": base_row_id + F.row_number().over(fetch_window),
            }
        )
        .filter("needed")
    )


def build_merge_result(
    stored: DataFrame,
    appended: DataFrame,
    keys: Sequence[str],
    value_columns: Sequence[str],
) -> DataFrame:
    """Return the current row for each key after a merge, with the ``action`` applied to it."""
    combined = union_by_name([stored.select(*keys, "row_id", *value_columns), appended])
    action_sql = """
        CASE WHEN bool_or(action = 'inserted') THEN 'inserted'
             WHEN bool_or(action = 'updated') THEN 'updated'
             ELSE 'unchanged' END AS action
    """
    return (
        nullify_non_finite(drop_null_rows(combined, "date"))
        .groupBy(*keys)
        .agg(
            *(F.expr(f"max_by({name}, row_id) AS {name}") for name in value_columns),
            F.expr(action_sql),
        )
    )


def _classify_changes(
    incoming: DataFrame,
    stored: DataFrame,
    keys: Sequence[str],
    value_columns: Sequence[str],
) -> DataFrame:
    """Add the key's current ``stored_id`` and the merge ``action`` to each incoming row."""
    versions = nullify_non_finite(stored.select(*keys, "row_id", *value_columns))
    current = latest_per_key(versions, keys, "row_id")
    struct_sql = f"struct({', '.join(value_columns)})"
    action_sql = f"""
        CASE WHEN stored_id IS NULL THEN 'inserted'
             WHEN stored_values = {struct_sql} THEN 'unchanged'
             ELSE 'updated' END
    """
    existing = current.selectExpr(
        *keys, "row_id AS stored_id", f"{struct_sql} AS stored_values"
    )
    return incoming.join(existing, list(keys), "left").withColumn(
        "action", F.expr(action_sql)
    )
