"""Ingestion of the monthly macro series.

The store holds one sparse row per series and date, so a series that is published late can still
be appended for a date that other series already cover.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.functions.dates import utc_date
from tickerloom.operators.joins import filter_new_rows
from tickerloom.operators.merging import to_store_rows
from tickerloom.operators.panel import unpivot_macro
from tickerloom.operators.rows import require_non_empty
from tickerloom.operators.versions import earliest_per_key, latest_per_key
from tickerloom.schemas import MACRO_SERIES, MACRO_VALUES, SERIES_KEY
from tickerloom.sources.macro_feed import (
    decode_series,
    latest_observation,
    parse_macro_payload,
)
from tickerloom.sources.quarantine import screen_macro_payloads
from tickerloom.sources.table import Table
from tickerloom.sources.warehouse import Warehouse, scan_table

__all__ = ["monthly_macro_ingest", "macro_history_backfill"]

NO_OBSERVATION_MESSAGE = "no macro payload holds an observation"


def monthly_macro_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load each response's latest observation if it is new, and return one row per stored date.

    The first value fetched for a date is kept. Responses without data are quarantined.

    Raises:
        ValueError: If no response contains an observation.
    """
    warehouse = Warehouse(spark, out_dir)
    store = warehouse.store("macro_indicators")
    with screen_macro_payloads(
        scan_table(spark, data_dir, "macro_payloads"), warehouse
    ) as decoded:
        observations = require_non_empty(
            latest_observation(decoded), NO_OBSERVATION_MESSAGE
        )
        _append_first_seen(observations, store, "fetch_id")
    return _collapse_by_date(store.read())


def macro_history_backfill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the macro store from full series histories, using each value's latest revision.

    Raises:
        ValueError: If no response contains an observation. The store is left unchanged.
    """
    observations = parse_macro_payload(
        decode_series(scan_table(spark, data_dir, "macro_payloads"))
    )
    store = Warehouse(spark, out_dir).store("macro_indicators")
    require_non_empty(observations, NO_OBSERVATION_MESSAGE)
    latest_revisions = latest_per_key(observations, SERIES_KEY, "fetch_id", "priority")
    return _collapse_by_date(store.replace(_to_sparse_rows(latest_revisions)))


def load_macro(payloads: DataFrame, warehouse: Warehouse) -> Table:
    """Load macro responses in run date order and return the store.

    Unlike ``monthly_macro_ingest``, this does not raise if there are no observations.
    """
    store = warehouse.store("macro_indicators")
    with screen_macro_payloads(payloads, warehouse) as decoded:
        observations = latest_observation(decoded).withColumn(
            "run_date", utc_date("fetched_at")
        )
        _append_first_seen(observations, store, "run_date", "fetch_id")
    return store


def _append_first_seen(observations: DataFrame, store: Table, *order_by: str) -> None:
    """Append the first observation, by ``order_by``, of each series and date not yet stored."""
    first_seen = earliest_per_key(observations, SERIES_KEY, *order_by)
    if store.exists():
        # Rows migrated from plain Parquet have no series name, so infer it from the value columns.
        first_seen = filter_new_rows(
            first_seen, unpivot_macro(store.read()), SERIES_KEY
        )
    store.append_if_absent(_to_sparse_rows(first_seen))
    store.ensure()


def _to_sparse_rows(observations: DataFrame) -> DataFrame:
    series_columns = {
        column: F.expr(f"if(indicator = '{indicator}', value, null)")
        for indicator, column in MACRO_SERIES.items()
    }
    return to_store_rows(observations.withColumns(series_columns))


def _collapse_by_date(sparse_rows: DataFrame) -> DataFrame:
    return sparse_rows.groupBy("date").agg(
        *(F.max(name).alias(name) for name in MACRO_VALUES)
    )
