"""Quarantine rejected payloads while valid ones load, parsing each payload only once."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickerloom.schemas import INPUT_SCHEMAS
from tickerloom.session import alongside, cached
from tickerloom.sources.macro_feed import decode_series
from tickerloom.sources.price_feed import FEEDS, decode_feeds
from tickerloom.sources.sentiment_feed import decode_responses
from tickerloom.sources.table import Table
from tickerloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Maps each landing table to (rejection predicate on decoded payloads, rejection reason column).
REJECTION_RULES = {
    "price_payloads": ("bad_feeds != ''", "bad_feeds"),
    "sentiment_payloads": ("status IN ('http_error', 'invalid')", "status"),
    "macro_payloads": ("status != 'ok'", "status"),
}


def get_quarantine_table(warehouse: Warehouse, landing: str) -> Table:
    """Return the table that stores a landing table's raw rejected payloads and the reason."""
    _, reason_col = REJECTION_RULES[landing]
    schema = f"{INPUT_SCHEMAS[landing]}, {reason_col} string"
    return warehouse.table(f"rejected_{landing}", schema, keys=["fetch_id"])


def screened_prices(
    payloads: DataFrame, warehouse: Warehouse, only_day: Column | None = None
) -> AbstractContextManager[DataFrame]:
    """Decode price payloads and quarantine those with a bad feed."""
    return screened(
        decode_feeds(payloads, only_day=only_day), warehouse, "price_payloads", FEEDS
    )


def screened_sentiment(
    payloads: DataFrame, warehouse: Warehouse
) -> AbstractContextManager[DataFrame]:
    """Decode sentiment responses and quarantine HTTP errors and invalid responses."""
    return screened(
        decode_responses(payloads), warehouse, "sentiment_payloads", ["payload"]
    )


def screen_macro_payloads(
    payloads: DataFrame, warehouse: Warehouse
) -> AbstractContextManager[DataFrame]:
    """Decode macro responses and quarantine the empty or invalid ones."""
    return screened(decode_series(payloads), warehouse, "macro_payloads", ["payload"])


@contextmanager
def screened(
    decoded: DataFrame, warehouse: Warehouse, landing: str, texts: Sequence[str]
) -> Iterator[DataFrame]:
    """Idempotently append rejected payloads to their quarantine table, and yield all payloads.

    The decoded rows are cached inside the block. The raw JSON columns named in ``texts`` are
    cached for rejected rows only, and are dropped from the yielded DataFrame.
    """
    is_rejected, _ = REJECTION_RULES[landing]
    pruned = decoded.withColumns(
        {name: F.expr(f"if({is_rejected}, {name}, null)") for name in texts}
    )
    table = get_quarantine_table(warehouse, landing)
    rejected = pruned.filter(is_rejected).select(
        *StructType.fromDDL(table.schema).names
    )
    with cached(pruned):
        rejected_count = rejected.count()

        def quarantine_rejected() -> None:
            if rejected_count:
                log.warning(
                    "%d rows of %s are rejected; see %s",
                    rejected_count,
                    landing,
                    table.path,
                )
                table.append_if_absent(rejected.dropDuplicates(["fetch_id"]))

        with alongside(warehouse.spark, quarantine_rejected):
            yield pruned.drop(*texts)
