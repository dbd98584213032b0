"""Helpers for building small test inputs. All symbols, prices and payloads are synthetic."""

import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickerloom.schemas import INPUT_SCHEMAS
from tickerloom.sources import files
from tickerloom.sources.price_feed import FEED_FIELDS

day = date.fromisoformat


def at(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC timestamp."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def weekdays(start_date: str, count: int) -> list[date]:
    """Return the first ``count`` weekdays (Monday to Friday) on or after ``start_date``."""
    days = (day(start_date) + timedelta(offset) for offset in range(2 * count + 2))
    return [candidate for candidate in days if candidate.weekday() < 5][:count]


def arrow(schema: str, rows: Iterable[Sequence | Mapping]) -> pa.Table:
    """Build an Arrow table from a DDL schema and tuple or dict rows. Dicts may omit columns."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    return spark.createDataFrame(arrow(schema, rows))


def append_input_rows(
    data_dir: Path, table_name: str, rows: Iterable[Sequence | Mapping] | pa.Table
) -> str:
    """Append rows to an input table as a new Parquet part file and return the data directory."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = (
        rows if isinstance(rows, pa.Table) else arrow(INPUT_SCHEMAS[table_name], rows)
    )
    pq.write_table(
        table, table_dir / f"part-{len(list(table_dir.iterdir())):03}.parquet"
    )
    return str(data_dir)


def price_payload(
    fetch_id: int,
    symbol: str,
    fetched_at: str,
    values: Mapping[str, Any],
    **feed_overrides: str | None,
) -> dict[str, Any]:
    """Build a payload with the per-day ``values`` in every field.

    ``feed_overrides`` replaces individual feeds with raw text.
    """
    default_feeds = {
        feed: json.dumps(dict.fromkeys(fields, values))
        for feed, fields in FEED_FIELDS.items()
    }
    return {
        "fetch_id": fetch_id,
        "symbol": symbol,
        "fetched_at": at(fetched_at),
        **default_feeds,
        **feed_overrides,
    }


@contextmanager
def stopped_while_writing(table: str, after: int = 0) -> Iterator[None]:
    """Fail a write to ``table`` after its data is written but before it is committed.

    The first ``after`` writes to that table succeed. The block must raise the injected error.
    """
    original_publish, writes = files.publish, []

    def failing_publish(spark: SparkSession, staged: str, name: str) -> None:
        if f"/{table}/" in name:
            writes.append(name)
            if len(writes) > after:
                raise OSError("stopped for the test")
        original_publish(spark, staged, name)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(files, "publish", failing_publish)
        with pytest.raises(Exception, match="stopped for the test"):
            yield
