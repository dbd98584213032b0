"""Decoders for raw macro responses, ``{"data": [{date, value}]}``, one monthly series each."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.dates import try_parse_date
from tickerloom.functions.json_values import parse_json_strict
from tickerloom.functions.numbers import safe_number
from tickerloom.schemas import MACRO_SERIES

STATUS_EXPR = "nvl2(entries, if(size(entries) > 0, 'ok', 'empty'), 'invalid')"


def decode_series(payloads: DataFrame) -> DataFrame:
    """Decode the responses for known series, adding their dated ``entries`` and a ``status``.

    The status is ``invalid`` if there is no data array, ``empty`` if no entry has a valid date,
    and ``ok`` otherwise.
    """
    entries = F.transform(
        _parse_data_list(payloads.payload),
        lambda entry, position: F.struct(
            try_parse_date(entry["date"]).alias("date"),
            F.negative(position).alias("priority"),
            entry["value"].alias("value"),
        ),
    )
    return (
        payloads.filter(payloads.indicator.isin(*MACRO_SERIES))
        .withColumn(
            "entries", F.filter(entries, lambda entry: F.isnotnull(entry["date"]))
        )
        .withColumn("status", F.expr(STATUS_EXPR))
    )


def parse_macro_payload(decoded: DataFrame) -> DataFrame:
    """Explode the decoded responses into one row per entry.

    ``value`` is null unless it is a finite decimal number. Entries earlier in the array have a
    higher ``priority``.
    """
    return _explode_entries(decoded, "entries")


def latest_observation(decoded: DataFrame) -> DataFrame:
    """Return the entry with the latest date in each response, even if its value is unparseable."""
    return _explode_entries(decoded, "array(array_max(entries))")


def _parse_data_list(payload: Column) -> Column:
    """Parse a response's data array into date and value strings; non-object entries become null."""
    fast_path = parse_json_strict(
        payload, "struct<data: array<struct<date: string, value: string>>>"
    )["data"]
    # Only arrays with a non-object entry need the slower variant fallback.
    fallback = F.transform(
        parse_json_strict(payload, "struct<data: array<variant>>")["data"],
        lambda entry: entry.try_cast("struct<date: string, value: string>"),
    )
    return F.coalesce(fast_path, fallback)


def _explode_entries(decoded: DataFrame, entries_expr: str) -> DataFrame:
    # inline_outer stops Catalyst from inferring a non-empty filter that would re-parse the JSON.
    exploded = decoded.selectExpr(
        "indicator", "fetch_id", "fetched_at", f"inline_outer({entries_expr})"
    )
    return exploded.filter("date IS NOT NULL").withColumn(
        "value", safe_number(exploded.value)
    )
