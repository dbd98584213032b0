"""Decoders for raw price payloads.

A payload is one fetch of a symbol's eight feeds, each a JSON document ``{field: {day: number}}``
that can hold decades of history. Payloads are parsed once, in the task that reads them. The raw
JSON is never shuffled by key, so frequently fetched symbols do not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.dates import feed_day
from tickerloom.functions.json_values import json_number, parse_json_strict
from tickerloom.functions.numbers import is_finite_sql, nan_to_null
from tickerloom.operators.versions import latest_per_key
from tickerloom.schemas import DAY_KEY

# Maps the vendor's field names in each feed to table column names.
FEED_FIELDS = {
    "price": {
        "1. open": "open",
        "2. high": "high",
        "3. low": "low",
        "4. close": "close",
        "5. volume": "volume",
    },
    "rsi": {"RSI": "rsi"},
    "macd": {
        "MACD": "macd",
        "MACD_Signal": "macd_signal",
        "MACD_Hist": "macd_histogram",
    },
    "stoch": {"SlowK": "stochastic_k", "SlowD": "stochastic_d"},
    "atr": {"ATR": "atr"},
    "bbands": {
        "Real Lower Band": "lower_band",
        "Real Middle Band": "middle_band",
        "Real Upper Band": "upper_band",
    },
    "sma": {"SMA": "sma"},
    "ema": {"EMA": "ema"},
}
FEEDS = tuple(FEED_FIELDS)
BAR_FEEDS, INDICATOR_FEEDS = FEEDS[:1], FEEDS[1:]

# Group a payload's (date, slot, value) cells by day: sort them, then split where the date changes.
CELLS_EXPR = f"""
    sort_array(filter(flatten(transform(series, (field, slot) ->
        zip_with(field.days, field.numbers, (date, number) ->
            struct(date, slot, if({is_finite_sql("number")}, number, null) AS value)))),
        cell -> cell.date IS NOT NULL), false)
"""
DAY_BOUNDARIES_EXPR = "filter(sequence(0, size(cells)), n -> NOT get(cells, n).date <=> get(cells, n - 1).date)"
DAYS_EXPR = f"""
    transform(array({CELLS_EXPR}), cells -> transform(array({DAY_BOUNDARIES_EXPR}), edges ->
        transform(slice(edges, 2, size(edges)), (stop, k) ->
            transform(sequence(edges[k], stop - 1), n -> cells[n])))[0])[0]
"""


def decode_feeds(
    payloads: DataFrame, feeds: Sequence[str] = FEEDS, only_day: Column | None = None
) -> DataFrame:
    """Parse the given feeds of each payload, optionally filtering to a single day.

    Adds ``bad_feeds``, the comma-separated feeds that are not a JSON object of objects, and
    ``series``, which holds the ``days`` and ``numbers`` arrays for each known field, in order.
    An unparseable date key yields a null day; a missing field or bad feed yields empty arrays.
    """
    field_exprs, bad_feed_exprs = [], []
    for position, feed in enumerate(feeds):
        field_exprs += [
            f"nvl(documents[{position}]['{field}'], map())"
            for field in FEED_FIELDS[feed]
        ]
        bad_feed_exprs.append(f"nvl2(documents[{position}], null, '{feed}')")

    def to_series(field_map: Column) -> Column:
        days = F.transform(F.map_keys(field_map), feed_day)
        return F.struct(days.alias("days"), F.map_values(field_map).alias("numbers"))

    def filter_to_day(field_map: Column) -> Column:
        return F.map_filter(field_map, lambda key, _: feed_day(key) == only_day)

    field_maps = F.expr(f"array({', '.join(field_exprs)})")
    filtered_maps = (
        field_maps if only_day is None else F.transform(field_maps, filter_to_day)
    )
    return (
        payloads.withColumn("documents", _parse_documents(F.array(*feeds)))
        .withColumn("bad_feeds", F.expr(f"concat_ws(',', {', '.join(bad_feed_exprs)})"))
        .withColumn("series", F.transform(filtered_maps, to_series))
        .drop("documents")
    )


def join_indicators(decoded: DataFrame, feeds: Sequence[str] = FEEDS) -> DataFrame:
    """Inner join each payload's feeds on date, keeping the latest joined row per symbol and day.

    The join happens within each payload, so only the joined rows are shuffled, and only once.
    A bad feed has no dates, so a rejected payload yields no rows.
    """
    in_all_feeds = " AND ".join(
        f"arrays_overlap(slots, array({', '.join(map(str, slots))}))"
        for slots in _feed_slots(feeds)
    )
    value_exprs = (
        f"get(day, int(array_position(slots, {slot})) - 1).value AS {name}"
        for slot, name in enumerate(_feed_columns(feeds))
    )
    # explode_outer stops Catalyst from inferring a non-empty filter that would re-parse the JSON.
    joined = (
        decoded.selectExpr(
            "symbol", "fetch_id", "fetched_at", f"explode_outer({DAYS_EXPR}) AS day"
        )
        .withColumn("slots", F.col("day.slot"))
        .filter(in_all_feeds)
        .selectExpr(
            "symbol", "day[0].date AS date", "fetch_id", "fetched_at", *value_exprs
        )
        .withColumn("volume", F.expr("try_cast(volume AS bigint)"))
    )
    return latest_per_key(joined, DAY_KEY, "fetch_id")


def parse_price_payload(payloads: DataFrame) -> DataFrame:
    """Parse bars from the price feed only, taking each day's whole bar from its latest fetch."""
    return join_indicators(decode_feeds(payloads, BAR_FEEDS), BAR_FEEDS)


def parse_indicator_payload(payloads: DataFrame) -> DataFrame:
    """Return the latest ``value`` per symbol, day and ``indicator``, without joining the feeds."""
    cells = _explode_cells(decode_feeds(payloads, INDICATOR_FEEDS))
    indicator = F.lit(_feed_columns(INDICATOR_FEEDS))[F.col("slot")]
    latest = latest_per_key(cells, (*DAY_KEY, "slot"), "fetch_id")
    return latest.select(*DAY_KEY, indicator.alias("indicator"), "value")


def with_feed_days(decoded: DataFrame) -> DataFrame:
    """Replace ``series`` with ``feed_days``: the distinct days of each of the eight feeds."""
    feed_day_exprs = [
        f"array_compact(array_distinct(flatten(slice(series.days, {slots[0] + 1}, {len(slots)}))))"
        for slots in _feed_slots(FEEDS)
    ]
    return decoded.withColumn(
        "feed_days", F.expr(f"array({', '.join(feed_day_exprs)})")
    ).drop("series")


def count_shared_days(feed_days: Column) -> Column:
    """Count the days in the intersection of all arrays in ``feed_days``."""
    return F.size(F.aggregate(feed_days, feed_days[0], F.array_intersect))


def _parse_documents(json_strings: Column) -> Column:
    """Parse each JSON string as a nested numeric map, or null if it is not an object of objects."""

    def parse_document(json_string: Column) -> Column:
        # Only documents with a non-numeric value need the slower variant fallback.
        fast_path = parse_json_strict(json_string, "map<string, map<string, double>>")
        fallback = F.transform_values(
            parse_json_strict(json_string, "map<string, map<string, variant>>"),
            lambda _, field_map: F.transform_values(
                field_map, lambda _, value: json_number(value)
            ),
        )
        return F.coalesce(fast_path, fallback)

    return F.transform(
        F.transform(json_strings, parse_document),
        lambda document: F.when(
            F.forall(F.map_values(document), F.isnotnull), document
        ),
    )


def _explode_cells(decoded: DataFrame) -> DataFrame:
    """Explode ``series`` into one row per payload, field and day; ``slot`` is the field's index."""
    metadata_cols = ("symbol", "fetch_id", "fetched_at")
    # posexplode_outer stops Catalyst from inferring a non-empty filter that would re-parse the JSON.
    return (
        decoded.selectExpr(*metadata_cols, "posexplode_outer(series) AS (slot, field)")
        .selectExpr(
            "*", "inline(arrays_zip(field.days, field.numbers)) AS (date, value)"
        )
        .drop("field")
        .filter("date IS NOT NULL")
        .withColumn("value", nan_to_null(F.col("value")))
    )


def _feed_columns(feeds: Sequence[str]) -> list[str]:
    return [column for feed in feeds for column in FEED_FIELDS[feed].values()]


def _feed_slots(feeds: Sequence[str]) -> list[list[int]]:
    """Return the indices of each feed's fields in ``series``."""
    columns = _feed_columns(feeds)
    return [
        [columns.index(column) for column in FEED_FIELDS[feed].values()]
        for feed in feeds
    ]
