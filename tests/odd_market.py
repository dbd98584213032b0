"""Generate a small synthetic market dataset with edge cases and deliberately malformed rows."""

import json
import math
import random
from collections.abc import Iterator
from datetime import date, timedelta
from pathlib import Path
from typing import Any

from tests.builders import at, day, append_input_rows, price_payload, weekdays
from tickerloom.schemas import INDICATORS, MACRO_SERIES, MACRO_VALUES, MODEL_INPUTS
from tickerloom.sources.price_feed import FEEDS

Rows = Iterator[dict[str, Any]]

# Includes symbols that need escaping in paths, look numeric or differ only in case.
HISTORY_DAYS_BY_SYMBOL = {
    "HOT": 130,
    "hot": 70,
    "A.B": 130,
    "007": 60,
    "É /=%:": 55,
    "": 9,
    "FLAT": 130,
    "ONE": 1,
}
DAYS = weekdays("2024-09-30", 130)
NULL_OR_NON_FINITE = (None, math.nan, math.inf, -math.inf)

MALFORMED_JSON = (
    None,
    "",
    "  ",
    "null",
    "3",
    '"text"',
    "<html></html>",
    '{"Notice": "Try later"}',
    '{"a": null}',
    '{"a": {"2025-03-31": 1',
    '{"a": {}} and more',
    '{"a": {}}}',
    "{'a': {}}",
    '{},"Note":"limit"',
    '{},"closed":true} junk',
)
SCORE_TEXTS = (
    "0.5",
    " -0.25 ",
    "1e-2",
    "+.5",
    "1.",
    "",
    None,
    "None",
    "nan",
    "inf",
    "1e999",
    "0,4",
    "1d",
    "0x1p-1",
)


def write_edge_case_market_data(folder: Path) -> str:
    """Write all ten input tables in random row order, two files each, with some duplicate rows."""
    generators_by_table = {
        "price_payloads": _generate_price_payloads,
        "sentiment_payloads": _generate_sentiment_payloads,
        "macro_payloads": _generate_macro_payloads,
        "daily_prices": _generate_prices,
        "price_bars": _generate_prices,
        "news_sentiment": _generate_sentiment,
        "macro_indicators": _generate_macro,
        "direction_scores": _generate_scores,
        "direction_models": _generate_models,
        "watch_lists": _generate_watch_lists,
    }
    for table_name, generate_rows in generators_by_table.items():
        chance = random.Random(table_name)
        rows = list(generate_rows(chance))
        for row, row_id in zip(
            rows, chance.sample(range(-50, 10**6), len(rows)), strict=True
        ):
            row.update(
                dict.fromkeys(("row_id", "fetch_id", "score_id", "version_id"), row_id)
            )
        if table_name != "direction_models":
            rows += chance.sample(rows, len(rows) // 8)
        chance.shuffle(rows)
        append_input_rows(folder, table_name, rows[::2])
        append_input_rows(folder, table_name, rows[1::2])
    return str(folder)


def _maybe_replace(
    chance: random.Random,
    value: Any,
    replacements: tuple = NULL_OR_NON_FINITE,
    rate: float = 0.04,
) -> Any:
    return chance.choice(replacements) if chance.random() < rate else value


def _generate_prices(chance: random.Random) -> Rows:
    for symbol, history_days in HISTORY_DAYS_BY_SYMBOL.items():
        close = 20.0
        for trade_date in (
            DAYS[-history_days:] if history_days > 9 else DAYS[:history_days]
        ):
            if history_days > 9 and chance.random() < 0.05:
                continue
            for _ in range(4 if symbol == "HOT" else chance.choice((1, 1, 1, 2))):
                close = (
                    20.1
                    if symbol == "FLAT"
                    else max(0.0, close + chance.randint(-8, 8) / 8)
                )
                half_range = (
                    0 if symbol == "FLAT" else chance.choice((0, 0.5, 1, -0.25))
                )
                values = {
                    "open": close,
                    "high": close + half_range,
                    "low": close - half_range,
                    "close": close,
                }
                values |= {name: close + chance.randint(-2, 2) for name in INDICATORS}
                values |= {
                    name: chance.choice((-1.0, -0.0, 0.0, 2.0))
                    for name in INDICATORS[1:4]
                }
                for name in ("rsi", "stochastic_k", "stochastic_d"):
                    values[name] = chance.choice(
                        (10.0, 20.0, 30.0, 50.0, 70.0, 80.0, 90.0)
                    )
                edge_case_values = (
                    NULL_OR_NON_FINITE
                    if symbol == "FLAT"
                    else (*NULL_OR_NON_FINITE, 0.0)
                )
                yield {
                    "symbol": symbol,
                    "date": trade_date,
                    "volume": _maybe_replace(
                        chance, chance.randint(0, 2**33), (None, -1, 0)
                    ),
                    "loaded_at": at(f"{trade_date}T00:00")
                    + timedelta(_maybe_replace(chance, 1, (40, 170), 0.01)),
                    **{
                        name: _maybe_replace(chance, value, edge_case_values)
                        for name, value in values.items()
                    },
                }


def _random_ticker(chance: random.Random) -> str:
    symbol = chance.choice([*HISTORY_DAYS_BY_SYMBOL, "UNLISTED"])
    return symbol + _maybe_replace(chance, ".US", ("", ".US.US", "xUS", ".US "), 0.3)


def _generate_sentiment(chance: random.Random) -> Rows:
    for _ in range(900):
        news_date = DAYS[-1] + timedelta(2 - int(chance.expovariate(1 / 40)))
        yield {
            "ticker": _random_ticker(chance),
            "date": _maybe_replace(chance, news_date, (None,)),
            "news_count": chance.choice((None, -1, 0, 1, 2, 7)),
            "sentiment_score": chance.choice(SCORE_TEXTS),
            "loaded_at": at("2025-03-29T12:00"),
        }


def _generate_macro(chance: random.Random) -> Rows:
    for month in ("2024-10-01", "2024-11-01", "2025-01-01", "2025-02-03") * 3:
        values = {
            name: _maybe_replace(chance, chance.randint(1, 99) / 4, rate=0.5)
            for name in MACRO_VALUES
        }
        yield {"date": day(month), "loaded_at": at("2025-03-01T00:00"), **values}


def _generate_scores(chance: random.Random) -> Rows:
    for _ in range(1200):
        symbol = chance.choice([*HISTORY_DAYS_BY_SYMBOL, "HOT", "HOT", "HOT"])
        clustered_probs = (
            0.0,
            -0.0,
            1.0,
            0.5,
            0.475,
            1e-300,
            1 - 1e-16,
            0.5 + chance.random() / 1e9,
        )
        prob_up = (
            0.5
            if symbol == "FLAT"
            else _maybe_replace(chance, chance.random(), clustered_probs, 0.5)
        )
        prob_up = _maybe_replace(chance, prob_up, (*NULL_OR_NON_FINITE, -0.1, 1.1))
        probs = [
            {"label": -1, "prob": 0.3},
            {"label": 1, "prob": prob_up},
            {"label": 1, "prob": 0.9},
        ]
        scored_at = at("2025-02-02T23:59:59") + timedelta(
            7 * chance.randint(0, 8), chance.choice((0, 0, 1))
        )
        yield {
            "symbol": symbol,
            "date": day("2025-01-27") + timedelta(chance.randint(0, 45)),
            "actual": _maybe_replace(
                chance, 1 if symbol == "ONE" else chance.choice((1, -1)), (None, 0)
            ),
            "probs": _maybe_replace(
                chance, probs, (None, [], probs[:1], [None, *probs])
            ),
            "scored_at": scored_at,
        }


def _generate_models(chance: random.Random) -> Rows:
    def make_term(feature: str | None) -> dict[str, Any] | None:
        scale = (
            2.0**33
            if feature == "volume"
            else 1.0 if feature == "sentiment_score" else 30.0
        )
        params = {"mean": chance.random(), "scale": scale, "weight": chance.gauss(0, 1)}
        corrupted_params = {
            name: _maybe_replace(chance, value, (*NULL_OR_NON_FINITE, 0.0, -2.0))
            for name, value in params.items()
        }
        return _maybe_replace(chance, {"feature": feature, **corrupted_params}, (None,))

    features = [*MODEL_INPUTS, "price_direction", "CLOSE", None]
    for symbol in [*list(HISTORY_DAYS_BY_SYMBOL)[:-1], "HOT", "HOT", "UNLISTED"] * 3:
        yield {
            "symbol": symbol,
            "intercept": _maybe_replace(
                chance, chance.gauss(0, 1), (math.nan, math.inf), 0.2
            ),
            "terms": [
                make_term(name)
                for name in chance.choices(features, k=chance.choice((0, 20, 40)))
            ],
            "trained_at": at(
                f"{chance.choice(DAYS[-60::6])}T{chance.choice(('00:00', '23:59'))}"
            ),
        }


def _generate_watch_lists(chance: random.Random) -> Rows:
    for list_id in range(8):
        for symbol in [
            "HOT",
            *chance.sample([*HISTORY_DAYS_BY_SYMBOL, None, " HOT", "UNLISTED"], 4),
        ]:
            yield {"list_id": list_id, "symbol": symbol}


def _generate_price_payloads(chance: random.Random) -> Rows:
    def make_series(end_date: date) -> dict[str, Any]:
        series: dict[str, Any] = {"latest": 1, "2025-02-30": 1, "2025-4-1": 1}
        for trade_date in (
            end_date - timedelta(days_back)
            for days_back in range(8)
            if chance.random() < 0.95
        ):
            epoch_millis = int(
                at(f"{trade_date}T00:00").timestamp()
            ) * 1000 + chance.choice((0, 86_399_999))
            value = _maybe_replace(
                chance,
                chance.randint(-40, 400) / 8,
                (None, "12.5", True, [1], 7, 1e30),
                0.2,
            )
            series[chance.choice((str(trade_date), str(epoch_millis)))] = value
        return series

    edge_case_payloads = [
        *MALFORMED_JSON,
        "[]",
        '[{"RSI": {}}]',
        '{"RSI": []}',
        " {} ",
        '{"Spare": {"2025-03-30": 1}}',
    ]
    feed_overrides = [
        {chance.choice(FEEDS): payload} for payload in edge_case_payloads
    ] + [{"rsi": "", "ema": "3"}]
    for override in feed_overrides + [{}] * 30:
        fetch_date = day("2025-03-30") + timedelta(chance.randint(0, 3))
        fetched_at = f"{fetch_date}T{chance.choice(('00:00', '23:59:59'))}"
        payloads_by_feed = {
            feed: price_payload(0, "", fetched_at, make_series(fetch_date))[feed]
            for feed in FEEDS
        }
        yield price_payload(
            0,
            chance.choice([*HISTORY_DAYS_BY_SYMBOL, "NEW"]),
            fetched_at,
            {},
            **payloads_by_feed | override,
        )


def _generate_sentiment_payloads(chance: random.Random) -> Rows:
    def make_record(fetch_date: date) -> str:
        news_date = fetch_date - timedelta(chance.choice((0, 0, 2, 3, 4)))
        fields = {
            "date": _maybe_replace(
                chance,
                f'"{news_date}"',
                ("null", '"2025-13-01"', "20250330", f'" {news_date}"'),
                0.2,
            ),
            "count": chance.choice(
                ("1", "2", "7", "-1", "3.0", '"3"', "null", "true", "1e2")
            ),
            "normalized": chance.choice(
                ("0.5", "0.50", "-0", "4e-05", '"n/a"', "null", "[1]", "false")
            ),
            "note": json.dumps('said "normalized": 1, twice'),
        }
        included_fields = [
            f'"{name}" :\n{text}'
            for name, text in fields.items()
            if chance.random() < 0.9
        ]
        return f"{{{', '.join(included_fields)}}}"

    def make_payload(fetch_date: date) -> str:
        tickers = sorted({_random_ticker(chance) for _ in range(6)})
        record_lists = (
            ", ".join(make_record(fetch_date) for _ in range(chance.randint(0, 4)))
            for _ in tickers
        )
        pairs = (
            f"{json.dumps(ticker)}: [{records}]"
            for ticker, records in zip(tickers, record_lists, strict=True)
        )
        return f"{{{', '.join(pairs)}}}"

    edge_case_payloads = (
        *MALFORMED_JSON,
        "[]",
        " [1, {}] ",
        "[1,",
        "{}",
        '{"A": []}',
        '{"A": [null]}',
        '{"A": [{}, 1]}',
    )
    for index in range(len(edge_case_payloads) + 40):
        fetch_date = day("2025-03-30") + timedelta(chance.randint(0, 2))
        yield {
            "http_status": (
                chance.choice((200, 200, 200, 399, 400))
                if index >= len(edge_case_payloads)
                else 200
            ),
            "payload": (
                edge_case_payloads[index]
                if index < len(edge_case_payloads)
                else make_payload(fetch_date)
            ),
            "fetched_at": at(f"{fetch_date}T{chance.choice(('00:00', '23:59:59'))}"),
        }


def _generate_macro_payloads(chance: random.Random) -> Rows:
    def make_entry(month: int) -> Any:
        value = _maybe_replace(
            chance, str(chance.randint(1, 99) / 4), (".", None, "nan", 2.5, " 3 "), 0.4
        )
        month_start = f"2024-{chance.randint(max(1, month - 2), month):02}-01"
        malformed_entries = (
            None,
            3,
            {"date": month_start},
            {"date": "pending", "value": "1"},
        )
        return _maybe_replace(
            chance, {"date": month_start, "value": value}, malformed_entries, 0.2
        )

    edge_case_payloads = (
        *MALFORMED_JSON,
        "[]",
        '{"data": []}',
        '{"data": {"date": "2024-01-01"}}',
        '[{"data": []}]',
    )
    for index in range(len(edge_case_payloads) + 40):
        month = chance.randint(9, 12)
        payload = json.dumps(
            {"name": "Series", "data": [make_entry(month) for _ in range(5)]}
        )
        yield {
            "indicator": chance.choice([*MACRO_SERIES, *MACRO_SERIES, "cpi"]),
            "payload": (
                edge_case_payloads[index]
                if index < len(edge_case_payloads)
                else payload
            ),
            "fetched_at": at(
                f"2024-{month:02}-{chance.choice(('01', '01', '02'))}T00:30"
            ),
        }
