"""Test payload decoding. All payloads are synthetic, and some are deliberately malformed."""

import json

from tests.builders import at, day, create_df, price_payload
from tests.compare import rows
from tickerloom.schemas import INPUT_SCHEMAS
from tickerloom.sources import macro_feed, price_feed, sentiment_feed

FETCHED_AT = "2025-01-04T08:00"
JAN_2 = day("2025-01-02")
JAN_3 = day("2025-01-03")


def price_payloads(spark, *payloads):
    return create_df(spark, INPUT_SCHEMAS["price_payloads"], payloads)


def decode_sentiment_responses(spark, *bodies, status=200):
    payload_rows = [
        (fetch_id, status, body, at(FETCHED_AT)) for fetch_id, body in enumerate(bodies)
    ]
    return sentiment_feed.decode_responses(
        create_df(spark, INPUT_SCHEMAS["sentiment_payloads"], payload_rows)
    )


def test_join_drops_dates_missing_from_one_feed(spark):
    values_by_date = {"2025-01-02": 1.5, "1735862400000": 2.5}
    payload = price_payload(
        1, "A", FETCHED_AT, values_by_date, atr='{"ATR": {"2025-01-03": null}}'
    )
    joined = price_feed.join_indicators(
        price_feed.decode_feeds(price_payloads(spark, payload))
    )
    assert rows(joined.select("date", "close", "volume", "atr")) == [
        (JAN_3, 2.5, 2, None)
    ]


def test_all_bar_fields_come_from_latest_fetch(spark):
    payloads = price_payloads(
        spark,
        price_payload(
            2,
            "A",
            FETCHED_AT,
            {},
            price='{"4. close": {"2025-01-02": 9}}',
            rsi="broken",
        ),
        price_payload(1, "A", FETCHED_AT, {"2025-01-02": 1, "2025-01-03": "2"}),
    )
    bars = price_feed.parse_price_payload(payloads).select(
        "date", "open", "close", "fetch_id"
    )
    assert rows(bars) == [(JAN_2, None, 9.0, 2), (JAN_3, None, None, 1)]


def test_invalid_feeds_are_listed_in_order(spark):
    payload = price_payload(
        1, "A", FETCHED_AT, {}, ema='{"EMA": null}', price=None, macd="{}", atr="[]"
    )
    decoded = price_feed.decode_feeds(price_payloads(spark, payload))
    assert decoded.first().bad_feeds == "price,atr,ema"


def test_long_history_is_fully_decoded(spark):
    history = {str(86_400_000 * epoch_day): epoch_day for epoch_day in range(12_000)}
    payloads = price_payloads(spark, price_payload(1, "A", FETCHED_AT, history))
    joined = price_feed.join_indicators(price_feed.decode_feeds(payloads))
    assert joined.filter("ema = unix_date(date) AND volume = ema").count() == 12_000


def test_sentiment_parsing_preserves_score_text_and_distinguishes_missing_from_null(
    spark,
):
    fields = [
        '"count": 4, "normalized": 0.50',
        '"count": 3.0, "normalized": 4e-05',
        '"desk": 1',
    ]
    fields += ['"count": null, "normalized": null', '"count": "3", "normalized": true']
    records = [
        f'{{"date": "2025-01-0{index + 1}", {text}}}'
        for index, text in enumerate(fields)
    ]
    parsed = sentiment_feed.parse_sentiment_payload(
        decode_sentiment_responses(spark, f'{{"A.US": [{",".join(records)}]}}')
    )
    assert [
        row[1:] for row in rows(parsed.select("date", "news_count", "sentiment_score"))
    ] == [
        (4, "0.50"),
        (None, "4e-05"),
        (0, ""),
        (None, None),
        (None, None),
    ]


def test_deduplication_keeps_last_record_of_latest_response(spark):
    def build_body(*counts):
        return json.dumps(
            {"A.US": [{"date": "2025-01-02", "count": count} for count in counts]}
        )

    records = sentiment_feed.parse_sentiment_payload(
        decode_sentiment_responses(spark, build_body(1, 2, 3), build_body(5, 4))
    )
    assert [
        row.news_count for row in sentiment_feed.deduplicate_records(records).collect()
    ] == [4]


def test_sentiment_response_statuses(spark):
    statuses = {
        '{"A": [{}]}': "ok",
        "[]": "empty",
        '[{"date": "2025-01-02"}]': "empty",
        '{"A": []}': "empty",
        "3": "invalid",
        "[1,": "invalid",
        '{"A": [{}], "B": null}': "invalid",
        '{"A": [{}, null]}': "invalid",
    }
    assert (
        dict(
            rows(
                decode_sentiment_responses(spark, *statuses).select("payload", "status")
            )
        )
        == statuses
    )
    http_error_df = decode_sentiment_responses(
        spark, '{"A": [{"date": "2025-01-02"}]}', status=503
    )
    assert http_error_df.select("status").first()[0] == "http_error"
    assert sentiment_feed.parse_sentiment_payload(http_error_df).isEmpty()


def test_latest_macro_observation_is_selected_even_if_value_is_null(spark):
    entries = [
        ("2025-01-01", "300.5"),
        ("2025-02-01", "."),
        ("2025-02-01", "7"),
        ("bad", "1"),
    ]
    body = json.dumps(
        {"data": [{"date": date_text, "value": value} for date_text, value in entries]}
    )
    payload_rows = [
        (1, "CPI", body, at(FETCHED_AT)),
        (2, "OTHER", body, at(FETCHED_AT)),
        (3, "CPI", "{}", at(FETCHED_AT)),
    ]
    decoded = macro_feed.decode_series(
        create_df(spark, INPUT_SCHEMAS["macro_payloads"], payload_rows)
    )
    assert rows(decoded.select("fetch_id", "status")) == [(1, "ok"), (3, "invalid")]
    latest = macro_feed.latest_observation(decoded).select("fetch_id", "date", "value")
    assert rows(latest) == [(1, day("2025-02-01"), None)]


JSON_SUFFIXES = (
    "",
    " \n",
    ',"Note":"limit"',
    ',"more":{}',
    ',"more":null',
    ',"closed":true} junk',
    '},"body":{"again":{}',
    "}}",
    ",{}",
)


def is_valid_json(text):
    try:
        json.loads(text)
    except ValueError:
        return False
    return True


def test_all_feeds_reject_json_with_trailing_text(spark):
    valid_ids = [
        fetch_id
        for fetch_id, suffix in enumerate(JSON_SUFFIXES)
        if is_valid_json("{}" + suffix)
    ]
    assert valid_ids == [0, 1]

    rsi_body = '{"RSI": {"2025-01-02": 5}}'
    payload_rows = (
        price_payload(
            fetch_id,
            f"S{fetch_id}",
            FETCHED_AT,
            {"2025-01-02": 1},
            rsi=rsi_body + suffix,
        )
        for fetch_id, suffix in enumerate(JSON_SUFFIXES)
    )
    prices = price_feed.decode_feeds(price_payloads(spark, *payload_rows))
    news = decode_sentiment_responses(
        spark,
        *('{"A.US": [{"date": "2025-01-02"}]}' + suffix for suffix in JSON_SUFFIXES),
    )
    macro_body = '{"data": [{"date": "2025-01-01", "value": "1"}]}'
    payload_rows = [
        (fetch_id, "CPI", macro_body + suffix, at(FETCHED_AT))
        for fetch_id, suffix in enumerate(JSON_SUFFIXES)
    ]
    macro = macro_feed.decode_series(
        create_df(spark, INPUT_SCHEMAS["macro_payloads"], payload_rows)
    )
    for valid_df in (
        prices.filter("bad_feeds != 'rsi'"),
        price_feed.join_indicators(prices),
        news.filter("status != 'invalid'"),
        sentiment_feed.parse_sentiment_payload(news),
        macro.filter("status != 'invalid'"),
        macro_feed.parse_macro_payload(macro),
    ):
        assert (
            sorted(row.fetch_id for row in valid_df.select("fetch_id").collect())
            == valid_ids
        )
