-- One row per distinct price payload and feed. A good feed is a JSON object of objects.
WITH feeds AS (
    SELECT fetch_id, symbol, make_timestamp(epoch_us(fetched_at))::DATE AS run_date,
           unnest(range(8)) AS position,
           unnest(['price', 'rsi', 'macd', 'stoch', 'atr', 'bbands', 'sma', 'ema']) AS feed,
           unnest([price, rsi, macd, stoch, atr, bbands, sma, ema]) AS text
    FROM (SELECT DISTINCT * FROM price_payloads)
), parsed AS (
    SELECT * EXCLUDE (text), if(json_valid(text), text, 'null')::JSON AS document FROM feeds
)
SELECT *,
       json_type(document) = 'OBJECT'
           AND len(list_filter(json_type(document, '$.*'), lambda kind: kind != 'OBJECT')) = 0
           AS good
FROM parsed
