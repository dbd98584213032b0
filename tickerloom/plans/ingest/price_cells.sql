-- One row per good feed, known field and listed day.
-- uses: price_feeds
WITH known (feed, field, name) AS (
    VALUES ('price', '1. open', 'open'), ('price', '2. high', 'high'), ('price', '3. low', 'low'),
           ('price', '4. close', 'close'), ('price', '5. volume', 'volume'),
           ('rsi', 'RSI', 'rsi'),
           ('macd', 'MACD', 'macd'), ('macd', 'MACD_Signal', 'macd_signal'),
           ('macd', 'MACD_Hist', 'macd_histogram'),
           ('stoch', 'SlowK', 'stochastic_k'), ('stoch', 'SlowD', 'stochastic_d'),
           ('atr', 'ATR', 'atr'),
           ('bbands', 'Real Lower Band', 'lower_band'),
           ('bbands', 'Real Middle Band', 'middle_band'),
           ('bbands', 'Real Upper Band', 'upper_band'),
           ('sma', 'SMA', 'sma'), ('ema', 'EMA', 'ema')
), fields AS (
    SELECT fetch_id, symbol, run_date, feed, name,
           json_extract(document, '$."' || field || '"') AS days
    FROM price_feeds JOIN known USING (feed)
    WHERE good
), cells AS (
    SELECT * EXCLUDE (days), unnest(json_keys(days)) AS key,
           unnest(json_extract(days, '$.*')) AS cell
    FROM fields
)
SELECT fetch_id, symbol, run_date, feed, name,
       CASE WHEN regexp_full_match(key, '\d{1,14}|-\d{1,13}') THEN epoch_ms(key::BIGINT)::DATE
            WHEN regexp_full_match(key, '\d{4}-\d{2}-\d{2}') THEN try_cast(key AS DATE) END AS date,
       CASE WHEN json_type(cell) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN try_cast(cell AS DOUBLE) END AS value
FROM cells
WHERE date IS NOT NULL
