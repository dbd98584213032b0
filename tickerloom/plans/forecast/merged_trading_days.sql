-- Prices and same-day sentiment after all landed payloads are merged. Among the spellings of a
-- ticker, a fetched record beats a stored row.
-- uses: price_corrections_upsert, fetched_sentiment
WITH candidates AS (
    SELECT ticker, date, news_count, sentiment_score AS text, true AS fetched, fetch_id AS id
    FROM fetched_sentiment
    UNION ALL
    SELECT ticker, date, news_count, sentiment_score, false, row_id FROM news_sentiment
), news AS (
    SELECT replace(ticker, '.US', '') AS symbol, date, news_count, text
    FROM candidates
    QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY (fetched, id, ticker) DESC) = 1
)
SELECT prices.* EXCLUDE (action),
       CASE WHEN regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                 AND isfinite(try_cast(text AS DOUBLE))
            THEN try_cast(text AS DOUBLE) END AS sentiment_score,
       news_count
FROM price_corrections_upsert prices LEFT JOIN news USING (symbol, date)
