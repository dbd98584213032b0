-- The latest sentiment row of each symbol and day, with its score read as a number.
SELECT replace(ticker, '.US', '') AS symbol, date, news_count,
       CASE WHEN regexp_full_match(sentiment_score, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                 AND isfinite(try_cast(sentiment_score AS DOUBLE))
            THEN try_cast(sentiment_score AS DOUBLE) END AS score
FROM news_sentiment
WHERE date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY row_id DESC) = 1
