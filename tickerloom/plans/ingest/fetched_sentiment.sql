-- The latest fetched record of each ticker and day.
-- uses: sentiment_records
SELECT ticker, date, news_count, sentiment_score, fetch_id
FROM sentiment_records
WHERE date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY fetch_id DESC, position DESC) = 1
