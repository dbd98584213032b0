-- The sentiment store after every daily run: the records of each fetch's own day.
-- uses: sentiment_records
SELECT ticker, date, news_count, sentiment_score
FROM sentiment_records
WHERE date = run_date
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY fetch_id DESC, position DESC) = 1
