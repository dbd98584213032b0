-- The sentiment store with fetched records merged in.
-- uses: fetched_sentiment
WITH stored AS (
    SELECT ticker, date, news_count, sentiment_score
    FROM news_sentiment
    WHERE date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY row_id DESC) = 1
), differing AS (
    SELECT * EXCLUDE (fetch_id) FROM fetched_sentiment EXCEPT SELECT * FROM stored
)
SELECT *, 'inserted' AS action FROM differing ANTI JOIN stored USING (ticker, date)
UNION ALL
SELECT *, 'updated' FROM differing SEMI JOIN stored USING (ticker, date)
UNION ALL
SELECT *, 'unchanged' FROM stored ANTI JOIN differing USING (ticker, date)
