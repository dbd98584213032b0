-- The ledger after all daily runs.
-- uses: daily_price_ingest, daily_sentiment_ingest, latest_observations
WITH landed AS (
    SELECT 'prices' AS feed, fetch_id, fetched_at FROM price_payloads
    UNION SELECT 'sentiment', fetch_id, fetched_at FROM sentiment_payloads
    UNION SELECT 'macro', fetch_id, fetched_at FROM macro_payloads
), loads AS (
    SELECT feed, make_timestamp(epoch_us(fetched_at))::DATE AS run_date, count(*) AS payloads
    FROM landed
    WHERE feed != 'macro' OR day(run_date) = 1
    GROUP BY ALL
), added AS (
    SELECT 'prices' AS feed, date + 1 AS run_date FROM daily_price_ingest
    UNION ALL
    SELECT 'sentiment', date FROM daily_sentiment_ingest
    UNION ALL
    SELECT 'macro', min(run_date)
    FROM latest_observations
    WHERE day(run_date) = 1
    GROUP BY indicator, date
)
SELECT loads.*, count(added.feed) AS rows_added
FROM loads LEFT JOIN added USING (feed, run_date)
GROUP BY ALL
