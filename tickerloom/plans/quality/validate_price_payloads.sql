-- The status of each price payload.
-- uses: price_feeds, complete_days
WITH faults AS (
    SELECT fetch_id, symbol,
           coalesce(string_agg(feed, ',' ORDER BY position) FILTER (NOT good), '') AS bad_feeds
    FROM price_feeds
    GROUP BY ALL
), counted AS (
    SELECT fetch_id, count(*) AS days FROM complete_days GROUP BY ALL
)
SELECT fetch_id, symbol,
       CASE WHEN bad_feeds != '' THEN 'invalid' WHEN days IS NULL THEN 'empty'
           ELSE 'ok' END AS status,
       bad_feeds, coalesce(days, 0) AS complete_days
FROM faults LEFT JOIN counted USING (fetch_id)
