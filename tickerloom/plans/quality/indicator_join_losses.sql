-- Per symbol and feed, the days that it lists and those that it lacks.
-- uses: price_feeds, price_cells
WITH accepted AS (
    SELECT fetch_id, symbol, feed
    FROM price_feeds
    QUALIFY bool_and(good) OVER (PARTITION BY fetch_id)
), days AS (
    SELECT fetch_id, date, list(DISTINCT feed) AS listed_by FROM price_cells GROUP BY ALL
)
SELECT symbol, feed,
       count(*) FILTER (list_contains(listed_by, feed)) AS days_listed,
       count(*) FILTER (NOT list_contains(listed_by, feed)) AS days_missing,
       count(*) FILTER (NOT list_contains(listed_by, feed) AND len(listed_by) = 7)
           AS days_sole_cause
FROM accepted LEFT JOIN days USING (fetch_id)
GROUP BY ALL
