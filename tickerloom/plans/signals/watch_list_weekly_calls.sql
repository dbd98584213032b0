-- The call of 2025-03-30 for each watch list entry.
-- uses: combine_weekly_calls, latest_week_scores
WITH tallies AS (
    SELECT symbol, max(date) AS last_date, count(*) AS votes,
           sum(predicted_price_direction)::BIGINT AS vote_sum
    FROM latest_week_scores
    GROUP BY symbol
)
SELECT DISTINCT *
FROM watch_lists JOIN combine_weekly_calls USING (symbol) JOIN tallies USING (symbol)
