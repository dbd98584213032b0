-- Each symbol's vote over its last seven scored days.
-- uses: logged_probabilities
WITH days AS (
    SELECT symbol, date, if(arg_max(prob_up, score_id) >= 0.5, 1, -1) AS vote
    FROM logged_probabilities
    GROUP BY symbol, date
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY date DESC) <= 7
)
SELECT symbol, max(date) AS last_date, count(*) AS votes, sum(vote)::BIGINT AS vote_sum,
       if(vote_sum > 0, 1, -1) AS predicted_weekly_direction,
       if(vote_sum > 0, 'up', 'down') AS direction_label
FROM days
GROUP BY symbol
