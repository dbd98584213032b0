-- Each symbol's reliability table, from nine explicit cuts of its sorted scores.
-- uses: holdout_scores
WITH sorted AS (
    SELECT symbol, list(prob_up ORDER BY prob_up) AS scores FROM holdout_scores GROUP BY symbol
), edges AS (
    SELECT symbol, [scores[k * (len(scores) - 1) // 10 + 1] FOR k IN range(1, 10)] AS cuts
    FROM sorted
), binned AS (
    SELECT *, len([cut FOR cut IN cuts IF cut < prob_up])::INTEGER AS bin
    FROM holdout_scores JOIN edges USING (symbol)
)
SELECT symbol, bin, count(*) AS n, avg(prob_up) AS avg_pred,
       count(*) FILTER (actual = 1) / n AS frac_pos
FROM binned
GROUP BY symbol, bin
