-- Each symbol's hold-out metrics; the area is taken over every up/down pair.
-- uses: holdout_scores
WITH counted AS (
    SELECT symbol, count(*) AS n,
           count(*) FILTER (prob_up >= 0.5 AND actual = 1) AS tp,
           count(*) FILTER (prob_up >= 0.5 AND actual = -1) AS fp,
           count(*) FILTER (prob_up < 0.5 AND actual = 1) AS fn,
           avg(-ln(greatest(if(actual = 1, prob_up, 1 - prob_up), 1e-15))) AS log_loss
    FROM holdout_scores
    GROUP BY ALL
), paired AS (
    SELECT symbol, avg((sign(up.prob_up - down.prob_up) + 1) / 2) AS roc_auc
    FROM holdout_scores up JOIN holdout_scores down USING (symbol)
    WHERE up.actual = 1 AND down.actual = -1
    GROUP BY ALL
)
SELECT symbol, n,
       tp / nullif(tp + fp, 0) AS precision, tp / nullif(tp + fn, 0) AS recall,
       (n - fp - fn) / n AS accuracy, 2 * tp / nullif(2 * tp + fp + fn, 0) AS f1_score,
       log_loss, roc_auc
FROM counted LEFT JOIN paired USING (symbol)
