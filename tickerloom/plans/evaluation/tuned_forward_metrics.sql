-- Each symbol's metrics after the hold-out, at its tuned threshold.
-- uses: tuned_points, usable_scores
WITH later AS (
    SELECT symbol, threshold, actual, prob_up
    FROM usable_scores JOIN tuned_points USING (symbol)
    WHERE date > DATE '2025-02-28'
), counted AS (
    SELECT symbol, threshold, count(*) AS n,
           count(*) FILTER (prob_up >= threshold AND actual = 1) AS tp,
           count(*) FILTER (prob_up >= threshold AND actual = -1) AS fp,
           count(*) FILTER (prob_up < threshold AND actual = 1) AS fn,
           avg(-ln(greatest(if(actual = 1, prob_up, 1 - prob_up), 1e-15))) AS log_loss
    FROM later
    GROUP BY ALL
), paired AS (
    SELECT symbol, threshold, avg((sign(up.prob_up - down.prob_up) + 1) / 2) AS roc_auc
    FROM later up JOIN later down USING (symbol, threshold)
    WHERE up.actual = 1 AND down.actual = -1
    GROUP BY ALL
)
SELECT symbol, threshold, n,
       tp / nullif(tp + fp, 0) AS precision, tp / nullif(tp + fn, 0) AS recall,
       (n - fp - fn) / n AS accuracy, 2 * tp / nullif(2 * tp + fp + fn, 0) AS f1_score,
       log_loss, roc_auc
FROM counted LEFT JOIN paired USING (symbol, threshold)
