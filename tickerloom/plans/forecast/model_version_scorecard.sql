-- The metrics of each model version over its days in force.
-- uses: score_price_history
WITH scored AS (
    SELECT *, price_direction AS actual FROM score_price_history
), counted AS (
    SELECT symbol, version_id, count(*) AS n,
           count(*) FILTER (prob_up >= 0.5 AND actual = 1) AS tp,
           count(*) FILTER (prob_up >= 0.5 AND actual = -1) AS fp,
           count(*) FILTER (prob_up < 0.5 AND actual = 1) AS fn,
           avg(-ln(greatest(if(actual = 1, prob_up, 1 - prob_up), 1e-15))) AS log_loss
    FROM scored
    GROUP BY ALL
), paired AS (
    SELECT symbol, version_id, avg((sign(up.prob_up - down.prob_up) + 1) / 2) AS roc_auc
    FROM scored up JOIN scored down USING (symbol, version_id)
    WHERE up.actual = 1 AND down.actual = -1
    GROUP BY ALL
)
SELECT symbol, version_id, n, tp + fn AS n_up,
       tp / nullif(tp + fp, 0) AS precision, tp / nullif(tp + fn, 0) AS recall,
       (n - fp - fn) / n AS accuracy, 2 * tp / nullif(2 * tp + fp + fn, 0) AS f1_score,
       log_loss, roc_auc
FROM counted LEFT JOIN paired USING (symbol, version_id)
