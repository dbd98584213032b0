-- Each symbol's metrics in the four weeks of February 2025.
-- uses: usable_scores
WITH folds AS (
    SELECT DATE '2025-01-31' + 7 * week::INTEGER AS train_end,
           train_end + 1 AS test_start, train_end + 7 AS test_end
    FROM range(4) weeks (week)
), tested AS (
    SELECT * FROM usable_scores JOIN folds ON date BETWEEN test_start AND test_end
), counted AS (
    SELECT symbol, train_end, test_start, test_end, count(*) AS n,
           count(*) FILTER (prob_up >= 0.475e0 AND actual = 1) AS tp,
           count(*) FILTER (prob_up >= 0.475e0 AND actual = -1) AS fp,
           count(*) FILTER (prob_up < 0.475e0 AND actual = 1) AS fn,
           avg(-ln(greatest(if(actual = 1, prob_up, 1 - prob_up), 1e-15))) AS log_loss
    FROM tested
    GROUP BY ALL
), paired AS (
    SELECT symbol, train_end, test_start, test_end,
           avg((sign(up.prob_up - down.prob_up) + 1) / 2) AS roc_auc
    FROM tested up JOIN tested down USING (symbol, train_end, test_start, test_end)
    WHERE up.actual = 1 AND down.actual = -1
    GROUP BY ALL
)
SELECT symbol, train_end, test_start, test_end, n,
       tp / nullif(tp + fp, 0) AS precision, tp / nullif(tp + fn, 0) AS recall,
       (n - fp - fn) / n AS accuracy, 2 * tp / nullif(2 * tp + fp + fn, 0) AS f1_score,
       log_loss, roc_auc
FROM counted LEFT JOIN paired USING (symbol, train_end, test_start, test_end)
