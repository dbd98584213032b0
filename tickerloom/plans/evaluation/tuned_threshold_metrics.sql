-- Each symbol's metrics at its tuned threshold.
-- uses: tuned_points, holdout_metrics
SELECT symbol, threshold, n, tp / nullif(tp + fp, 0) AS precision, tuned_points.recall,
       (tp + tn) / n AS accuracy, 2 * tp / (2 * tp + fp + fn) AS f1_score, log_loss, roc_auc
FROM tuned_points JOIN holdout_metrics USING (symbol)
