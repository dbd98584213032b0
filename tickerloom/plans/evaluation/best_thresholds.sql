-- Each symbol's tuned threshold and its rates.
-- uses: tuned_points
SELECT symbol, threshold, recall, fpr, youden_j FROM tuned_points
