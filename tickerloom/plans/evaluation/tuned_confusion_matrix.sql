-- Each symbol's confusion matrix at its tuned threshold.
-- uses: tuned_points
SELECT symbol, 1 AS actual, threshold, fn AS predicted_down, tp AS predicted_up FROM tuned_points
UNION ALL
SELECT symbol, -1, threshold, tn, fp FROM tuned_points
