-- Accuracy after the hold-out at the tuned and the default threshold.
-- uses: tuned_points, usable_scores
SELECT symbol, threshold, count(*) AS n,
       count(*) FILTER ((prob_up >= threshold) = (actual = 1)) / n AS accuracy_tuned,
       count(*) FILTER ((prob_up >= 0.5) = (actual = 1)) / n AS accuracy_default
FROM usable_scores JOIN tuned_points USING (symbol)
WHERE date > DATE '2025-02-28'
GROUP BY symbol, threshold
