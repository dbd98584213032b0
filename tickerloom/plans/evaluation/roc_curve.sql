-- Each symbol's hold-out ROC points, by trying every score as the threshold.
-- uses: holdout_scores
SELECT symbol, threshold,
       count(*) FILTER (prob_up >= threshold AND actual = 1) AS true_positives,
       count(*) FILTER (prob_up >= threshold AND actual = -1) AS false_positives,
       count(*) FILTER (prob_up < threshold AND actual = -1) AS true_negatives,
       count(*) FILTER (prob_up < threshold AND actual = 1) AS false_negatives,
       true_positives / nullif(true_positives + false_negatives, 0) AS recall,
       false_positives / nullif(false_positives + true_negatives, 0) AS fpr,
       recall - fpr AS youden_j
FROM (SELECT DISTINCT symbol, prob_up AS threshold FROM holdout_scores)
JOIN holdout_scores USING (symbol)
GROUP BY symbol, threshold
