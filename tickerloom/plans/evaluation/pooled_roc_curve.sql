-- One ROC and precision curve over all scores.
-- uses: usable_scores
SELECT DISTINCT prob_up AS threshold,
       count(*) FILTER (actual = 1) OVER (ORDER BY prob_up DESC) AS true_positives,
       count(*) FILTER (actual = -1) OVER (ORDER BY prob_up DESC) AS false_positives,
       true_positives / nullif(count(*) FILTER (actual = 1) OVER (), 0) AS recall,
       false_positives / nullif(count(*) FILTER (actual = -1) OVER (), 0) AS fpr,
       true_positives / (true_positives + false_positives) AS precision
FROM usable_scores
