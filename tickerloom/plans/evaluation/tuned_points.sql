-- The ROC point with the largest Youden's J of each symbol with both classes.
-- uses: roc_curve
SELECT symbol, threshold, recall, fpr, youden_j, true_positives AS tp, false_positives AS fp,
       true_negatives AS tn, false_negatives AS fn
FROM roc_curve
WHERE youden_j IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY tp * tn - fp * fn DESC, threshold DESC) = 1
