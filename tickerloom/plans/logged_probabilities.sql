-- Each logged score that gives a rise a probability, once.
SELECT DISTINCT score_id, symbol, date, actual,
       make_timestamp(epoch_us(scored_at))::DATE AS run_date,
       list_filter(probs, lambda entry: entry.label = 1)[1].prob AS prob_up
FROM direction_scores
WHERE prob_up BETWEEN 0 AND 1
