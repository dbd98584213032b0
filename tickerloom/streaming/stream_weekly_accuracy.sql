-- Outcome counts per symbol and calendar week.
-- uses: usable_scores
SELECT symbol, date_trunc('week', date)::DATE AS week_start,
       count(*) FILTER (prob_up >= 0.5 AND actual = 1) AS tp,
       count(*) FILTER (prob_up >= 0.5 AND actual = -1) AS fp,
       count(*) FILTER (prob_up < 0.5 AND actual = -1) AS tn,
       count(*) FILTER (prob_up < 0.5 AND actual = 1) AS fn,
       (tp + tn) / count(*) AS accuracy
FROM usable_scores
GROUP BY symbol, week_start
