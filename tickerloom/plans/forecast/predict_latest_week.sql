-- The predictions for each symbol's last seven days.
-- uses: latest_week_scores
SELECT symbol, date, predicted_price_direction, prob_up,
       greatest(prob_up, 1 - prob_up) AS predicted_prob
FROM latest_week_scores
