-- Each run's call against the following week's closes.
-- uses: logged_probabilities, current_prices
WITH days AS (
    SELECT symbol, run_date, date, arg_max(prob_up, score_id) AS latest_prob
    FROM logged_probabilities
    GROUP BY symbol, run_date, date
    QUALIFY row_number() OVER (PARTITION BY symbol, run_date ORDER BY date DESC) <= 7
), calls AS (
    SELECT symbol, run_date, run_date + (8 - isodow(run_date))::INTEGER AS start_date,
           run_date + (12 - isodow(run_date))::INTEGER AS end_date,
           if(sum(if(latest_prob >= 0.5, 1, -1)) > 0, 1, -1) AS predicted_weekly_direction
    FROM days
    GROUP BY symbol, run_date
), outcomes AS (
    SELECT calls.*,
           arg_max(close, date) FILTER (date BETWEEN start_date AND end_date)
               >= arg_max(close, date) FILTER (date < start_date) AS rose
    FROM calls LEFT JOIN (FROM current_prices WHERE close IS NOT NULL) USING (symbol)
    GROUP BY ALL
)
SELECT * EXCLUDE (rose), 2 * rose::INTEGER - 1 AS actual_weekly_direction,
       rose = (predicted_weekly_direction = 1) AS hit
FROM outcomes
