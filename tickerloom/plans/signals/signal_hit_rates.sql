-- How often each signal agrees with the next close.
-- uses: model_input_values, forward_direction_labels
SELECT symbol, feature AS signal, value::INTEGER AS signal_value, count(*) AS n,
       count(*) FILTER (next_day_direction = value) AS hits, hits / n AS hit_rate
FROM model_input_values JOIN forward_direction_labels USING (symbol, date)
WHERE feature IN ('trend_3_day', 'band_signal', 'macd_signal_direction', 'macd_trend',
                  'rsi_signal', 'stoch_signal', 'ma_crossover')
  AND value != 0 AND next_day_direction IS NOT NULL
GROUP BY symbol, feature, value
