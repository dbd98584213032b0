-- Bars with all twelve indicators, from each symbol's 50th on.
-- uses: usable_bars, smoothed_bars, slow_stochastic, bollinger_bands, simple_moving_average
SELECT symbol, date, open, high, low, b.close, volume,
       rsi, macd, macd_signal, macd_histogram, stochastic_k, stochastic_d, atr,
       lower_band, middle_band, upper_band, sma, ema
FROM usable_bars b
JOIN smoothed_bars USING (symbol, date)
JOIN slow_stochastic USING (symbol, date)
JOIN bollinger_bands USING (symbol, date)
JOIN simple_moving_average USING (symbol, date)
WHERE b.bar >= 50
