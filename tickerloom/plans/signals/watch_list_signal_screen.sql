-- The latest signals for each watch list entry.
-- uses: build_model_features
WITH latest AS (
    SELECT * FROM build_model_features QUALIFY date = max(date) OVER (PARTITION BY symbol)
)
SELECT DISTINCT list_id, symbol, date, close, band_position, band_signal, macd_signal_direction,
       macd_trend, rsi_signal, stoch_signal, ma_crossover, relative_volatility
FROM watch_lists JOIN latest USING (symbol)
