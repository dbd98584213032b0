-- Signals from computed indicators; numbers closer than 1e-7 count as equal.
-- uses: price_table_from_bars
WITH sides AS (
    SELECT *, if(abs(ema - sma) < 1e-7, 0, sign(ema - sma)) AS side FROM price_table_from_bars
)
SELECT symbol, date,
       if(abs(upper_band - lower_band) < 1e-7, NULL,
          (close - middle_band) / (upper_band - lower_band)) AS band_position,
       if(close - upper_band >= 1e-7, 1, if(lower_band - close >= 1e-7, -1, 0)) AS band_signal,
       if(abs(macd_histogram) < 1e-7, 0, sign(macd_histogram))::DOUBLE AS macd_signal_direction,
       if(least(macd, macd_signal) >= 1e-7, 1, if(greatest(macd, macd_signal) <= -1e-7, -1, 0))
           AS macd_trend,
       if(rsi - 70 >= 1e-7, 1, if(30 - rsi >= 1e-7, -1, 0)) AS rsi_signal,
       if(least(stochastic_k, stochastic_d) - 80 >= 1e-7, 1,
          if(20 - greatest(stochastic_k, stochastic_d) >= 1e-7, -1, 0)) AS stoch_signal,
       if(side != lag(side) OVER (PARTITION BY symbol ORDER BY date), side, 0)::INTEGER
           AS ma_crossover,
       if(abs(close) < 1e-7, NULL, atr / close) AS relative_volatility
FROM sides
