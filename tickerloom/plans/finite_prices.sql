-- Every stored price row, with null for numbers that are not finite.
SELECT row_id, symbol, date,
       if(isfinite(open), open, NULL) AS open,
       if(isfinite(high), high, NULL) AS high,
       if(isfinite(low), low, NULL) AS low,
       if(isfinite(close), close, NULL) AS close,
       volume,
       if(isfinite(rsi), rsi, NULL) AS rsi,
       if(isfinite(macd), macd, NULL) AS macd,
       if(isfinite(macd_signal), macd_signal, NULL) AS macd_signal,
       if(isfinite(macd_histogram), macd_histogram, NULL) AS macd_histogram,
       if(isfinite(stochastic_k), stochastic_k, NULL) AS stochastic_k,
       if(isfinite(stochastic_d), stochastic_d, NULL) AS stochastic_d,
       if(isfinite(atr), atr, NULL) AS atr,
       if(isfinite(lower_band), lower_band, NULL) AS lower_band,
       if(isfinite(middle_band), middle_band, NULL) AS middle_band,
       if(isfinite(upper_band), upper_band, NULL) AS upper_band,
       if(isfinite(sma), sma, NULL) AS sma,
       if(isfinite(ema), ema, NULL) AS ema
FROM daily_prices
