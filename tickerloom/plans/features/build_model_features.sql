-- Model inputs and the label for each symbol and trading day. Averages add up their closes oldest
-- first, which decides which of them tie.
-- uses: trading_days
SELECT symbol, date, close, volume,
       coalesce(last_value(sentiment_score IGNORE NULLS) OVER history, 0) AS sentiment_score,
       coalesce(news_count, 0) AS news_count,
       list_sum(list(close) OVER (history ROWS 6 PRECEDING))
           / count(close) OVER (history ROWS 6 PRECEDING) AS moving_avg_7_day,
       list_sum(list(close) OVER (history ROWS 29 PRECEDING))
           / count(close) OVER (history ROWS 29 PRECEDING) AS moving_avg_30_day,
       lag(close, 1) OVER history AS prev_close,
       lag(close, 2) OVER history AS prev_close_2,
       lag(close, 3) OVER history AS prev_close_3,
       close - prev_close AS price_diff_1_day,
       if(prev_close > prev_close_2 AND prev_close_2 > prev_close_3, 1, -1) AS trend_3_day,
       rsi, macd, macd_signal, macd_histogram, stochastic_k, stochastic_d, atr,
       lower_band, middle_band, upper_band, sma, ema,
       (close - middle_band) / nullif(upper_band - lower_band, 0) AS band_position,
       if(close > upper_band, 1, if(close < lower_band, -1, 0)) AS band_signal,
       sign(macd_histogram)::DOUBLE AS macd_signal_direction,
       if(sign(macd) = sign(macd_signal), sign(macd), 0)::INTEGER AS macd_trend,
       if(rsi > 70, 1, if(rsi < 30, -1, 0)) AS rsi_signal,
       if(stochastic_k > 80 AND stochastic_d > 80, 1,
          if(stochastic_k < 20 AND stochastic_d < 20, -1, 0)) AS stoch_signal,
       if(sign(ema - sma) != lag(sign(ema - sma)) OVER history, sign(ema - sma), 0)::INTEGER
           AS ma_crossover,
       atr / nullif(close, 0) AS relative_volatility,
       if(close >= prev_close, 1, -1) AS price_direction
FROM trading_days
WINDOW history AS (PARTITION BY symbol ORDER BY date)
