-- One price row per payload and day that all eight feeds list.
-- uses: price_cells
SELECT symbol, date,
       max(value) FILTER (name = 'open') AS open,
       max(value) FILTER (name = 'high') AS high,
       max(value) FILTER (name = 'low') AS low,
       max(value) FILTER (name = 'close') AS close,
       try_cast(trunc(max(value) FILTER (name = 'volume')) AS BIGINT) AS volume,
       max(value) FILTER (name = 'rsi') AS rsi,
       max(value) FILTER (name = 'macd') AS macd,
       max(value) FILTER (name = 'macd_signal') AS macd_signal,
       max(value) FILTER (name = 'macd_histogram') AS macd_histogram,
       max(value) FILTER (name = 'stochastic_k') AS stochastic_k,
       max(value) FILTER (name = 'stochastic_d') AS stochastic_d,
       max(value) FILTER (name = 'atr') AS atr,
       max(value) FILTER (name = 'lower_band') AS lower_band,
       max(value) FILTER (name = 'middle_band') AS middle_band,
       max(value) FILTER (name = 'upper_band') AS upper_band,
       max(value) FILTER (name = 'sma') AS sma,
       max(value) FILTER (name = 'ema') AS ema,
       fetch_id, run_date
FROM price_cells
GROUP BY symbol, date, fetch_id, run_date
HAVING count(DISTINCT feed) = 8
