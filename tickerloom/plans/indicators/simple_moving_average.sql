-- The mean of the last 50 closes.
-- uses: usable_bars
SELECT symbol, date, close,
       if(bar >= 50, avg(close) OVER (PARTITION BY symbol ORDER BY date ROWS 49 PRECEDING), NULL)
           AS sma
FROM usable_bars
