-- The current bars that indicators use, numbered within their symbol.
-- uses: current_bars
SELECT symbol, date, if(isfinite(open), open, NULL) AS open, high, low, close, volume,
       row_number() OVER history AS bar,
       lag(close) OVER history AS prev_close
FROM current_bars
WHERE isfinite(high) AND isfinite(low) AND isfinite(close)
WINDOW history AS (PARTITION BY symbol ORDER BY date)
