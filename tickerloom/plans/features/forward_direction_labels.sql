-- The direction of the next row's close and of the next week's last close.
-- uses: current_prices
WITH weeks AS (
    SELECT symbol, date_trunc('week', date)::DATE AS monday, arg_max(close, date) AS next_week_close
    FROM current_prices
    WHERE close IS NOT NULL AND isodow(date) <= 5
    GROUP BY ALL
)
SELECT p.symbol, date, close,
       lead(close) OVER (PARTITION BY p.symbol ORDER BY date) AS next_close,
       2 * (next_close >= close)::INTEGER - 1 AS next_day_direction,
       next_week_close,
       2 * (next_week_close >= close)::INTEGER - 1 AS next_week_direction
FROM current_prices p
LEFT JOIN weeks w ON w.symbol = p.symbol AND monday = date_trunc('week', date)::DATE + 7
