-- The vendor's two plain averages against the mean of the stored closes.
-- uses: current_prices
WITH windows AS (
    SELECT symbol, 'sma' AS indicator, sma AS vendor, 50 AS span,
           list(close) OVER (PARTITION BY symbol ORDER BY date ROWS 49 PRECEDING) AS closes
    FROM current_prices
    UNION ALL
    SELECT symbol, 'middle_band', middle_band, 20,
           list(close) OVER (PARTITION BY symbol ORDER BY date ROWS 19 PRECEDING)
    FROM current_prices
), checked AS (
    SELECT *, if(list_count(closes) = span, abs(vendor - list_avg(closes)), NULL) AS difference
    FROM windows
)
SELECT symbol, indicator, count(difference) AS rows_checked,
       count(*) FILTER (difference > 0.001 * abs(vendor)) AS rows_off,
       max(difference) AS max_difference
FROM checked
GROUP BY ALL
