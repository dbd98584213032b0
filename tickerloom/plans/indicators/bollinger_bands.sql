-- Two population deviations around the mean of the last 20 closes.
-- uses: usable_bars
WITH moments AS (
    SELECT symbol, date, if(bar >= 20, avg(close) OVER recent, NULL) AS mean,
           stddev_pop(close) OVER recent AS deviation
    FROM usable_bars
    WINDOW recent AS (PARTITION BY symbol ORDER BY date ROWS 19 PRECEDING)
)
SELECT symbol, date, mean - 2 * deviation AS lower_band, mean AS middle_band,
       mean + 2 * deviation AS upper_band
FROM moments
