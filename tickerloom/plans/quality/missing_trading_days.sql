-- Runs of trading days that a symbol lacks, found by listing every missed day.
WITH calendar AS (
    SELECT date, row_number() OVER (ORDER BY date) AS number
    FROM (SELECT DISTINCT date FROM daily_prices)
), spans AS (
    SELECT symbol, min(date) AS first_date, max(date) AS last_date FROM daily_prices GROUP BY ALL
), missed AS (
    SELECT symbol, date, number - row_number() OVER (PARTITION BY symbol ORDER BY date) AS run
    FROM spans
    JOIN calendar ON date BETWEEN first_date AND last_date
    ANTI JOIN daily_prices USING (symbol, date)
)
SELECT symbol, min(date) AS gap_start, max(date) AS gap_end, count(*) AS missing_days
FROM missed
GROUP BY symbol, run
