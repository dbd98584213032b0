-- The latest finite stored value of each macro series and date.
WITH stored AS (
    SELECT row_id, date, unnest(['CPI', 'UNEMPLOYMENT', 'FEDERAL_FUNDS_RATE']) AS indicator,
           unnest([consumer_price_index, unemployment_rate, federal_funds_rate]) AS value
    FROM macro_indicators
)
SELECT indicator, date, arg_max(value, row_id) AS value
FROM stored
WHERE isfinite(value)
GROUP BY indicator, date
