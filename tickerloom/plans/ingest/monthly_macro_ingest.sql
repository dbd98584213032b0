-- The macro store after every load: the first value offered for each series and date.
-- uses: latest_observations
WITH stored AS (
    SELECT *
    FROM latest_observations
    QUALIFY row_number() OVER (PARTITION BY indicator, date ORDER BY fetch_id) = 1
)
SELECT date,
       max(value) FILTER (indicator = 'CPI') AS consumer_price_index,
       max(value) FILTER (indicator = 'UNEMPLOYMENT') AS unemployment_rate,
       max(value) FILTER (indicator = 'FEDERAL_FUNDS_RATE') AS federal_funds_rate
FROM stored
GROUP BY date
