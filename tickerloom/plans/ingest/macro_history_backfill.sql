-- Every macro value in its latest revision.
-- uses: macro_entries
WITH revised AS (
    SELECT *
    FROM macro_entries
    QUALIFY row_number() OVER (PARTITION BY indicator, date ORDER BY fetch_id DESC, position) = 1
)
SELECT date,
       max(value) FILTER (indicator = 'CPI') AS consumer_price_index,
       max(value) FILTER (indicator = 'UNEMPLOYMENT') AS unemployment_rate,
       max(value) FILTER (indicator = 'FEDERAL_FUNDS_RATE') AS federal_funds_rate
FROM revised
GROUP BY date
