-- Prices with the sentiment and macro values of the same date.
-- uses: trading_days, macro_values
WITH macro AS (
    SELECT date,
           max(value) FILTER (indicator = 'CPI') AS consumer_price_index,
           max(value) FILTER (indicator = 'UNEMPLOYMENT') AS unemployment_rate,
           max(value) FILTER (indicator = 'FEDERAL_FUNDS_RATE') AS federal_funds_rate
    FROM macro_values
    GROUP BY date
)
SELECT * FROM trading_days LEFT JOIN macro USING (date)
