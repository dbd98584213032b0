-- Each close with the latest stored value of every macro series.
-- uses: current_prices, macro_values
WITH latest AS (
    SELECT d.date, indicator, arg_max(value, m.date) AS value
    FROM (SELECT DISTINCT date FROM daily_prices) d JOIN macro_values m ON m.date <= d.date
    GROUP BY d.date, indicator
)
SELECT symbol, date, close,
       max(value) FILTER (indicator = 'CPI') AS consumer_price_index,
       max(value) FILTER (indicator = 'UNEMPLOYMENT') AS unemployment_rate,
       max(value) FILTER (indicator = 'FEDERAL_FUNDS_RATE') AS federal_funds_rate
FROM current_prices LEFT JOIN latest USING (date)
GROUP BY symbol, date, close
