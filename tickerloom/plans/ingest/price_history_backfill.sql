-- The fetched days that the price store lacks.
-- uses: fetched_prices
SELECT * FROM fetched_prices ANTI JOIN daily_prices USING (symbol, date)
