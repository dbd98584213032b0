-- The price store once every payload has been streamed.
-- uses: fetched_prices
SELECT * FROM fetched_prices
