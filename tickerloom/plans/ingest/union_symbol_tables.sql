-- Every price row, repeats included.
-- uses: finite_prices
SELECT * EXCLUDE (row_id) FROM finite_prices
