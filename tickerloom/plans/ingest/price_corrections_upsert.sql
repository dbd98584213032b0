-- The price store with fetched days merged in.
-- uses: current_prices, fetched_prices
WITH incoming AS (
    SELECT * EXCLUDE (fetch_id) FROM fetched_prices
), differing AS (
    SELECT * FROM incoming EXCEPT SELECT * FROM current_prices
)
SELECT *, 'inserted' AS action FROM differing ANTI JOIN current_prices USING (symbol, date)
UNION ALL
SELECT *, 'updated' FROM differing SEMI JOIN current_prices USING (symbol, date)
UNION ALL
SELECT *, 'unchanged' FROM current_prices ANTI JOIN differing USING (symbol, date)
