-- The stored values that the latest payload for their day states differently.
-- uses: current_prices, fetched_prices
WITH sides AS (
    SELECT 'stored' AS side, symbol, date, COLUMNS(* EXCLUDE (symbol, date))::DOUBLE
    FROM current_prices
    UNION ALL
    SELECT 'fetched', symbol, date, COLUMNS(* EXCLUDE (symbol, date, fetch_id))::DOUBLE
    FROM fetched_prices
)
SELECT symbol, date, field,
       max(value) FILTER (side = 'stored') AS stored_value,
       max(value) FILTER (side = 'fetched') AS fetched_value
FROM sides UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (side, symbol, date))))
GROUP BY symbol, date, field
HAVING count(*) = 2 AND stored_value IS DISTINCT FROM fetched_value
