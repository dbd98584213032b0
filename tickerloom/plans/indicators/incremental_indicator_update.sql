-- The indicators over all bars, flagged from each symbol's earliest bar loaded since March 2025.
-- uses: price_table_from_bars
SELECT * EXCLUDE (open, high, low, volume),
       EXISTS (
           FROM price_bars b
           WHERE b.symbol = t.symbol AND b.date <= t.date
             AND make_timestamp(epoch_us(b.loaded_at))::DATE >= DATE '2025-03-01'
       ) AS affected
FROM price_table_from_bars t
