-- The stochastic oscillator over 5 bars, averaged over 3 bars once and twice.
-- uses: usable_bars
WITH ranges AS (
    SELECT symbol, date, bar, close, min(low) OVER recent AS lowest,
           max(high) OVER recent AS highest
    FROM usable_bars
    WINDOW recent AS (PARTITION BY symbol ORDER BY date ROWS 4 PRECEDING)
), slow AS (
    SELECT symbol, date, bar,
           avg(if(highest = lowest, 50, 100 * (close - lowest) / (highest - lowest)))
               OVER (PARTITION BY symbol ORDER BY date ROWS 2 PRECEDING) AS k
    FROM ranges
)
SELECT symbol, date, if(bar >= 7, k, NULL) AS stochastic_k,
       if(bar >= 9, avg(k) OVER (PARTITION BY symbol ORDER BY date ROWS 2 PRECEDING), NULL)
           AS stochastic_d
FROM slow
