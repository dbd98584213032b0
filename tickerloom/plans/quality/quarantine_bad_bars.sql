-- The current bars that break a rule.
-- uses: current_bars
SELECT symbol, date, row_id,
       CASE WHEN (isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close))
           IS NOT TRUE
            THEN 'missing_price'
            WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 THEN 'non_positive_price'
            WHEN open > high OR close > high OR open < low OR close < low THEN 'bad_range'
            WHEN volume IS NULL OR volume < 0 THEN 'bad_volume' END AS reason
FROM current_bars
WHERE reason IS NOT NULL
