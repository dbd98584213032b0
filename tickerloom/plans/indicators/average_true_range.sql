-- The 14-bar average true range.
-- uses: smoothed_bars
SELECT symbol, date, true_range, atr FROM smoothed_bars
