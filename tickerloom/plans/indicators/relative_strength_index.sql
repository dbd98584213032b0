-- The 14-bar relative strength index.
-- uses: smoothed_bars
SELECT symbol, date, rsi FROM smoothed_bars
