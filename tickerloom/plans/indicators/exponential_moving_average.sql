-- The 50-bar exponential average of the close.
-- uses: smoothed_bars
SELECT symbol, date, close, ema FROM smoothed_bars
