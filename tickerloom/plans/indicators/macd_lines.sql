-- MACD over 12, 26 and 9 bars.
-- uses: smoothed_bars
SELECT symbol, date, macd, macd_signal, macd_histogram FROM smoothed_bars
