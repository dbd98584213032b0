-- The recursive indicators of each symbol's latest bar.
-- uses: smoothed_bars
SELECT symbol, bar AS bars, date, close, ema, rsi, macd, macd_signal, atr
FROM smoothed_bars
QUALIFY bar = max(bar) OVER (PARTITION BY symbol)
