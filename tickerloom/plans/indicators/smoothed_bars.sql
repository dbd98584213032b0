-- Every recursive average, worked out bar by bar. Until its span is full each one is a plain
-- running mean, which is the value that the smoothing starts from.
-- uses: usable_bars
WITH RECURSIVE moves AS (
    SELECT *, greatest(close - prev_close, 0) AS rise, greatest(prev_close - close, 0) AS fall,
           greatest(high - low, abs(high - prev_close), abs(low - prev_close)) AS reach
    FROM usable_bars
), walk AS (
    SELECT symbol, date, bar, close, close AS ema, close AS fast, close AS slow, 0e0 AS signal,
           0e0 AS gain, 0e0 AS loss, NULL::DOUBLE AS true_range, 0e0 AS atr
    FROM moves
    WHERE bar = 1
    UNION ALL
    SELECT m.symbol, m.date, m.bar, m.close,
           w.ema + if(m.bar <= 50, 1 / m.bar, 2 / 51) * (m.close - w.ema),
           w.fast + if(m.bar <= 12, 1 / m.bar, 2 / 13) * (m.close - w.fast) AS next_fast,
           w.slow + if(m.bar <= 26, 1 / m.bar, 2 / 27) * (m.close - w.slow) AS next_slow,
           w.signal + CASE WHEN m.bar < 26 THEN 0 WHEN m.bar <= 34 THEN 1 / (m.bar - 25)
               ELSE 2 / 10 END
               * (next_fast - next_slow - w.signal),
           w.gain + (m.rise - w.gain) / least(m.bar - 1, 14),
           w.loss + (m.fall - w.loss) / least(m.bar - 1, 14),
           m.reach,
           w.atr + (m.reach - w.atr) / least(m.bar - 1, 14)
    FROM walk w JOIN moves m ON m.symbol = w.symbol AND m.bar = w.bar + 1
)
SELECT symbol, date, bar, close, true_range,
       if(bar >= 50, ema, NULL) AS ema,
       if(bar >= 15, if(gain + loss = 0, 50, 100 * gain / (gain + loss)), NULL) AS rsi,
       if(bar >= 26, fast - slow, NULL) AS macd,
       if(bar >= 34, signal, NULL) AS macd_signal,
       if(bar >= 34, fast - slow - signal, NULL) AS macd_histogram,
       if(bar >= 15, atr, NULL) AS atr
FROM walk
