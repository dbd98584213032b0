-- The keys stored more than once.
-- uses: finite_prices
SELECT 'prices' AS feed, symbol AS name, date, count(*) AS stored_rows,
       count(DISTINCT row_id) AS loads,
       count(DISTINCT (open, high, low, close, volume, rsi, macd, macd_signal, macd_histogram,
                       stochastic_k, stochastic_d, atr, lower_band, middle_band, upper_band,
                       sma, ema)) AS variants,
       max(row_id) AS latest_row_id
FROM finite_prices
GROUP BY symbol, date
HAVING count(*) > 1
UNION ALL
SELECT 'sentiment', ticker, date, count(*), count(DISTINCT row_id),
       count(DISTINCT (news_count, sentiment_score)), max(row_id)
FROM news_sentiment
WHERE date IS NOT NULL
GROUP BY ticker, date
HAVING count(*) > 1
