-- Current prices with the same day's sentiment.
-- uses: current_prices, current_sentiment
SELECT current_prices.*, score AS sentiment_score, news_count
FROM current_prices LEFT JOIN current_sentiment USING (symbol, date)
