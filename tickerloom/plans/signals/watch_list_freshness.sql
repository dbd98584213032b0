-- The latest price and sentiment day of each watch list entry on 2025-03-29.
SELECT list_id, symbol,
       (SELECT max(date) FROM daily_prices p WHERE p.symbol = w.symbol AND date < DATE '2025-03-29')
           AS last_price_date,
       (SELECT max(date) FROM news_sentiment
        WHERE replace(ticker, '.US', '') = w.symbol AND date <= DATE '2025-03-29')
           AS last_sentiment_date,
       EXISTS (FROM daily_prices p WHERE p.symbol = w.symbol AND date = DATE '2025-03-28')
           AS has_yesterday
FROM (SELECT DISTINCT list_id, symbol FROM watch_lists WHERE symbol IS NOT NULL) w
