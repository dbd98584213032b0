-- Per symbol, the days with prices, with sentiment and with both.
-- uses: current_prices, current_sentiment
SELECT symbol, count(p.date) AS price_days, count(s.date) AS sentiment_days,
       count(*) FILTER (p.date = s.date) AS matched_days,
       coalesce(sum(news_count) FILTER (p.date IS NULL), 0)::BIGINT AS lost_news
FROM current_prices p FULL JOIN current_sentiment s USING (symbol, date)
GROUP BY ALL
