-- Sentiment pooled on the first trading day on or after its own.
-- uses: current_prices, current_sentiment
WITH moved AS (
    SELECT s.symbol, p.date, s.date AS news_date, s.news_count AS stories, score
    FROM current_sentiment s ASOF JOIN current_prices p ON s.symbol = p.symbol AND s.date <= p.date
)
SELECT symbol, date, count(news_date) AS sentiment_days,
       coalesce(sum(stories), 0)::BIGINT AS news_count,
       sum(score * stories) FILTER (stories > 0)
           / sum(stories) FILTER (stories > 0 AND score IS NOT NULL) AS sentiment_score
FROM current_prices LEFT JOIN moved USING (symbol, date)
GROUP BY symbol, date
