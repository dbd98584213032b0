-- The status and record counts of each sentiment answer.
-- uses: sentiment_answers, sentiment_records
SELECT fetch_id, status, count(position) AS records,
       count(position) - count(date) AS undated_records
FROM sentiment_answers LEFT JOIN sentiment_records USING (fetch_id)
GROUP BY ALL
