-- The sentiment store once every answer has been streamed.
-- uses: fetched_sentiment
SELECT * FROM fetched_sentiment
