-- Every record of the accepted sentiment answers; an unusable date is null.
-- uses: sentiment_answers
WITH lists AS (
    SELECT fetch_id, run_date, unnest(json_keys(document)) AS ticker,
           json_extract(unnest(json_extract(document, '$.*')), '$[*]') AS records
    FROM sentiment_answers
    WHERE status = 'ok'
), listed AS (
    SELECT * EXCLUDE (records), generate_subscripts(records, 1) AS position,
           unnest(records) AS record
    FROM lists
)
SELECT fetch_id, run_date, position, ticker,
       CASE WHEN regexp_full_match(record ->> 'date', '\d{4}-\d{2}-\d{2}')
            THEN try_cast(record ->> 'date' AS DATE) END AS date,
       CASE WHEN NOT json_exists(record, 'count') THEN 0
            WHEN json_type(record, 'count') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(record ->> 'count' AS BIGINT) END AS news_count,
       CASE WHEN NOT json_exists(record, 'normalized') THEN ''
            WHEN json_type(record, 'normalized') = 'VARCHAR'
            THEN record ->> 'normalized' END AS sentiment_score
FROM listed
