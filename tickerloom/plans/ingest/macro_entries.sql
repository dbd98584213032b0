-- Every dated entry of the answers for the three macro series.
WITH answers AS (
    SELECT DISTINCT indicator, fetch_id, make_timestamp(epoch_us(fetched_at))::DATE AS run_date,
           json_extract(if(json_valid(payload), payload, 'null'), '$.data[*]') AS entries
    FROM macro_payloads
    WHERE indicator IN ('CPI', 'UNEMPLOYMENT', 'FEDERAL_FUNDS_RATE')
), listed AS (
    SELECT * EXCLUDE (entries), generate_subscripts(entries, 1) AS position,
           unnest(entries) ->> 'date' AS day, unnest(entries) ->> 'value' AS number
    FROM answers
)
SELECT indicator, fetch_id, run_date, position, try_cast(day AS DATE) AS date,
       CASE WHEN regexp_full_match(number, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                 AND isfinite(try_cast(number AS DOUBLE))
            THEN try_cast(number AS DOUBLE) END AS value
FROM listed
WHERE regexp_full_match(day, '\d{4}-\d{2}-\d{2}') AND date IS NOT NULL
