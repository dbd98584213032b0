-- Each distinct sentiment answer with its status. Scores are quoted to keep their spelling.
WITH parsed AS (
    SELECT DISTINCT fetch_id, http_status, make_timestamp(epoch_us(fetched_at))::DATE AS run_date,
           regexp_replace(if(json_valid(payload), payload, 'null'),
                          '("normalized"\s*:\s*)(-?\d[\d.eE+-]*)', '\1"\2"', 'g') AS document
    FROM sentiment_payloads
)
SELECT fetch_id, run_date, document,
       CASE WHEN http_status >= 400 THEN 'http_error'
            WHEN json_type(document) = 'ARRAY' THEN 'empty'
            WHEN json_type(document) != 'OBJECT'
                 OR len(list_filter(json_type(document, '$.*'), lambda kind: kind != 'ARRAY')) > 0
                 OR len(list_filter(json_type(document, '$.*[*]'),
                                    lambda kind: kind != 'OBJECT')) > 0
            THEN 'invalid'
            WHEN len(json_type(document, '$.*[*]')) = 0 THEN 'empty'
            ELSE 'ok' END AS status
FROM parsed
