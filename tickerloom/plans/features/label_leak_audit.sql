-- Each input's area under the ROC curve for both labels, by the Mann-Whitney rank sum.
-- uses: model_input_values, forward_direction_labels
WITH labelled AS (
    SELECT feature, value, unnest(['same_day', 'next_day']) AS target,
           unnest([price_direction, next_day_direction]) AS direction
    FROM model_input_values JOIN forward_direction_labels USING (symbol, date)
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY feature, target ORDER BY value)
              + (count(*) OVER (PARTITION BY feature, target, value) - 1) / 2 AS mid_rank
    FROM labelled
    WHERE value IS NOT NULL AND direction IS NOT NULL
), summed AS (
    SELECT feature, target, count(*) AS total, count(*) FILTER (direction = 1) AS ups,
           sum(mid_rank) FILTER (direction = 1) AS rank_sum
    FROM ranked
    GROUP BY ALL
)
SELECT feature, target, coalesce(total, 0) AS n,
       (rank_sum - ups * (ups + 1) / 2) / nullif(ups * (total - ups), 0) AS roc_auc
FROM (SELECT DISTINCT feature, target FROM labelled) LEFT JOIN summed USING (feature, target)
