-- A profile of each model input per symbol and period.
-- uses: model_input_values
SELECT symbol,
       if(date <= DATE '2025-01-30', 'train', if(date <= DATE '2025-02-28', 'holdout', 'later'))
           AS period,
       feature, count(value) AS n, count(*) - count(value) AS n_null, avg(value) AS mean,
       stddev_pop(value) AS stddev, min(value) AS minimum, max(value) AS maximum
FROM model_input_values
GROUP BY ALL
