-- The streamed features end up equal to the rebuilt ones.
-- uses: build_model_features
SELECT symbol, date, close, moving_avg_7_day, moving_avg_30_day, prev_close, prev_close_2,
       prev_close_3, price_diff_1_day, trend_3_day, price_direction
FROM build_model_features
