-- The feature rows of the training and hold-out periods, with split flag and class weight.
-- uses: build_model_features, split_class_weights
SELECT * FROM build_model_features JOIN split_class_weights USING (symbol, date, price_direction)
