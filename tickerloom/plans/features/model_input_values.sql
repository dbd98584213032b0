-- One row per feature row and model input.
-- uses: build_model_features
FROM (
    SELECT symbol, date, price_direction, COLUMNS(* EXCLUDE (symbol, date, price_direction))::DOUBLE
    FROM build_model_features
) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (symbol, date, price_direction))))
