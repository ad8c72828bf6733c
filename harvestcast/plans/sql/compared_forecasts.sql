-- Each stored prediction beside its outcome, in long form.
-- uses: target_values
SELECT market_id, run_date, date, target, actual, if(isfinite(stored), stored, NULL) AS pred
FROM (
    SELECT market_id, run_date, feature_date AS date, replace(name, '_pred', '') AS target, stored
    FROM forecasts UNPIVOT INCLUDE NULLS (stored FOR name IN (COLUMNS('_pred$')))
)
JOIN target_values USING (market_id, date, target)
