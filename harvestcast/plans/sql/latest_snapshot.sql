-- The entries of each market's newest run.
SELECT
    market_id, run_date, count(*) OVER (PARTITION BY market_id) AS row_count,
    row_number() OVER (PARTITION BY market_id ORDER BY feature_date) - 1 AS entry_no, feature_date::TEXT AS date,
    if(isfinite(COLUMNS('.*_pred')), COLUMNS('.*_pred'), NULL) AS "\0", model_group
FROM (SELECT * FROM forecasts QUALIFY run_date = max(run_date) OVER (PARTITION BY market_id))
