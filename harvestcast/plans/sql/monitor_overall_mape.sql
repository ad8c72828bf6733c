-- The errors of each market's latest compared run.
-- uses: mape_by_run
SELECT * EXCLUDE (row_count), if(overall_mape IS NULL, 'skipped', 'published') AS status
FROM (SELECT DISTINCT market_id FROM forecasts)
LEFT JOIN (SELECT * FROM mape_by_run QUALIFY run_date = max(run_date) OVER (PARTITION BY market_id)) USING (market_id)
