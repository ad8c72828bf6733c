-- The error of each market's newest run that has outcomes.
-- uses: mape_by_run
SELECT
    market_id, run_date, overall_mape,
    list_count([mape_basil, mape_cabbage, mape_garlic, mape_long_bean, mape_mango])::INT AS target_count,
    (newest - run_date)::INT AS days_behind, overall_mape > 12 AS breaches
FROM mape_by_run
JOIN (SELECT market_id, max(run_date) AS newest FROM forecasts GROUP BY ALL) USING (market_id)
WHERE overall_mape IS NOT NULL
QUALIFY run_date = max(run_date) OVER (PARTITION BY market_id)
