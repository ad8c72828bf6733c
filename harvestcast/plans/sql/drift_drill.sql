-- One run's errors before and after its outcomes are multiplied by five.
-- uses: usable_actuals
WITH errors AS (
    SELECT
        market_id, target, run_date,
        100 * avg(abs((actual - pred) / nullif(actual, 0))) AS baseline_mape,
        100 * avg(abs((5 * actual - pred) / nullif(5 * actual, 0))) AS injected_mape
    FROM compared_forecasts
    SEMI JOIN (SELECT * FROM usable_actuals WHERE recency = 1) USING (market_id, run_date)
    GROUP BY ALL
)
SELECT *, (baseline_mape > 12) IS TRUE AS baseline_breaches, (injected_mape > 12) IS TRUE AS injected_breaches
FROM (
    SELECT * FROM errors
    UNION ALL SELECT market_id, 'overall', run_date, avg(baseline_mape), avg(injected_mape) FROM errors GROUP BY ALL
)
