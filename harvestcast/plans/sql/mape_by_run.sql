-- The percentage errors of every run.
-- uses: actual_vs_pred
SELECT *, list_avg([mape_basil, mape_cabbage, mape_garlic, mape_long_bean, mape_mango]) AS overall_mape
FROM (
    SELECT
        market_id, run_date, count(*) AS row_count,
        100 * avg(abs((actual_basil - pred_basil) / nullif(actual_basil, 0))) AS mape_basil,
        100 * avg(abs((actual_cabbage - pred_cabbage) / nullif(actual_cabbage, 0))) AS mape_cabbage,
        100 * avg(abs((actual_garlic - pred_garlic) / nullif(actual_garlic, 0))) AS mape_garlic,
        100 * avg(abs((actual_long_bean - pred_long_bean) / nullif(actual_long_bean, 0))) AS mape_long_bean,
        100 * avg(abs((actual_mango - pred_mango) / nullif(actual_mango, 0))) AS mape_mango
    FROM actual_vs_pred
    GROUP BY ALL
)
