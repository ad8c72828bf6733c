-- The baselines ranked by their mean errors over the folds.
-- uses: baseline_fold_metrics
SELECT *, (row_number() OVER best_first)::INT AS model_rank, row_number() OVER best_first = 1 AS is_winner
FROM (
    SELECT market_id, target, model, count(*)::INT AS fold_count, avg(mae) AS mean_mae, avg(rmse) AS mean_rmse
    FROM baseline_fold_metrics
    GROUP BY ALL
)
WINDOW best_first AS (PARTITION BY market_id, target ORDER BY round(mean_mae, 9), round(mean_rmse, 9), model)
