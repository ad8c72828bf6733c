-- Each stored prediction beside its outcome.
-- uses: compared_forecasts
SELECT
    market_id, run_date, date,
    max(actual) FILTER (target = 'target_next_day_price_basil') AS actual_basil,
    max(pred) FILTER (target = 'target_next_day_price_basil') AS pred_basil,
    max(actual) FILTER (target = 'target_next_day_price_cabbage') AS actual_cabbage,
    max(pred) FILTER (target = 'target_next_day_price_cabbage') AS pred_cabbage,
    max(actual) FILTER (target = 'target_next_day_price_garlic') AS actual_garlic,
    max(pred) FILTER (target = 'target_next_day_price_garlic') AS pred_garlic,
    max(actual) FILTER (target = 'target_next_day_price_long_bean') AS actual_long_bean,
    max(pred) FILTER (target = 'target_next_day_price_long_bean') AS pred_long_bean,
    max(actual) FILTER (target = 'target_next_day_price_mango') AS actual_mango,
    max(pred) FILTER (target = 'target_next_day_price_mango') AS pred_mango
FROM compared_forecasts
GROUP BY ALL
