-- Each market's last 30 feature rows, without targets.
-- uses: feature_table
SELECT
    market_id, row_number() OVER (PARTITION BY market_id ORDER BY date) - 1 AS row_id,
    DATE '2025-09-01' AS run_date,
    COLUMNS(lambda name: name <> 'market_id' AND NOT starts_with(name, 'target_'))
FROM (SELECT * FROM feature_table QUALIFY date > max(date) OVER (PARTITION BY market_id) - 30)
