-- Each market's 20 newest rows whose outcomes are all known and not zero.
-- uses: actual_vs_pred
SELECT
    market_id, row_number() OVER (PARTITION BY market_id ORDER BY run_date DESC, date DESC)::INT AS recency,
    run_date, date, COLUMNS('^actual_')
FROM actual_vs_pred
WHERE COLUMNS('^actual_') <> 0
QUALIFY recency <= 20
