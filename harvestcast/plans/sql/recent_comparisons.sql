-- Each market's 20 newest comparison rows.
-- uses: actual_vs_pred
SELECT
    market_id, row_number() OVER (PARTITION BY market_id ORDER BY date DESC, run_date DESC)::INT AS recency,
    date, run_date, * EXCLUDE (market_id, date, run_date)
FROM actual_vs_pred
QUALIFY recency <= 20
