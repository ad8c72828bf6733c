-- Each market's ten newest compared runs.
-- uses: mape_by_run
SELECT market_id, row_number() OVER (PARTITION BY market_id ORDER BY run_date DESC)::INT AS recency, run_date, row_count
FROM mape_by_run
QUALIFY recency <= 10
