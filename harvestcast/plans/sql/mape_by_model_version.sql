-- Run errors by the approved version in use.
-- uses: mape_by_run
SELECT
    market_id, version_no, count(*) AS run_count, min(run_date) AS first_run, max(run_date) AS last_run,
    avg(overall_mape) AS mean_mape, max(overall_mape) AS worst_mape,
    count(*) FILTER (overall_mape > 12) AS breaching_runs
FROM (
    SELECT market_id, run_date, overall_mape, version_no
    FROM mape_by_run
    JOIN model_versions USING (market_id)
    WHERE overall_mape IS NOT NULL AND approval_status = 'Approved'
        AND epoch_us(created_at) < epoch_us(run_date::TIMESTAMP)
    QUALIFY row_number() OVER (PARTITION BY market_id, run_date ORDER BY created_at DESC, version_no DESC) = 1
)
GROUP BY ALL
