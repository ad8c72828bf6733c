-- Valid backfill ranges cut into calendar months.
SELECT
    run_id, row_number() OVER (PARTITION BY run_id ORDER BY min(date))::INT AS window_no, market_id, source_kind,
    min(date) AS from_date, max(date) AS to_date
FROM (
    SELECT
        *,
        unnest(generate_series(try_cast(start_date AS DATE), try_cast(end_date AS DATE), INTERVAL 1 DAY))::DATE AS date
    FROM backfill_runs
    WHERE regexp_full_match(start_date, '\d{4}-\d{2}-\d{2}') AND regexp_full_match(end_date, '\d{4}-\d{2}-\d{2}')
)
GROUP BY run_id, market_id, source_kind, date_trunc('month', date)
