-- Size and dates of every training and validation set.
-- uses: holdout_split, walk_forward_splits
SELECT
    market_id, split_name, role, count(*) AS row_count, min(date) AS start_date, max(date) AS end_date,
    (max(date) - min(date) + 1)::INT AS calendar_days
FROM (
    SELECT market_id, 'final' AS split_name, 'train' AS role, date FROM holdout_split
    UNION ALL SELECT market_id, 'holdout', role, date FROM holdout_split
    UNION ALL SELECT market_id, 'fold_' || fold, role, date FROM walk_forward_splits
)
GROUP BY ALL
