-- The role of each labelled day in each fold.
-- uses: labelled_days
SELECT
    market_id, dense_rank() OVER (PARTITION BY market_id ORDER BY k DESC)::INT AS fold, date, row_no,
    if(row_no < n - k * v, 'train', 'validation') AS role
FROM (SELECT *, unnest([3, 2, 1]) AS k FROM labelled_days)
WHERE n - k * v >= 30 AND row_no < n - (k - 1) * v
