-- The role of each labelled day in the holdout split.
-- uses: labelled_days
SELECT market_id, date, row_no, if(row_no >= n - least(v, n - 30), 'validation', 'train') AS role
FROM labelled_days
WHERE n >= 44
