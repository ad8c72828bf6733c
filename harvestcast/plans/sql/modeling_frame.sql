-- The fully labelled feature rows.
-- uses: feature_table, labelled_days
SELECT market_id, date, row_no, feature_table.* EXCLUDE (market_id, date)
FROM feature_table
JOIN labelled_days USING (market_id, date)
