-- Whether each market can train, and its scarcest target.
-- uses: walk_forward_splits
SELECT
    market_id, calendar_days, coalesce(n, 0) AS labelled_rows, first_labelled, last_labelled,
    target AS scarcest_target, known AS scarcest_rows, coalesce(n, 0) >= 44 AS can_train,
    coalesce(folds, 0) AS fold_count
FROM (SELECT market_id, target, count(*) AS calendar_days, count(actual) AS known FROM target_values GROUP BY ALL)
LEFT JOIN (
    SELECT market_id, n, min(date) AS first_labelled, max(date) AS last_labelled FROM labelled_days GROUP BY ALL
) USING (market_id)
LEFT JOIN (SELECT market_id, max(fold) AS folds FROM walk_forward_splits GROUP BY ALL) USING (market_id)
QUALIFY row_number() OVER (PARTITION BY market_id ORDER BY known, target) = 1
