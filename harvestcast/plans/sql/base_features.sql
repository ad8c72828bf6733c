-- The features of the tracked series, in long form.
-- uses: lag_features, rolling_means, lead_targets
SELECT *
FROM forward_fill
JOIN base_series USING (series)
JOIN lag_features USING (market_id, series, date)
JOIN rolling_means USING (market_id, series, date)
LEFT JOIN (SELECT * FROM lead_targets WHERE horizon_days = 1) USING (market_id, series, date)
