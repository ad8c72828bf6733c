-- All series of each market on its gapless calendar.
-- uses: market_days, base_series
SELECT market_id, series, date, raw_value
FROM market_days
JOIN (
    SELECT market_id, unnest((SELECT list(series) FROM base_series)) AS series
    FROM (SELECT DISTINCT market_id FROM market_days)
    UNION
    SELECT market_id, 'price_' || product_key FROM current_prices WHERE product_key IS NOT NULL
) USING (market_id)
LEFT JOIN observed_values USING (market_id, series, date)
