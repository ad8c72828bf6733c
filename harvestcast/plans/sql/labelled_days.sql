-- The days on which all targets are known, with their market's count and validation size.
-- uses: target_values
SELECT
    market_id, date, row_number() OVER (PARTITION BY market_id ORDER BY date) - 1 AS row_no,
    count(*) OVER (PARTITION BY market_id) AS n,
    greatest(14, (count(*) OVER (PARTITION BY market_id) + 4) // 5) AS v
FROM (SELECT market_id, date FROM target_values GROUP BY ALL HAVING count(actual) = 5)
