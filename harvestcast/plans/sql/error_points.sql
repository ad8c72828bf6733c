-- The distinct finite points of the error metric, timed in UTC.
SELECT DISTINCT point_id, market_id, make_timestamp(epoch_us(measured_at)) AS measured, metric_value
FROM metric_points
WHERE metric_name = 'OverallMAPE' AND isfinite(metric_value)
