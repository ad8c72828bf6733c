-- Each market's newest approved version.
SELECT market_id, package_id, version_no, make_timestamp(epoch_us(m.created_at)) AS created_at, feature_columns
FROM model_versions m
WHERE approval_status = 'Approved'
QUALIFY row_number() OVER (PARTITION BY market_id ORDER BY m.created_at DESC, version_no DESC, package_id DESC) = 1
