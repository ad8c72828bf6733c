-- Every version with the status that its first answer gives it, and whether it is in use.
SELECT
    *,
    coalesce(approval_status = 'Approved', false) AND row_number() OVER (
        PARTITION BY market_id, approval_status ORDER BY created_at DESC, version_no DESC, package_id DESC
    ) = 1 AS in_use
FROM (
    SELECT
        package_id, v.market_id, version_no, created_at,
        CASE approved WHEN true THEN 'Approved' WHEN false THEN 'Rejected' ELSE approval_status END AS approval_status,
        decision_id, decided_at
    FROM model_versions v
    LEFT JOIN approval_decisions d
        ON d.market_id = v.market_id AND v.approval_status = 'PendingManualApproval'
        AND subject = 'version' AND approved IS NOT NULL AND decided_at >= created_at
    QUALIFY row_number() OVER (PARTITION BY package_id ORDER BY decided_at, decision_id) = 1
)
