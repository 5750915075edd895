WITH decided AS (
    SELECT
        location_hash, last_request_at, last_result_at,
        CASE WHEN last_result_at IS NOT NULL AND (last_request_at > last_result_at) IS NOT TRUE THEN 'applied'
             WHEN enrichment_enabled OR {{is_stale}} THEN 'requeued'
             ELSE 'cleared' END AS action
    FROM ref_location
    LEFT JOIN (SELECT location_hash, max(sent_at) AS last_request_at FROM {{requests}} GROUP BY 1) USING (location_hash)
    LEFT JOIN (SELECT location_hash, max(sent_at) AS last_result_at FROM {{results}} GROUP BY 1) USING (location_hash)
    WHERE enrichment_status = 'IN_PROCESS' OR last_request_at IS NOT NULL
)
SELECT *, CASE action WHEN 'applied' THEN 'COMPLETE' WHEN 'requeued' THEN 'IN_PROCESS' END AS enrichment_status
FROM decided
