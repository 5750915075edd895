WITH present AS (
    SELECT location_hash, coalesce(new_location, location) AS location, coalesce(new_flag, enrichment_enabled) AS enabled
    FROM ref_location FULL JOIN {{latest_changes}} USING (location_hash)
),
answered AS (
    SELECT location_hash, message_id, sent_at FROM {{results}}
    QUALIFY row_number() OVER (PARTITION BY location_hash ORDER BY message_id DESC) = 1
)
SELECT
    answered.location_hash, answered.message_id AS result_message_id, asked.message_id AS request_message_id,
    asked.location AS asked_location, present.location,
    CASE WHEN asked.message_id IS NULL OR asked.location IS NOT DISTINCT FROM present.location THEN 'kept'
         WHEN enabled THEN 'requeued' ELSE 'dropped' END AS action
FROM answered
JOIN present ON present.location_hash = answered.location_hash
LEFT JOIN {{requests}} AS asked ON asked.location_hash = answered.location_hash AND asked.sent_at <= answered.sent_at
QUALIFY row_number() OVER (PARTITION BY answered.location_hash ORDER BY asked.sent_at DESC, asked.message_id DESC) = 1
