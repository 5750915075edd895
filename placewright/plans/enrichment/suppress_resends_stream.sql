SELECT location_hash, date_trunc('hour', sent_at) AS hour_start, message_id, location
FROM {{requests}}
QUALIFY row_number() OVER (PARTITION BY location_hash, hour_start ORDER BY message_id) = 1
