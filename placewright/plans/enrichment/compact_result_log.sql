SELECT
    location_hash, message_id, sent_at, payload,
    count(*) OVER (PARTITION BY location_hash) AS messages,
    location_hash IN (SELECT location_hash FROM ref_location) AS known
FROM {{results}}
QUALIFY row_number() OVER (PARTITION BY location_hash ORDER BY message_id DESC) = 1
