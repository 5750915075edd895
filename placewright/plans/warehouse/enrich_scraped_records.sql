SELECT
    record_id, entity_id, address,
    CASE WHEN address IS NULL THEN 'no_address'
         WHEN location_hash IS NULL THEN 'unknown'
         WHEN place_id IS NOT NULL THEN 'resolved'
         WHEN result_count = 0 THEN 'no_result'
         ELSE 'waiting' END AS match_state,
    place_id, formatted_address, latitude, longitude, short_country, short_admin_area_level_1
FROM {{located_records}}
