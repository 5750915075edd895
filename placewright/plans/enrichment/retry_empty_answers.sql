SELECT
    location_hash,
    CASE WHEN failed THEN 'failed' WHEN fresh.result_count = 0 THEN 'empty' ELSE 'found' END AS outcome,
    CASE WHEN failed THEN error_code END AS error_code,
    if(failed, last_update_dttm, {{run_time}}) AS last_update_dttm,
    if(failed, kept.result_count, fresh.result_count) AS result_count,
    if(failed, kept.formatted_address, fresh.formatted_address) AS formatted_address,
    if(failed, kept.place_id, fresh.place_id) AS place_id
FROM ref_location AS kept
JOIN {{present_answers}} AS fresh ON id = location_hash
LEFT JOIN geocoder_answers ON address = location
WHERE enrichment_enabled AND enrichment_status = 'COMPLETE' AND kept.result_count = 0
