SELECT
    id AS location_hash, true AS queued, 'COMPLETE' AS enrichment_status, {{run_time}} AS last_update_dttm,
    result_count, partial_match, formatted_address, place_id
FROM {{present_answers}}
WHERE id IN (SELECT location_hash FROM ref_location WHERE {{is_pending}})
UNION ALL
SELECT
    location_hash, false, enrichment_status, last_update_dttm, result_count, partial_match, formatted_address, place_id
FROM ref_location
WHERE NOT {{is_pending}}
