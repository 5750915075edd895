SELECT *, false AS expired FROM ref_location WHERE NOT {{is_stale}}
UNION ALL BY NAME
SELECT
    location_hash, location, enrichment_enabled, enrichment_status, load_dttm, last_update_dttm, place_id,
    true AS expired
FROM ref_location
WHERE {{is_stale}}
