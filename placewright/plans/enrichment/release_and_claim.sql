SELECT
    location_hash, location, 'IN_PROCESS' AS enrichment_status, last_update_dttm,
    to_json([location_hash, location])::VARCHAR AS payload
FROM (SELECT * FROM ref_location WHERE {{is_pending}} ORDER BY load_dttm NULLS LAST, location_hash LIMIT 360)
