SELECT
    location_hash, nullif(enrichment_status, 'IN_PROCESS') AS enrichment_status, last_update_dttm, place_id,
    ref_location.enrichment_status IS NOT DISTINCT FROM 'IN_PROCESS' AS was_reset
FROM ref_location
