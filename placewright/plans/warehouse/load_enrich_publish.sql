WITH merged AS (
    SELECT
        location_hash,
        coalesce(new_location, location) AS location,
        coalesce(new_flag, enrichment_enabled) AS enrichment_enabled,
        if(new_location IS NULL OR new_location = location, enrichment_status, NULL) AS enrichment_status,
        last_update_dttm, result_count, place_id
    FROM ref_location FULL JOIN {{latest_changes}} USING (location_hash)
),
extended AS (
    SELECT * FROM merged
    UNION ALL BY NAME
    SELECT DISTINCT upper(md5(address)) AS location_hash, address AS location, true AS enrichment_enabled
    FROM scraped_addresses
    WHERE trim(address, ' ') <> '' AND upper(md5(address)) NOT IN (SELECT location_hash FROM merged)
),
enriched AS (
    SELECT
        location_hash, location, enrichment_enabled, 'COMPLETE' AS enrichment_status, {{run_time}} AS last_update_dttm,
        coalesce(answers.result_count, 0) AS result_count, answers.place_id
    FROM (SELECT * FROM extended WHERE {{is_pending}}) LEFT JOIN {{recorded_answers}} AS answers ON id = location
    UNION ALL BY NAME
    SELECT * FROM extended WHERE NOT {{is_pending}}
),
usage AS (
    SELECT upper(md5(address)) AS location_hash, count(DISTINCT record_id) AS records FROM scraped_addresses GROUP BY ALL
)
SELECT enriched.*, coalesce(records, 0) AS records FROM enriched LEFT JOIN usage USING (location_hash)
