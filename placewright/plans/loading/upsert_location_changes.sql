WITH judged AS (
    SELECT
        *,
        CASE WHEN ref_location.location_hash IS NULL THEN 'inserted'
             WHEN new_location IS NULL THEN 'unchanged'
             WHEN new_location IS DISTINCT FROM location THEN 'readdressed'
             WHEN new_flag IS DISTINCT FROM enrichment_enabled THEN 'toggled'
             ELSE 'unchanged' END AS action
    FROM ref_location FULL JOIN {{latest_changes}} USING (location_hash)
)
SELECT
    location_hash,
    coalesce(new_location, location) AS location,
    coalesce(new_flag, enrichment_enabled) AS enrichment_enabled,
    if(action = 'readdressed', NULL, enrichment_status) AS enrichment_status,
    if(action = 'inserted', {{run_time}}, load_dttm) AS load_dttm,
    last_update_dttm, place_id, action
FROM judged
