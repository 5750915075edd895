SELECT
    place_id, location_hash AS master_hash, formatted_address, latitude, longitude, short_country,
    count(*) OVER place AS locations,
    count(DISTINCT location) OVER place AS spellings,
    min(load_dttm) OVER place AS first_loaded
FROM ref_location
WHERE place_id IS NOT NULL
WINDOW place AS (PARTITION BY place_id)
QUALIFY row_number() OVER (PARTITION BY place_id ORDER BY last_update_dttm DESC NULLS LAST, location_hash) = 1
