SELECT
    location_hash,
    coalesce(upper(md5(location)), location_hash) AS new_hash,
    row_number() OVER (
        PARTITION BY new_hash
        ORDER BY location IS NULL, place_id IS NULL, last_update_dttm DESC NULLS LAST, location_hash
    ) = 1 AS survives
FROM ref_location
