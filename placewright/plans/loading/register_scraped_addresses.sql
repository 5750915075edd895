SELECT DISTINCT
    upper(md5(address)) AS location_hash, address AS location, true AS enrichment_enabled,
    NULL::VARCHAR AS enrichment_status, {{run_time}} AS load_dttm
FROM scraped_addresses
WHERE trim(address, ' ') <> '' AND upper(md5(address)) NOT IN (SELECT location_hash FROM ref_location)
