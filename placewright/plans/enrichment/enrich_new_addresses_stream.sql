WITH asked AS (
    SELECT address AS id, response
    FROM (SELECT DISTINCT address FROM scraped_addresses WHERE trim(address, ' ') <> '')
    LEFT JOIN geocoder_answers USING (address)
    WHERE upper(md5(address)) NOT IN (SELECT location_hash FROM ref_location)
)
SELECT
    upper(md5(id)) AS location_hash, id AS location, 'COMPLETE' AS enrichment_status, result_count, partial_match,
    formatted_address, place_id, {{run_time}} AS load_dttm, {{run_time}} AS last_update_dttm
FROM {{flattened}}
