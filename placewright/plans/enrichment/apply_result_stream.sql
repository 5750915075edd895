WITH winners AS (SELECT location_hash, arg_max(doc, message_id) AS doc FROM {{results}} GROUP BY location_hash)
SELECT * FROM ref_location ANTI JOIN winners USING (location_hash)
UNION ALL
SELECT ref_location.* REPLACE (
    'COMPLETE' AS enrichment_status,
    {{run_time}} AS last_update_dttm,
    TRY_CAST(doc ->> '$.latitude' AS DECIMAL(11, 6)) AS latitude,
    TRY_CAST(doc ->> '$.longitude' AS DECIMAL(11, 6)) AS longitude,
    TRY_CAST(doc ->> '$.partial_match' AS BOOLEAN) AS partial_match,
    TRY_CAST(doc ->> '$.result_count' AS INTEGER) AS result_count,
    CASE WHEN (doc ->> '$.result_type') = '[]' THEN '{}'
        WHEN json_type(doc, '$.result_type') = 'VARCHAR' AND json_valid(doc ->> '$.result_type')
        THEN doc ->> '$.result_type' END AS result_type,
    CASE WHEN json_type(doc, '$.location_type') = 'VARCHAR' AND json_valid(doc ->> '$.location_type')
        THEN doc ->> '$.location_type' END AS location_type,
    CASE WHEN json_type(doc, '$.enrichment_api_response') = 'VARCHAR'
        AND json_valid(doc ->> '$.enrichment_api_response')
        THEN doc ->> '$.enrichment_api_response' END AS enrichment_api_response,
    doc ->> '$.formatted_address' AS formatted_address,
    doc ->> '$.place_id' AS place_id,
    doc ->> '$.long_street_number' AS long_street_number,
    doc ->> '$.long_route' AS long_route,
    doc ->> '$.long_locality' AS long_locality,
    doc ->> '$.long_postal_code' AS long_postal_code,
    doc ->> '$.long_postal_code_suffix' AS long_postal_code_suffix,
    doc ->> '$.long_country' AS long_country,
    doc ->> '$.long_admin_area_level_1' AS long_admin_area_level_1,
    doc ->> '$.long_admin_area_level_2' AS long_admin_area_level_2,
    doc ->> '$.long_admin_area_level_3' AS long_admin_area_level_3,
    doc ->> '$.long_admin_area_level_4' AS long_admin_area_level_4,
    doc ->> '$.long_admin_area_level_5' AS long_admin_area_level_5,
    doc ->> '$.short_street_number' AS short_street_number,
    doc ->> '$.short_route' AS short_route,
    doc ->> '$.short_locality' AS short_locality,
    doc ->> '$.short_postal_code' AS short_postal_code,
    doc ->> '$.short_postal_code_suffix' AS short_postal_code_suffix,
    doc ->> '$.short_country' AS short_country,
    doc ->> '$.short_admin_area_level_1' AS short_admin_area_level_1,
    doc ->> '$.short_admin_area_level_2' AS short_admin_area_level_2,
    doc ->> '$.short_admin_area_level_3' AS short_admin_area_level_3,
    doc ->> '$.short_admin_area_level_4' AS short_admin_area_level_4,
    doc ->> '$.short_admin_area_level_5' AS short_admin_area_level_5
)
FROM ref_location JOIN winners USING (location_hash)
