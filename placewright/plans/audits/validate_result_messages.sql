WITH checked AS (
    SELECT message_id, unnest(CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN ['not_object'] ELSE [
        CASE WHEN location_hash IS NULL THEN 'no_key' WHEN known IS NULL THEN 'unknown_key' END,
        CASE WHEN NOT list_has_all(json_keys(doc), [
            'location_hash', 'enrichment_api_response', 'result_type', 'partial_match', 'result_count',
            'formatted_address', 'place_id', 'location_type', 'latitude', 'longitude', 'long_street_number',
            'long_route', 'long_locality', 'long_postal_code', 'long_postal_code_suffix', 'long_country',
            'long_admin_area_level_1', 'long_admin_area_level_2', 'long_admin_area_level_3',
            'long_admin_area_level_4', 'long_admin_area_level_5', 'short_street_number', 'short_route',
            'short_locality', 'short_postal_code', 'short_postal_code_suffix', 'short_country',
            'short_admin_area_level_1', 'short_admin_area_level_2', 'short_admin_area_level_3',
            'short_admin_area_level_4', 'short_admin_area_level_5'
        ]) THEN 'missing_field' END,
        CASE WHEN json_type(doc, '$.latitude') <> 'NULL'
                  AND (abs(TRY_CAST(doc ->> '$.latitude' AS DOUBLE)) <= 90) IS NOT TRUE
               OR json_type(doc, '$.longitude') <> 'NULL'
                  AND (abs(TRY_CAST(doc ->> '$.longitude' AS DOUBLE)) <= 180) IS NOT TRUE THEN 'bad_coordinate' END,
        CASE WHEN json_type(doc, '$.partial_match') NOT IN ('BOOLEAN', 'NULL') THEN 'bad_flag' END,
        CASE WHEN json_type(doc, '$.enrichment_api_response') <> 'VARCHAR' THEN 'bad_answer'
             WHEN NOT json_valid(doc ->> '$.enrichment_api_response') THEN 'bad_answer'
             WHEN json_type(doc ->> '$.enrichment_api_response') <> 'ARRAY' THEN 'bad_answer' END
    ] END) AS problem
    FROM {{judged_results}} LEFT JOIN (SELECT location_hash, true AS known FROM ref_location) USING (location_hash)
)
SELECT * FROM checked WHERE problem IS NOT NULL
