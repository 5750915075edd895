WITH asked AS (
    SELECT message_id AS id, location_hash, response FROM {{requests}} LEFT JOIN geocoder_answers ON address = location
)
SELECT
    id AS message_id, location_hash, enrichment_api_response,
    if(result_count = 0, '[]', json_object('types', words)::VARCHAR) AS result_type,
    partial_match, result_count, formatted_address, place_id,
    if(location_precision IS NULL, NULL, json_object('types', location_precision)::VARCHAR) AS location_type,
    lat AS latitude, lng AS longitude,
    long_street_number, long_route, long_locality, long_postal_code, long_postal_code_suffix, long_country,
    long_admin_area_level_1, long_admin_area_level_2, long_admin_area_level_3, long_admin_area_level_4,
    long_admin_area_level_5, short_street_number, short_route, short_locality, short_postal_code,
    short_postal_code_suffix, short_country, short_admin_area_level_1, short_admin_area_level_2,
    short_admin_area_level_3, short_admin_area_level_4, short_admin_area_level_5
FROM asked JOIN {{flattened}} USING (id)
