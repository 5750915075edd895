SELECT
    id AS address, failed, result_count, partial_match, formatted_address, place_id, location_precision,
    latitude, longitude, long_street_number, long_route, long_locality, long_postal_code,
    long_postal_code_suffix, long_country, long_admin_area_level_1, long_admin_area_level_2,
    long_admin_area_level_3, long_admin_area_level_4, long_admin_area_level_5, short_street_number,
    short_route, short_locality, short_postal_code, short_postal_code_suffix, short_country,
    short_admin_area_level_1, short_admin_area_level_2, short_admin_area_level_3, short_admin_area_level_4,
    short_admin_area_level_5,
    coalesce(array_to_string(words, ','), '') AS result_types
FROM {{recorded_answers}}
