SELECT
    location_hash, location, place_id, formatted_address, latitude, longitude, short_country,
    short_admin_area_level_1, long_locality, long_postal_code,
    {{stored_precision}} AS location_precision,
    coalesce(array_to_string({{stored_types}}, ','), '') AS result_types,
    last_update_dttm
FROM ref_location
WHERE place_id IS NOT NULL
