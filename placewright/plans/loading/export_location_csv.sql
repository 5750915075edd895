WITH texts AS (
    SELECT location_hash, [
        location_hash,
        location,
        CASE enrichment_enabled WHEN true THEN 'True' WHEN false THEN 'False' END,
        enrichment_status,
        formatted_address,
        latitude::VARCHAR,
        longitude::VARCHAR,
        strftime(load_dttm, '%Y-%m-%d %H:%M:%S.%f'),
        strftime(last_update_dttm, '%Y-%m-%d %H:%M:%S.%f'),
        place_id,
        CASE partial_match WHEN true THEN 'True' WHEN false THEN 'False' END,
        result_count::VARCHAR,
        result_type, long_street_number, long_route, long_political, long_locality, long_postal_code,
        long_postal_code_suffix, long_postal_town, long_premise, long_country, long_admin_area_level_1,
        long_admin_area_level_2, long_admin_area_level_3, long_admin_area_level_4, long_admin_area_level_5,
        long_establishment, short_street_number, short_route, short_political, short_locality,
        short_postal_code, short_postal_code_suffix, short_postal_town, short_premise, short_country,
        short_admin_area_level_1, short_admin_area_level_2, short_admin_area_level_3,
        short_admin_area_level_4, short_admin_area_level_5, short_establishment, enrichment_api_response,
        location_type
    ] AS fields
    FROM ref_location
)
SELECT
    location_hash,
    array_to_string(list_transform(fields, lambda field, place:
        CASE WHEN field IS NULL THEN ''
             WHEN place IN (3, 11, 12) THEN field
             ELSE '"' || replace(field, '"', '""') || '"' END), ',') AS csv_record
FROM texts
