WITH sides AS (
    SELECT 'stored' AS side, * FROM ref_location
    UNION ALL BY NAME
    SELECT 'derived' AS side, id AS location_hash, * FROM {{stored_answers}} WHERE NOT failed
),
cells AS (
    SELECT side, location_hash, column_name, cell
    FROM (SELECT COLUMNS(*)::VARCHAR FROM sides)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        result_count, partial_match, formatted_address, place_id, latitude, longitude, long_street_number,
        long_route, long_locality, long_postal_code, long_postal_code_suffix, long_country,
        long_admin_area_level_1, long_admin_area_level_2, long_admin_area_level_3, long_admin_area_level_4,
        long_admin_area_level_5, short_street_number, short_route, short_locality, short_postal_code,
        short_postal_code_suffix, short_country, short_admin_area_level_1, short_admin_area_level_2,
        short_admin_area_level_3, short_admin_area_level_4, short_admin_area_level_5
    ))
)
SELECT location_hash, column_name, kept.cell AS stored_value, fresh.cell AS derived_value
FROM cells AS kept JOIN cells AS fresh USING (location_hash, column_name)
WHERE kept.side = 'stored' AND fresh.side = 'derived' AND kept.cell IS DISTINCT FROM fresh.cell
