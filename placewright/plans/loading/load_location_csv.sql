SELECT
    f[1] AS location_hash,
    f[2] AS location,
    TRY_CAST(f[3] AS BOOLEAN) AS enrichment_enabled,
    f[4] AS enrichment_status,
    f[5] AS formatted_address,
    TRY_CAST(f[6] AS DECIMAL(11, 6)) AS latitude,
    TRY_CAST(f[7] AS DECIMAL(11, 6)) AS longitude,
    TRY_CAST(f[8] AS TIMESTAMP) AS load_dttm,
    TRY_CAST(f[9] AS TIMESTAMP) AS last_update_dttm,
    f[10] AS place_id,
    TRY_CAST(f[11] AS BOOLEAN) AS partial_match,
    TRY_CAST(f[12] AS INTEGER) AS result_count,
    f[13] AS result_type,
    f[14] AS long_street_number,
    f[15] AS long_route,
    f[16] AS long_political,
    f[17] AS long_locality,
    f[18] AS long_postal_code,
    f[19] AS long_postal_code_suffix,
    f[20] AS long_postal_town,
    f[21] AS long_premise,
    f[22] AS long_country,
    f[23] AS long_admin_area_level_1,
    f[24] AS long_admin_area_level_2,
    f[25] AS long_admin_area_level_3,
    f[26] AS long_admin_area_level_4,
    f[27] AS long_admin_area_level_5,
    f[28] AS long_establishment,
    f[29] AS short_street_number,
    f[30] AS short_route,
    f[31] AS short_political,
    f[32] AS short_locality,
    f[33] AS short_postal_code,
    f[34] AS short_postal_code_suffix,
    f[35] AS short_postal_town,
    f[36] AS short_premise,
    f[37] AS short_country,
    f[38] AS short_admin_area_level_1,
    f[39] AS short_admin_area_level_2,
    f[40] AS short_admin_area_level_3,
    f[41] AS short_admin_area_level_4,
    f[42] AS short_admin_area_level_5,
    f[43] AS short_establishment,
    f[45] AS location_type,
    f[44] AS enrichment_api_response
FROM {{judged_csv_records}}
WHERE reason IS NULL
