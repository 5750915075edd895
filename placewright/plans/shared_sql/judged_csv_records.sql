WITH checked AS (
    SELECT
        *,
        CASE
            WHEN len(f) <> 45 THEN 'field_count'
            WHEN f[1] IS NULL THEN 'null_key'
            WHEN lower(f[3]) NOT IN ('true', 'false') THEN 'bad_value:enrichment_enabled'
            WHEN f[6] IS NOT NULL AND TRY_CAST(f[6] AS DECIMAL(11, 6)) IS NULL THEN 'bad_value:latitude'
            WHEN f[7] IS NOT NULL AND TRY_CAST(f[7] AS DECIMAL(11, 6)) IS NULL THEN 'bad_value:longitude'
            WHEN NOT regexp_full_match(f[8], '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?')
                OR f[8] IS NOT NULL AND TRY_CAST(f[8] AS TIMESTAMP) IS NULL THEN 'bad_value:load_dttm'
            WHEN NOT regexp_full_match(f[9], '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?')
                OR f[9] IS NOT NULL AND TRY_CAST(f[9] AS TIMESTAMP) IS NULL THEN 'bad_value:last_update_dttm'
            WHEN lower(f[11]) NOT IN ('true', 'false') THEN 'bad_value:partial_match'
            WHEN f[12] IS NOT NULL AND TRY_CAST(f[12] AS INTEGER) IS NULL THEN 'bad_value:result_count'
            WHEN NOT json_valid(f[13]) THEN 'bad_json:result_type'
            WHEN NOT json_valid(f[45]) THEN 'bad_json:location_type'
            WHEN NOT json_valid(f[44]) THEN 'bad_json:enrichment_api_response'
        END AS fault
    FROM {{csv_fields}}
)
SELECT
    *,
    coalesce(fault, if(line_id > min(line_id) OVER (PARTITION BY f[1], fault), 'repeated_key', NULL)) AS reason
FROM checked
