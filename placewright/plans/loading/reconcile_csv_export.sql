WITH exported AS (
    SELECT f[1] AS old_key, f[2] AS old_location, f[4] AS old_status
    FROM {{csv_fields}}
    WHERE len(f) = 45 AND f[1] IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY f[1] ORDER BY line_id) = 1
)
SELECT
    coalesce(old_key, ref_location.location_hash) AS location_hash,
    CASE WHEN ref_location.location_hash IS NULL THEN 'removed' WHEN old_key IS NULL THEN 'added' ELSE 'changed' END
        AS difference,
    old_location, location AS new_location, old_status, enrichment_status AS new_status
FROM exported FULL JOIN ref_location ON old_key = ref_location.location_hash
WHERE difference <> 'changed' OR old_location IS DISTINCT FROM location OR old_status IS DISTINCT FROM enrichment_status
