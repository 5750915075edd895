WITH checked AS (
    SELECT location_hash, unnest([
        CASE WHEN location IS NULL OR enrichment_enabled IS NULL THEN 'missing_required' END,
        CASE WHEN enrichment_status NOT IN ('', 'IN_PROCESS', 'COMPLETE') THEN 'unknown_status' END,
        CASE WHEN enrichment_status = 'COMPLETE' AND last_update_dttm IS NULL THEN 'complete_without_time' END,
        CASE WHEN last_update_dttm < load_dttm OR last_update_dttm > {{run_time}} THEN 'bad_time' END,
        CASE WHEN (latitude IS NULL) <> (longitude IS NULL) THEN 'half_point' END,
        CASE WHEN latitude NOT BETWEEN -90 AND 90 OR longitude NOT BETWEEN -180 AND 180 THEN 'out_of_range' END,
        CASE WHEN result_count = 1 AND partial_match IS NOT FALSE
               OR result_count > 1 AND partial_match IS NOT TRUE
               OR result_count < 1 AND partial_match IS NOT NULL THEN 'flag_mismatch' END
    ]) AS rule
    FROM ref_location
)
SELECT * FROM checked WHERE rule IS NOT NULL
