SELECT location_hash, location AS new_location, enrichment_enabled AS new_flag
FROM location_changes
WHERE location_hash IS NOT NULL AND location IS NOT NULL AND enrichment_enabled IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY location_hash ORDER BY changed_at DESC, change_id DESC) = 1
