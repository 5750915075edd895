SELECT
    location_hash, location, {{is_new}} AS never_enriched, {{is_stale}} AS stale,
    enrichment_enabled IS TRUE AND enrichment_status IS DISTINCT FROM 'IN_PROCESS' AS strict_mode
FROM ref_location
WHERE {{is_pending}}
